"""Folder listing and completion markers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

# Spark writes this file last, so a missing marker indicates an incomplete write.
COMPLETION_MARKER = "_SUCCESS"


class Folder:
    """A handle to a folder that may not exist yet. It never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self._path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_on_mounted_disk(self) -> bool:
        """Whether the path uses the ``file`` scheme rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self._path}/{name}"

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Return the names of entries matching a glob pattern, in descending order."""
        entries = self._files.globStatus(self._hadoop_path(self.path_of(pattern))) or []
        return (entry.getPath().getName() for entry in reversed(entries))

    def size_of(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path_of(name))
        ).getLength()

    def is_complete(self, name: str) -> bool:
        """Return whether the subfolder has a completion marker."""
        return self._files.exists(self._marker(name))

    def mark_complete(self, name: str) -> None:
        """Create the subfolder's completion marker."""
        self._files.createNewFile(self._marker(name))

    def _marker(self, name: str):
        return self._hadoop_path(f"{self.path_of(name)}/{COMPLETION_MARKER}")
