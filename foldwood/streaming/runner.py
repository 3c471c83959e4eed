"""Helpers for starting streaming queries that write to a stored table."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foldwood.sources.folders import Folder
from foldwood.sources.stored_table import StoredTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# Mounted disks already provide atomic renames and checksums. Without Hadoop's native library,
# Spark's default checkpoint file manager spawns a dozen subprocesses per file on them.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A running streaming ``query`` and the ``table`` it updates."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval``, or process the available data and stop if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    storage_defaults = (
        _MOUNTED_DISK_DEFAULTS if Folder(spark, folder).is_on_mounted_disk else {}
    )
    with _QUERY_START_LOCK, _temporary_conf_defaults(
        spark, _STATE_DEFAULTS | storage_defaults
    ):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
