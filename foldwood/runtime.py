"""Spark runtime helpers for intermediate storage, small DataFrames and report logging."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
OUTPUT_FOLDER_CONF_KEY = "spark.foldwood.output.dir"
MAX_CONCURRENT_FITS = 8
EXPANDED_ROWS_PER_TASK = 2_000_000

log = logging.getLogger("foldwood")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss.

    It must be configured on a cluster. Local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that the cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldwood-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for data that can be deleted after the job."""
    return _make_unique_path(get_shared_folder(spark), prefix)


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path for a table or model.

    The base folder is set by ``OUTPUT_FOLDER_CONF_KEY``. If unset, it defaults to the warehouse
    directory on a cluster and to the shared folder in local mode.
    """
    folder = spark.conf.get(OUTPUT_FOLDER_CONF_KEY, None)
    if not folder and spark.sparkContext.master.startswith("local"):
        return new_scratch_path(spark, prefix)
    return _make_unique_path(
        folder or spark.conf.get("spark.sql.warehouse.dir"), prefix
    )


def _make_unique_path(folder: str, prefix: str) -> str:
    return f"{folder.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_min_parallelism(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before expensive per-row work if ``rows`` would use at most half the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if 2 * rows.rdd.getNumPartitions() <= cores
        else rows
    )


def repartition_for_expansion(
    rows: DataFrame, keys: Sequence[str], n_expanded: int
) -> DataFrame:
    """Repartition ``rows`` for the row count after expansion, which Spark cannot estimate."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, n_expanded // EXPANDED_ROWS_PER_TASK), *keys)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``records`` via Arrow, avoiding Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def log_report(title: str, report: DataFrame) -> None:
    """Log a small DataFrame. It is only evaluated if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s\n%s", title, report.toPandas().to_string(index=False))
