"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwood.runtime import ensure_min_parallelism
from foldwood.sources.text_files import LINE_KEYS

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

# Explicit schemas avoid a job per query to read Parquet footers, and streaming reads require them.
SCHEMAS = {
    "manifest_lines": _LINES_SCHEMA,
    "balance_lines": _LINES_SCHEMA,
    "sparse_lines": _LINES_SCHEMA,
    "passengers": """passenger_id bigint, route_id bigint, survived int, pclass int,
        full_name string, sex string, age double, sibsp int, parch int, ticket string, fare double,
        cabin string, embarked string""",
    "passenger_feed": """message_id bigint, passenger_id bigint, sent_at timestamp, pclass int,
        sex string, age double, sibsp int, parch int, fare double, embarked string""",
    "balance_trials": """trial_id bigint, rig_id bigint, measured_at timestamp, label string,
        left_weight int, left_distance int, right_weight int, right_distance int""",
    "rig_trees": """rig_id bigint, node_path string, feature string, threshold int,
        class_counts array<struct<label: string, n: bigint>>""",
    "prediction_log": """prediction_id bigint, model_id bigint, fold int, scored_at timestamp,
        label string, prediction string""",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of raw lines with enough partitions to parse them in parallel."""
    return ensure_min_parallelism(read_table(spark, folder, name), LINE_KEYS)


def read_rig_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored tree nodes with enough partitions to clean class counts in parallel."""
    return ensure_min_parallelism(
        read_table(spark, folder, "rig_trees"), ["rig_id", "node_path"]
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # By default, Spark ignores new files dated more than a week before the latest file.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The stream reader rejects a plain path to a single file but accepts a glob pattern.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
