"""Read a folder of text files as numbered lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwood.operators.joins import lookup_join
from foldwood.operators.ordering import RowOrder
from foldwood.runtime import checkpoint

LINE_KEYS = ("file_id", "line_no")

LineSource = DataFrame | str
# A parser maps each line to one row and passes ``LINE_KEYS`` through as opaque values.
Parser = Callable[[DataFrame], DataFrame]


def load_lines(
    spark: SparkSession, source: LineSource, parser: Parser | None = None
) -> DataFrame:
    """Load lines from a DataFrame or a folder of text files, applying ``parser`` if given."""
    if isinstance(source, DataFrame):
        return parser(source) if parser else source
    return read_lines(spark, str(source), parser)


def load_unnumbered_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Like ``load_lines``, but skip numbering when reading files and leave ``LINE_KEYS`` null."""
    if isinstance(source, DataFrame):
        return source
    null_keys = (F.lit(None).cast("bigint").alias(key) for key in LINE_KEYS)
    return spark.read.text(str(source)).select(
        *null_keys, F.col("value").alias("line_text")
    )


def read_lines(
    spark: SparkSession, folder: str, parser: Parser | None = None
) -> DataFrame:
    """Read ``(file_id, line_no, line_text)``, numbering files (in name order) and lines from 1.

    Large files are read in parallel splits. A line's number is its position within its split plus
    the line count of the file's earlier splits, so no file has to fit in one task. Numbering
    checkpoints the raw lines, or only the parsed output if ``parser`` is given.
    """
    # Use temporary keys: the input split and an ID that is consecutive within it.
    split = F.struct(
        *(F.col(f"_metadata.{name}") for name in ("file_path", "file_block_start"))
    )
    lines = spark.read.text(folder).select(
        split.alias("file_id"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
    )
    lines = checkpoint(parser(lines) if parser else lines)

    running_count = F.sum("n").over(
        Window.partitionBy("file_id.file_path").orderBy("file_id")
    )
    splits = checkpoint(
        lines.groupBy("file_id")
        .agg(F.count("*").alias("n"), F.max("line_no").alias("last_id"))
        .select(
            "file_id",
            "file_id.file_path",
            (running_count - F.col("last_id")).alias("_offset"),
        )
    )
    files = RowOrder(splits.select("file_path").distinct(), ["file_path"]).numbered()
    split_lookup = splits.join(files.toDF("file_path", "_file"), "file_path").drop(
        "file_path"
    )
    joined = lookup_join(lines, split_lookup, ["file_id"], spread_by=["line_no"])
    keys = {
        "file_id": F.col("_file") + 1,
        "line_no": F.col("line_no") + F.col("_offset"),
    }
    return joined.withColumns(keys).drop("_file", "_offset")
