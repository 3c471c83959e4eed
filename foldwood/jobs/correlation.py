"""Compute the correlation matrix of the numeric columns in CSV files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwood.operators.pooled_correlation import (
    build_correlation_matrix,
    compute_partial_moments,
    merge_moments,
)
from foldwood.runtime import checkpoint, log_report
from foldwood.sources.csv_files import (
    filter_data_lines,
    merge_column_types,
    profile_columns,
)
from foldwood.sources.text_files import LineSource, load_lines

ALL_FILES = "all"


def correlate_csv(
    spark: SparkSession, source: LineSource, per_file: bool = False
) -> DataFrame:
    """Correlate the non-empty columns whose values are all finite numbers.

    Headers may differ between files. Columns are matched by exact name, and the first occurrence of
    a duplicate name in a header is used. Each pair is correlated over the ``n`` data rows that have
    both values.

    With ``per_file``, a ``scope`` column holds ``ALL_FILES`` for the pooled matrix and the file id
    for each per-file matrix. A file's matrix covers the columns that are numeric in that file.
    """
    lines = load_lines(spark, source)
    dedup_window = Window.partitionBy("file_id", "column_name").orderBy("position")
    ranked_profiles = profile_columns(lines).withColumn(
        "_rank", F.row_number().over(dedup_window)
    )
    profiles = checkpoint(ranked_profiles.filter("_rank = 1"))
    merged_types = merge_column_types(profiles)
    log_report("Columns", merged_types)

    file_numeric_df = profiles.filter("inferred_type <> 'string'").withColumn(
        "name", F.col("column_name")
    )
    global_numeric_df = file_numeric_df.join(
        merged_types.filter("inferred_type <> 'string'"), "column_name", "semi"
    )
    file_moments = compute_partial_moments(
        filter_data_lines(lines), file_numeric_df, "file_id"
    )
    pooled_moments = merge_moments(file_moments, global_numeric_df)
    if not per_file:
        return build_correlation_matrix(pooled_moments)
    file_matrices = build_correlation_matrix(
        file_moments, F.col("file_id").cast("string").alias("scope")
    )
    return build_correlation_matrix(
        pooled_moments, F.lit(ALL_FILES).alias("scope")
    ).union(file_matrices)
