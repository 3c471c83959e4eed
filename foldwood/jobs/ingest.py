"""Ingest raw text into typed tables. Invalid lines are quarantined instead of failing the load."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import MANIFEST_SCHEMA, parse_sample_lines, parse_trial_lines
from foldwood.functions.vectors import sparse_vector
from foldwood.operators.ordering import RowOrder
from foldwood.runtime import cached
from foldwood.sources.csv_lines import parse_csv_lines
from foldwood.sources.ingest import OK, IngestResult, get_accepted_rows, write_ingested
from foldwood.sources.libsvm_lines import MALFORMED
from foldwood.sources.text_files import LINE_KEYS, LineSource, load_lines


def ingest_manifests(
    spark: SparkSession, source: LineSource, output: str
) -> IngestResult:
    """Load passenger CSV files, skipping each file's header line."""
    lines = load_lines(spark, source).filter("line_no > 1")
    return write_ingested(parse_csv_lines(lines, MANIFEST_SCHEMA), output)


def ingest_trials(spark: SparkSession, source: LineSource, output: str) -> IngestResult:
    """Load headerless trial files. ``row_position`` orders the valid rows across all files."""
    with cached(load_lines(spark, source, parse_trial_lines)) as parsed_df:
        valid_df = (
            RowOrder(get_accepted_rows(parsed_df), LINE_KEYS)
            .numbered()
            .withColumn("status", F.lit(OK))
        )
        rejected_df = parsed_df.filter(F.col("status") != OK)
        return write_ingested(
            valid_df.unionByName(rejected_df, allowMissingColumns=True), output
        )


def ingest_sparse_vectors(
    spark: SparkSession, source: LineSource, output: str
) -> IngestResult:
    """Load LIBSVM files as ``label`` and sparse ``features`` sized to fit the largest index."""
    with cached(load_lines(spark, source, parse_sample_lines)) as parsed_df:
        samples = get_accepted_rows(parsed_df)
        n_features = samples.agg(F.max(F.array_max("positions")) + 1).first()[0] or 0
        vector = sparse_vector(n_features, F.col("positions"), F.col("values")).alias(
            "features"
        )
        valid_df = samples.select(
            *LINE_KEYS, F.lit(OK).alias("status"), "label", vector
        )
        rejected_df = parsed_df.filter(F.col("status") == MALFORMED).select(
            *LINE_KEYS, "status", "line_text"
        )
        return write_ingested(
            valid_df.unionByName(rejected_df, allowMissingColumns=True), output
        )
