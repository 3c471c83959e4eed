"""Readers for the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.sources.tables import table_path

JUNK, TOXIC, CLEAN = 0, 1, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table (vec_id, embedding, label)."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table as ``(doc_id, grade)``, with grades ordered junk < toxic < clean.

    The grade is null if a flag needed to determine it is null.
    """
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), TOXIC)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", grade.alias("grade")
    )
