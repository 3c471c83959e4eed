"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, and empty input produces empty output. See the
operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.llm import packing, quality, secret_scan, simhash, substring_dedup
from foldwood.llm.queries import BYTE_VOCABULARY, END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from foldwood.llm.tables import CLEAN, read_documents, read_ratings
from foldwood.llm.vocabularies import read_ranks, resolve_tokenizer_path
from foldwood.runtime import new_scratch_path


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, toxic and wordless documents using a model fitted on the ratings in ``sf_dir``."""
    model = quality.fit_quality_model(
        read_documents(spark, sf_dir), read_ratings(spark, sf_dir)
    )
    return quality.select_documents(docs, model, CLEAN)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word spans and drop any documents left empty."""
    return _recompute_n_chars(substring_dedup.deduplicate_substrings(docs, window=35))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return _recompute_n_chars(
        secret_scan.redact_secrets(
            docs, read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2048-token sequences."""
    chunks = packing.pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
