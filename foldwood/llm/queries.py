"""Queries that run each corpus operator on its full table with production settings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    packing,
    personal_data,
    personal_data_candidates,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    top_k,
)
from foldwood.llm.personal_data_examples import generate_synthetic_examples
from foldwood.llm.spans import format_spans, filter_by_kind
from foldwood.llm.tables import CLEAN, read_documents, read_embeddings, read_ratings
from foldwood.llm.vocabularies import read_ranks, resolve_tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_STRIDE = 50
NEIGHBOURS = 5
LANGUAGE_FOLDS = 5


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of IDs and bytes."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))
    docs = byte_bpe.round_trip(read_documents(spark, sf_dir), ranks)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product."""
    vectors = read_embeddings(spark, sf_dir).withColumn(
        "vector", top_k.quantise("embedding")
    )
    return top_k.top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def packed_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    segments = packing.pack_documents(
        read_documents(spark, sf_dir), tokenizer_path, END_OF_DOCUMENT_ID
    )
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of rule matches, plus all spans."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))
    findings = secret_scan.find_secrets(read_documents(spark, sf_dir), ranks)
    return _build_span_report(findings, "secrets", secret_scan.RULES)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = read_documents(spark, sf_dir).withColumn(
        "held_out", F.coalesce(fold == 0, F.lit(True))
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_language_runs"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity 0.9, group and keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(read_embeddings(spark, sf_dir))


def pii_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of rule matches, plus all spans."""
    docs = read_documents(spark, sf_dir)
    model = personal_data.fit_span_model(generate_synthetic_examples(docs))
    findings = personal_data.detect_pii(docs, model)
    return _build_span_report(findings, "personal_data", personal_data_candidates.RULES)


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and keep flag."""
    docs = read_documents(spark, sf_dir)
    model = quality.fit_quality_model(docs, read_ratings(spark, sf_dir))
    is_selected = quality.is_selected(F.col("tail_probability"))
    graded = quality.grade_documents(docs, model, CLEAN)
    return graded.select(
        "doc_id", "expected_grade", "tail_probability", is_selected.alias("kept")
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word windows and hash the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    normalised_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = F.sha2(F.coalesce(F.trim(normalised_text), F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _build_span_report(
    findings: DataFrame, spans_col: str, rule_kinds: Iterable[str]
) -> DataFrame:
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans_col, kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans_col, *rule_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans_col).alias("spans"),
    )
