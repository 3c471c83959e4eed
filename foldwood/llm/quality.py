"""Document quality scoring with ordinal regression on hashed text features.

All grades share one weight per hashed word, stem and word shape, and differ only in their ordered
thresholds. A single score therefore gives both the expected grade and the probability of reaching
any grade. Scoring is map-only and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.llm.columns import with_struct_fields
from foldwood.llm.ordinal import SparseMatrix, fit_ordinal, sigmoid
from foldwood.llm.texts import (
    hash_strings,
    to_list_array,
    offsets_to_group_ids,
    mix64,
    split_words,
    make_text_udf,
)

WORD_FEATURES = 2**20
SHAPE_FEATURES = 2**12
STEM_LENGTH = 4
REPEAT_DISTANCES = (1, 2, 3)
N_FEATURES = WORD_FEATURES + SHAPE_FEATURES + len(REPEAT_DISTANCES)
EDGE_PUNCTUATION = ".,;:!?\"'()[]«»“”‘’"
# A word shape preserves symbols and collapses each run of letters or digits to one placeholder.
WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "9"),
)

_RESULT_COLUMNS = ["expected_grade", "tail_probability"]


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: ascending ``grades``, thresholds between adjacent grades, shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_size: int = 6_000,
    penalty: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityModel:
    """Fit a quality model on document ``ratings`` (``id_col`` and a numeric ``grade_col``).

    Training uses at most ``sample_size`` rated documents, sampled by a hash of the ID. A document
    with multiple ratings uses its lowest grade. Ratings containing nulls and documents without
    words are skipped. Duplicate documents count once.
    """
    labels = ratings.select(
        F.col(id_col).alias("id"), F.col(grade_col).cast("double").alias("grade")
    )
    labels = labels.dropna().groupBy("id").agg(F.min("grade").alias("grade"))
    sampled_labels = labels.orderBy(F.xxhash64("id"), "id").limit(sample_size)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(sampled_labels), "id")
    texts = texts.groupBy("id", "grade").agg(F.min("text").alias("text"))

    features_udf = make_text_udf(
        docs.sparkSession, _entries, "array<struct<column: int, value: float>>"
    )
    sample = texts.select("id", "grade", features_udf("text").alias("entries"))
    sample = sample.filter("size(entries) > 0").toArrow().sort_by("id")
    pa.default_memory_pool().release_unused()

    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(N_FEATURES, np.float32))
    (entries,) = sample.combine_chunks()["entries"].chunks
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    rows = offsets_to_group_ids(entries.offsets.to_numpy())
    matrix = SparseMatrix(rows, columns, values, (len(levels), N_FEATURES))
    weights, thresholds = fit_ordinal(matrix, levels, penalty)
    return QualityModel(grades, thresholds, weights.astype(np.float32))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, defined as P(grade >= ``min_grade``).

    Texts are not truncated. A null text or one without words gets the lowest grade with probability
    1. A model trained on a single grade predicts that grade; one trained on no ratings returns
    nulls. Each row is scored independently, including duplicates.
    """
    return with_struct_fields(
        docs, _predict_grades(docs, model, min_grade, text_col), _RESULT_COLUMNS
    )


def select_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose probability of reaching ``min_grade`` is at least ``min_probability``.

    A model trained on no ratings makes no predictions, so every row is kept.
    """
    prediction = _predict_grades(docs, model, min_grade, text_col)
    return docs.filter(is_selected(prediction.tail_probability, min_probability))


def is_selected(tail_probability: Column, min_probability: float = 0.5) -> Column:
    """Return the filter predicate used by ``select_documents``."""
    return F.coalesce(tail_probability >= min_probability, F.lit(True))


def extract_text_features(texts: pa.Array) -> SparseMatrix:
    """Return the square root of each feature's relative frequency among the words of each text.

    A word's features are its hashed normalised form, stem (shared by its inflections) and shape,
    plus one for each short distance at which it repeats an earlier word. Square-root scaling keeps
    long and short texts comparable and gives rare words more weight.
    """
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    row_ids = words.owners
    word_ids = encoded.indices.to_numpy()
    shapes = encoded.dictionary
    for pattern, replacement in WORD_SHAPE_RULES:
        shapes = shapes.dictionary_encode()
        shapes = pc.replace_substring_regex(
            shapes.dictionary, pattern, replacement
        ).take(shapes.indices)
    terms = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, EDGE_PUNCTUATION))
    stems = pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH).dictionary_encode()
    features = [
        hash_strings(terms) % WORD_FEATURES,
        mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()] % WORD_FEATURES,
        hash_strings(shapes) % SHAPE_FEATURES + WORD_FEATURES,
    ]

    row_offsets = row_ids * N_FEATURES
    flat_indices = [
        row_offsets + feature.astype(np.int64)[word_ids] for feature in features
    ]
    for feature_index, distance in enumerate(
        REPEAT_DISTANCES, WORD_FEATURES + SHAPE_FEATURES
    ):
        is_repeat = word_ids[distance:] == word_ids[:-distance]
        is_repeat &= row_ids[distance:] == row_ids[:-distance]
        flat_indices.append(row_offsets[distance:][is_repeat] + feature_index)

    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, N_FEATURES)
    frequencies = counts / np.diff(words.bounds)[rows]
    return SparseMatrix(rows, columns, np.sqrt(frequencies), (len(texts), N_FEATURES))


def _entries(texts: pa.Array) -> pa.Array:
    matrix = extract_text_features(texts)
    fields = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["column", "value"])
    return to_list_array(
        entries, np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
    )


def _predict_grades(
    docs: DataFrame, model: QualityModel, min_grade: float, text_col: str
) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        matrix = extract_text_features(texts)
        has_words = np.bincount(matrix.rows, minlength=len(texts)) > 0
        scores = np.where(has_words, matrix.times(model.weights), -np.inf)
        exceedance_probs = sigmoid(scores[:, None] - model.thresholds)
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        tail_probs = grade_probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [(grade_probs * model.grades).sum(axis=1), tail_probs], _RESULT_COLUMNS
        )

    result_type = "struct<expected_grade: double, tail_probability: double>"
    if not len(model.grades):
        return F.lit(None).cast(result_type)
    return make_text_udf(docs.sparkSession, predict_batch, result_type)(text_col)
