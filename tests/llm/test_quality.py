"""Tests for quality classifier held-out accuracy and ordinal regression parameter recovery."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from foldwood.llm import quality
from foldwood.llm.ordinal import SparseMatrix, fit_ordinal
from foldwood.llm.tables import CLEAN, JUNK, TOXIC, read_documents, read_ratings


def test_predicted_grades_match_held_out_ratings(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    docs_df = read_documents(spark, folder)
    ratings_df = read_ratings(spark, folder)
    model = quality.fit_quality_model(docs_df, ratings_df.where("doc_id % 5 > 0"))
    held_out_df = docs_df.join(ratings_df.where("doc_id % 5 = 0"), "doc_id")
    graded_df = (
        quality.grade_documents(held_out_df, model, CLEAN).drop("text").toPandas()
    )

    pass_rate = (graded_df.tail_probability >= 0.5).groupby(graded_df.grade).mean()
    assert (
        pass_rate[CLEAN] >= 0.99
        and pass_rate[TOXIC] <= 0.08
        and pass_rate[JUNK] <= 0.02
    )
    assert graded_df.groupby("grade").expected_grade.mean().tolist() == approx(
        [0, 1, 2], abs=0.3
    )


def test_fit_ordinal_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 4))
    levels = np.searchsorted(
        [-2.0, 0.0, 0.5], x @ [2.0, -1.0, 0, 0] + rng.logistic(size=len(x))
    )
    weights, thresholds = fit_ordinal(
        SparseMatrix(*np.nonzero(x), x.ravel(), x.shape), levels, 0.1
    )
    assert weights == approx([2, -1, 0, 0], abs=0.08)
    assert thresholds == approx([-2, 0, 0.5], abs=0.08)
