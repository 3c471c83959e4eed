"""Tests comparing ROC metrics at every threshold with a brute-force pairwise reference."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from foldwood.datasets import PASSENGER_FEATURES
from foldwood.operators.roc import roc_point_per_row
from foldwood.plans.inputs_sql import TRAINING_PASSENGERS
from foldwood.runtime import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows

METRIC_COLUMNS = ["recall_1", "recall_0", "accuracy", "auc"]
SCORES_SCHEMA = "id int, label int, probability double"


def assert_roc_metrics(rows) -> None:
    assert rows[rows.probability.isna()][METRIC_COLUMNS].isna().all(axis=None)
    scored = rows.dropna(subset="probability")
    probs = scored.probability.to_numpy()
    is_positive = scored.label.to_numpy() == 1
    is_correct = (probs >= probs[:, None]) == is_positive
    assert scored.recall_1.to_numpy() == approx(is_correct[:, is_positive].mean(axis=1))
    assert scored.recall_0.to_numpy() == approx(
        is_correct[:, ~is_positive].mean(axis=1)
    )
    assert scored.accuracy.to_numpy() == approx(is_correct.mean(axis=1))
    auc = (1 + np.sign(probs[is_positive][:, None] - probs[~is_positive]).mean()) / 2
    assert scored.auc.to_numpy() == approx(auc)


def test_survival_roc_curve_uses_holdout_predictions(tables):
    rows = tables.frame("survival_roc_curve")
    assert_roc_metrics(rows)

    passengers = tables.sql_frame(f"SELECT * FROM {TRAINING_PASSENGERS}").set_index(
        "passenger_id"
    )
    train = passengers.drop(rows.passenger_id)
    test = passengers.loc[rows.passenger_id]
    assert len(test) == approx(0.3 * len(passengers), abs=2 * len(passengers) ** 0.5)
    probs, _ = brute_force.predict_survival_probabilities(
        train, test, PASSENGER_FEATURES
    )
    is_stable = ~brute_force.has_one_sided_category(train, test)
    assert rows.probability.to_numpy()[is_stable] == approx(
        probs[is_stable], abs=0.01, nan_ok=True
    )


def test_roc_handles_ties_and_unscored_rows_across_key_ranges(spark, tiny_limits):
    rng = np.random.default_rng(0)
    probs = [*rng.integers(0, 41, 200) / 40, *[0.5] * 100]
    rows = [(i, int(rng.random() < prob), prob) for i, prob in enumerate(probs)]
    result = roc_point_per_row(
        create_local_dataframe(spark, [*rows, (-1, 1, None)], SCORES_SCHEMA), ["id"]
    ).toPandas()
    assert sorted(result.id) == list(range(-1, len(rows)))
    assert_roc_metrics(result)


@pytest.mark.parametrize(
    "expected",
    [
        [],
        [(1, 1, 0.2, 1.0, None, 1.0, None), (2, 1, 0.7, 0.5, None, 0.5, None)],
        [(1, 0, 0.2, None, 0.0, 0.0, None), (2, 0, 0.7, None, 0.5, 0.5, None)],
    ],
)
def test_recall_and_auc_are_null_for_missing_class(spark, expected):
    scored_df = create_local_dataframe(
        spark, [row[:3] for row in expected], SCORES_SCHEMA
    )
    assert_same_rows(roc_point_per_row(scored_df, ["id"]), expected)
