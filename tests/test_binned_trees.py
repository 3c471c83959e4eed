"""Test that binned trees and sketches match the exact results within their error bounds."""

from __future__ import annotations

import numpy as np
from pytest import approx

from foldwood.datasets import PASSENGER_FEATURES, PASSENGER_NUMBERS
from foldwood.operators.trees import binning, splits
from foldwood.plans.inputs_sql import TRAINING_PASSENGERS
from tests import brute_force
from tests.support import assert_same_rows


def compute_exact_tree_accuracy(df) -> float:
    x = brute_force.design(df, df, PASSENGER_FEATURES).to_numpy()
    return np.mean(
        brute_force.ReferenceTree(x, df.label.tolist(), 5).predict(x) == df.label
    )


def get_values_near_quantile(values: np.ndarray, cut_index: int) -> list[float]:
    n = len(values)
    return [
        value
        for value in np.unique(values)
        if np.sum(values < value) <= (cut_index / 32 + 0.005) * n + 1
        and np.sum(values <= value) >= (cut_index / 32 - 0.005) * n - 1
    ]


def test_node_counts_match_routed_rows(tables):
    passengers = tables.sql_frame(TRAINING_PASSENGERS)
    nodes = tables.frame("binned_tree_nodes").set_index("node_path")
    rows_by_path, n_correct = {"": passengers}, 0
    for path, node in nodes.sort_index(key=lambda paths: paths.str.len()).iterrows():
        df = rows_by_path.pop(path)
        assert (
            0 < len(df) == node.n
            and df.label.sum() == node.n_survived
            and len(path) <= 5
        )
        assert node.prediction == (df.label.mean() > 0.5)
        if node.term is None:
            n_correct += np.sum(df.label == node.prediction)
            continue
        feature, is_indicator, category = node.term.partition("=")
        split_mask = (
            df[feature] == category if is_indicator else df[feature]
        ) > node.threshold
        rows_by_path |= {path + "T": df[split_mask], path + "F": df[~split_mask]}
    assert not rows_by_path
    n = len(passengers)
    assert n_correct / n >= compute_exact_tree_accuracy(passengers) - 0.01 - n**-0.5


def test_holdout_probabilities_match_leaf_positive_rates(tables):
    scores = tables.frame("tree_holdout_scores")
    df = tables.sql_frame(TRAINING_PASSENGERS).merge(scores, how="outer")
    assert df.passenger_id.is_unique and df.is_test.notna().all()
    train_df = df[~df.is_test]
    is_unseen = brute_force.design(train_df, df, PASSENGER_FEATURES).isna().any(axis=1)
    for column in ("leaf_id", "probability", "prediction"):
        assert df[column].isna().equals(is_unseen)

    scored_df = df[~is_unseen]
    positive_rates = scored_df.leaf_id.map(train_df.groupby("leaf_id").label.mean())
    assert scored_df.leaf_id.nunique() <= 32
    assert scored_df.probability.to_numpy() == approx(positive_rates.to_numpy())
    assert (scored_df.prediction == (positive_rates > 0.5)).all()
    accuracy = np.mean(train_df.prediction == train_df.label)
    assert (
        accuracy >= compute_exact_tree_accuracy(train_df) - 0.01 - len(train_df) ** -0.5
    )


def test_model_comparison_matches_individual_holdout_scores(tables):
    correct_by_model = {}
    for model in ("logistic", "tree"):
        df = (
            tables.frame(f"{model}_holdout_scores")
            .set_index("passenger_id")
            .sort_index()
        )
        scored_df = df[df.is_test].dropna()
        correct_by_model[model] = scored_df.label == scored_df.prediction
    expected = []
    for model, other in (("logistic", "tree"), ("tree", "logistic")):
        correct = correct_by_model[model]
        accuracy = correct_by_model[model].mean()
        counts = (
            len(df),
            df.is_test.sum(),
            len(correct),
            correct.sum(),
            (correct & ~correct_by_model[other]).sum(),
        )
        expected.append(
            (
                model,
                *counts,
                accuracy,
                1.96 * np.sqrt(accuracy * (1 - accuracy) / len(correct)),
            )
        )
    assert_same_rows(tables.query("logistic_vs_tree_comparison"), expected)


def test_thresholds_are_within_quantile_error_bounds(tables):
    passengers = tables.sql_frame(TRAINING_PASSENGERS)
    result = tables.frame("binned_split_thresholds").sort_values("cut")
    assert set(result.feature) == set(PASSENGER_NUMBERS) and set(result.n_rows) == {
        len(passengers)
    }
    for feature, cuts in result.groupby("feature"):
        assert (
            cuts.cut.tolist() == list(range(1, 32))
            and cuts.threshold.is_monotonic_increasing
        )
        for cut_index, threshold in zip(cuts.cut, cuts.threshold):
            assert threshold in get_values_near_quantile(
                passengers[feature].to_numpy(), cut_index
            )


def test_best_binned_split_maximizes_gain(tables):
    passengers = tables.sql_frame(TRAINING_PASSENGERS)
    result = tables.frame("binned_best_split")
    assert sorted(result.feature) == sorted(PASSENGER_NUMBERS)
    for row in result.itertuples():
        values = passengers[row.feature].to_numpy()
        distinct = np.unique(values)
        gains = brute_force.split_gains(
            values > distinct[:, None], passengers.label.to_numpy()
        )
        gain_by_threshold = dict(zip(distinct, gains))
        candidates = [
            get_values_near_quantile(values, cut_index) for cut_index in range(1, 32)
        ]
        assert (row.n_rows, row.n_true) == (len(values), np.sum(values > row.threshold))
        assert row.gain == approx(gain_by_threshold[row.threshold], abs=1e-12)
        assert any(row.threshold in thresholds for thresholds in candidates)
        assert all(
            min(map(gain_by_threshold.get, thresholds)) <= row.gain + 1e-12
            for thresholds in candidates
        )


def test_binning_handles_constant_feature_and_empty_input(spark):
    df = spark.range(10).selectExpr("int(id % 2) AS label", "-1.5e-7 AS x")
    assert_same_rows(
        binning.find_best_binned_splits(df, ["x"]), [("x", 10, -1.5e-7, 0, 0.0)]
    )
    assert binning.find_best_binned_splits(df.filter("label = 2"), ["x"]).count() == 0
    assert binning.compute_bin_thresholds(df.filter("label = 2"), ["x"]).count() == 0


def test_candidate_counts_per_route(tables):
    routes = tables.sql_frame(TRAINING_PASSENGERS).groupby("route_id")
    result = tables.frame("approx_candidate_counts")
    assert len(result) == len(PASSENGER_NUMBERS) * routes.ngroups
    for row in result.itertuples():
        values = routes.get_group(row.route_id)[row.feature]
        assert row.n_rows == len(values)
        assert row.n_distinct == approx(values.nunique(), rel=0.05)


def test_candidate_counts_handle_high_cardinality_and_signed_zeros(spark):
    df = spark.range(300_000).selectExpr(
        "id / 7 AS many", "(id % 2 - 0.5D) * 0 AS zero"
    )
    counts = splits.approx_candidate_counts(df, df.columns)
    estimates = dict(counts.select("feature", "n_distinct").collect())
    assert estimates == {"many": approx(300_000, rel=0.05), "zero": 1}
