"""Test elastic-net fits and correlations on sparse samples against dense NumPy implementations."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from foldwood.datasets import parse_binary_samples
from foldwood.errors import EmptyTrainingSetError
from foldwood.jobs import sparse
from foldwood.operators.correlation import sparse_correlations
from foldwood.operators.linear.elastic_net import fit_elastic_nets
from foldwood.plans.raw_files_sql import SPARSE_VECTORS_INGEST
from tests import brute_force
from tests.support import assert_same_rows, create_lines_df


@cache
def dense_samples(tables) -> tuple[pd.DataFrame, pd.Series]:
    """Return a dense feature matrix with one column per observed position, and the labels."""
    entries = tables.sql_frame(
        f"SELECT * FROM ({SPARSE_VECTORS_INGEST}) WHERE label IN (0, 1)"
    )
    keys = ["file_id", "line_no"]
    x = entries.pivot(index=keys, columns="position", values="value").fillna(0.0)
    return x.drop(columns=-1, errors="ignore"), entries.groupby(keys).label.first()


@cache
def best_weights(tables, penalty: float) -> np.ndarray:
    return brute_force.fit_logistic(*dense_samples(tables), penalty, 0.8)


def validate_fit_and_get_objective(tables, fit: pd.DataFrame, penalty: float) -> float:
    """Assert that the fit's rows are consistent and return its objective value."""
    (x, y), fit = dense_samples(tables), fit.sort_values("position")
    weights = fit.coefficient.to_numpy()
    assert fit.position.tolist() == [-1, *x.columns]
    assert not weights[1:][x.nunique() == 1].any()
    objective = brute_force.objective(x, y, weights, penalty, 0.8)
    assert fit.objective.to_numpy() == approx(objective, abs=1e-11)
    return objective


def compute_expected_correlations(variables: pd.DataFrame) -> list[tuple]:
    corr_matrix = variables.corr().to_dict()
    has_variance = (variables.nunique() > 1).to_dict()
    return [
        (
            a,
            b,
            len(variables),
            corr_matrix[a][b] if has_variance[a] and has_variance[b] else None,
        )
        for a, b in combinations(sorted(variables.columns), 2)
    ]


def test_ten_iterations_close_most_of_the_gap(tables):
    (x, y), fit = dense_samples(tables), tables.frame("sparse_elastic_net_fit")
    assert set(fit.n_samples) == {len(y)}
    baseline = brute_force.log_loss(np.log(y.mean() / (1 - y.mean())), y.to_numpy())
    optimum = brute_force.objective(x, y, best_weights(tables, 0.3), 0.3, 0.8)
    assert (
        validate_fit_and_get_objective(tables, fit, 0.3) - optimum
        <= 0.1 * (baseline - optimum) + 1e-12
    )


def test_sweep_converges_for_every_penalty(tables):
    fits = tables.frame("elastic_net_penalty_sweep")
    assert set(fits.penalty) == {0.3, 0.1, 0.03, 0.01}
    for penalty, fit in fits.groupby("penalty"):
        optimal_weights = best_weights(tables, penalty)
        optimum = brute_force.objective(
            *dense_samples(tables), optimal_weights, penalty, 0.8
        )
        assert validate_fit_and_get_objective(tables, fit, penalty) == approx(
            optimum, abs=1e-8
        )
        assert set(fit.n_selected) == {
            np.count_nonzero(fit.coefficient[fit.position >= 0])
        }


def test_scores_are_those_of_the_minimiser(tables):
    (x, y), weights = dense_samples(tables), best_weights(tables, 0.3)
    scores = (
        tables.frame("sparse_elastic_net_scores").set_index(x.index.names).sort_index()
    )
    assert scores.index.equals(x.index) and (scores.label == y).all()
    expected = brute_force.chance(weights[0] + x.to_numpy() @ weights[1:])
    assert scores.probability.to_numpy() == approx(expected, abs=1e-4)
    assert (scores.prediction == (scores.probability > 0.5)).all()


def test_fit_and_scores_when_features_exceed_broadcast_limit(odd, tiny_limits):
    test_ten_iterations_close_most_of_the_gap(odd)
    test_scores_are_those_of_the_minimiser(odd)


def test_correlations(tables):
    x, y = dense_samples(tables)
    expected = compute_expected_correlations(pd.concat([x, y.rename(-1)], axis=1))
    assert_same_rows(tables.query("sparse_feature_correlation"), expected)


def test_correlations_across_tiles(odd, tiny_limits):
    test_correlations(odd)


def test_correlations_are_numerically_stable_with_large_offsets(spark):
    values = np.random.default_rng(1).integers(0, 9, size=(50, 2))
    lines = [f"{a % 2} 1:{10**9 + a} 2:{10**9 - a + b} 3:0.1" for a, b in values]
    a, b = values.T
    expected = compute_expected_correlations(
        pd.DataFrame({-1: a % 2, 0: a, 1: b - a, 2: 0.1})
    )
    actual = sparse_correlations(parse_binary_samples(create_lines_df(spark, lines)))
    assert_same_rows(actual, expected, tolerance=1e-9)


def test_scoring_ignores_unseen_features(spark):
    (fit,) = fit_elastic_nets(
        parse_binary_samples(create_lines_df(spark, ["1 5:1", "0 9:1"] * 5))
    )
    test_df = parse_binary_samples(
        create_lines_df(spark, ["1 5:1", "1 2:7 5:1 6:7 99:7"])
    )
    baseline, with_unseen = fit.score(test_df).collect()
    assert baseline.probability == with_unseen.probability > 0.5


def test_label_only_lines_fit_intercept_only_model(spark):
    (row,) = sparse.run_elastic_net(
        spark, create_lines_df(spark, ["1", "1", "1", "0"])
    ).collect()
    assert (row.position, row.coefficient) == (-1, approx(np.log(3)))


def test_no_valid_samples_raises(spark):
    with pytest.raises(EmptyTrainingSetError):
        sparse.run_elastic_net(spark, create_lines_df(spark, ["", "2 1:1", "1 0:1"]))
