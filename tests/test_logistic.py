"""Tests comparing logistic regression on passengers and trials with NumPy reference fits."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from foldwood.datasets import PASSENGER_FEATURES, PASSENGER_NUMBERS, TRIAL_FEATURES
from foldwood.errors import EmptyTrainingSetError
from foldwood.operators import pipelines
from foldwood.operators.linear import multinomial, newton
from foldwood.operators.linear.binary import DesignMatrix
from foldwood.plans.inputs import load_training_passengers
from foldwood.plans.inputs_sql import TRAINING_PASSENGERS
from foldwood.runtime import create_local_dataframe
from tests import brute_force
from tests.support import Tables

ORDERED_PASSENGERS_SQL = f"SELECT * FROM {TRAINING_PASSENGERS} ORDER BY passenger_id"
LATEST_MESSAGES_SQL = """
    SELECT * FROM passenger_feed QUALIFY
    row_number() OVER (PARTITION BY passenger_id ORDER BY sent_at DESC, message_id DESC) = 1"""


def cross_validate(passengers, n_folds: int, without: str | None = None):
    """Return the passengers with their fold, its training loss and out-of-fold probabilities."""
    fold_ids = brute_force.assign_chunks(len(passengers), n_folds)
    rows = passengers.assign(fold=fold_ids, is_open=False)
    features = [name for name in PASSENGER_FEATURES if name != without]
    for fold in range(n_folds):
        is_test = rows.fold == fold
        probs, loss = brute_force.predict_survival_probabilities(
            rows[~is_test], rows[is_test], features
        )
        is_separated = brute_force.has_one_sided_category(rows[~is_test], rows[is_test])
        rows.loc[is_test, "chance"], rows.loc[is_test, "loss"] = probs, loss
        rows.loc[is_test, "is_open"] = is_separated | (np.abs(probs - 0.5) < 1e-4)
    return rows


def assert_accuracy(accuracy: float, rows) -> None:
    """Check ``accuracy`` against the scored rows, allowing either class for ambiguous predictions."""
    scored = rows.dropna(subset="chance")
    is_correct = (scored.chance > 0.5) == scored.label
    lower = (is_correct & ~scored.is_open).mean()
    upper = (is_correct | scored.is_open).mean()
    assert lower - 1e-12 <= accuracy <= upper + 1e-12


def assert_scores(tables, scores, messages_sql: str) -> None:
    train = tables.sql_frame(ORDERED_PASSENGERS_SQL)
    messages = tables.sql_frame(f"SELECT * FROM ({messages_sql}) ORDER BY message_id")
    scores = scores.sort_values("message_id", ignore_index=True)
    assert scores[["message_id", "passenger_id"]].equals(
        messages[["message_id", "passenger_id"]]
    )

    messages = messages.replace([np.inf, -np.inf], np.nan)
    probs, _ = brute_force.predict_survival_probabilities(
        train, messages, PASSENGER_FEATURES
    )
    is_incomplete = messages[list(PASSENGER_FEATURES)].isna().any(axis=1)
    status = np.where(
        is_incomplete, "incomplete", np.where(np.isnan(probs), "unseen", "scored")
    )
    assert scores.status.tolist() == status.tolist()
    assert set(status) == {"incomplete", "unseen", "scored"}

    is_scored = status == "scored"
    assert scores[~is_scored][["probability", "prediction"]].isna().all(axis=None)
    assert (scores.prediction == (scores.probability > 0.5))[is_scored].all()
    is_stable = is_scored & ~brute_force.has_one_sided_category(train, messages)
    assert scores.probability[is_stable].to_numpy() == approx(
        probs[is_stable], abs=1e-3
    )


def test_coefficients(tables):
    passengers = tables.sql_frame(ORDERED_PASSENGERS_SQL)
    x = brute_force.design(passengers, passengers, PASSENGER_FEATURES)
    result = tables.frame("logistic_coefficients").sort_values("position")
    assert result.term.tolist() == ["(intercept)", *x.columns]
    assert result.position.tolist() == list(range(-1, x.shape[1]))
    assert set(result.n_rows) == {len(passengers)}

    y = passengers.label
    loss = brute_force.objective(x, y, result.coefficient.to_numpy())
    min_loss = brute_force.objective(x, y, brute_force.fit_logistic(x, y))
    assert result.log_loss.to_numpy() == approx(loss, abs=1e-11)
    assert loss == approx(min_loss, abs=1e-7)


def test_holdout_scores(tables):
    rows = tables.sql_frame(ORDERED_PASSENGERS_SQL).merge(
        tables.frame("logistic_holdout_scores"), how="outer"
    )
    assert rows.passenger_id.is_unique and rows.is_test.notna().all()
    train = rows[~rows.is_test]
    probs, min_loss = brute_force.predict_survival_probabilities(
        train, rows, PASSENGER_FEATURES
    )
    for column in ("log_odds", "probability", "prediction"):
        assert rows[column].isna().tolist() == np.isnan(probs).tolist()
    assert brute_force.log_loss(train.log_odds, train.label) == approx(
        min_loss, abs=1e-7
    )

    scored = rows.dropna(subset="log_odds")
    x = (
        brute_force.design(train, scored, PASSENGER_FEATURES)
        .assign(intercept=1.0)
        .to_numpy()
    )
    linear_fit = x @ np.linalg.lstsq(x, scored.log_odds)[0]
    assert linear_fit == approx(scored.log_odds.to_numpy(), abs=1e-7)
    assert scored.probability.to_numpy() == approx(
        brute_force.chance(scored.log_odds.to_numpy())
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_batch_scoring_with_reloaded_model(odd):
    scores = odd.frame("saved_model_batch_scoring")
    assert_scores(odd, scores, "SELECT DISTINCT * FROM passenger_feed")


def test_stream_scoring_keeps_latest_message(odd):
    assert_scores(odd, odd.frame("stream_passenger_scoring"), LATEST_MESSAGES_SQL)


def test_stream_scoring_with_sparse_vectors(odd, tiny_limits):
    assert_scores(odd, odd.frame("stream_passenger_scoring"), LATEST_MESSAGES_SQL)


def test_cross_validation(tables):
    expected = cross_validate(tables.sql_frame(ORDERED_PASSENGERS_SQL), 10)
    result = tables.frame("logistic_cross_validation")
    assert sorted(result.fold) == list(range(10))
    for row in result.itertuples():
        fold_rows = expected[expected.fold == row.fold]
        assert (row.n_train, row.n_test) == (
            len(expected) - len(fold_rows),
            len(fold_rows),
        )
        assert row.n_unseen == fold_rows.chance.isna().sum()
        assert row.train_log_loss == approx(fold_rows.loss.iloc[0], abs=1e-9)
        assert_accuracy(row.accuracy, fold_rows)
        assert_accuracy(row.recall_0, fold_rows[fold_rows.label == 0])


def test_ablation(tables):
    result = tables.frame("logistic_ablation").set_index("variant")
    assert sorted(result.index) == sorted(["baseline", *PASSENGER_NUMBERS])
    for variant, row in result.iterrows():
        expected = cross_validate(
            tables.sql_frame(ORDERED_PASSENGERS_SQL), 5, without=variant
        )
        assert row.train_log_loss == approx(
            expected.groupby("fold").loss.first().mean(), abs=1e-9
        )
        assert_accuracy(row.recall_0, expected[expected.label == 0])
        assert row.recall_change == row.recall_0 - result.recall_0["baseline"]
        assert row.importance == abs(row.recall_change)


def test_cross_validation_with_high_cardinality_port_codes(stray):
    passengers = stray.sql_frame(ORDERED_PASSENGERS_SQL)
    train = passengers[brute_force.assign_chunks(len(passengers), 10) > 0]
    # Single-class port codes are perfectly separated: in the limit they don't affect loss or other rows.
    mixed = train[~brute_force.has_one_sided_category(train, train)]
    _, loss = brute_force.predict_survival_probabilities(
        mixed, mixed, PASSENGER_FEATURES
    )
    first_fold = stray.frame("logistic_cross_validation").set_index("fold").loc[0]
    assert first_fold.train_log_loss == approx(loss * len(mixed) / len(train), abs=1e-8)
    encoded = brute_force.design(train, passengers, PASSENGER_FEATURES)
    assert first_fold.n_unseen == encoded.age.isna().sum()

    losses = stray.frame("logistic_ablation").set_index("variant").train_log_loss
    assert len(losses) == 6 and losses.idxmin() == "baseline"


def test_model_per_route_with_high_cardinality_port_codes(stray, request):
    test_model_per_route(stray, None, request)


def test_coefficients_with_category_lookup_table(odd, tiny_limits):
    test_coefficients(odd)


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_model_per_route(tables, limits, request):
    if limits:
        request.getfixturevalue(limits)
    passengers = tables.sql_frame(ORDERED_PASSENGERS_SQL)
    routes = {
        key: rows
        for key, rows in passengers.groupby("route_id")
        if rows.label.nunique() > 1
    }
    result = tables.frame("logistic_per_route")
    assert set(result.route_id) == set(routes)
    for route, fit in result.groupby("route_id"):
        x = brute_force.design(passengers, routes[route], PASSENGER_FEATURES)
        y = routes[route].label
        weights = (
            fit.set_index("term").coefficient[["(intercept)", *x.columns]].to_numpy()
        )
        assert len(fit) == len(weights) and set(fit.n_rows) == {len(y)}
        assert not weights[1:][x.nunique() == 1].any()
        varying = x.loc[:, x.nunique() > 1]
        min_loss = brute_force.objective(
            varying, y, brute_force.fit_logistic(varying, y, 0.3), 0.3
        )
        actual_loss = brute_force.objective(x, y, weights, 0.3)
        assert fit.objective.to_numpy() == approx(actual_loss, abs=1e-11)
        assert fit.objective.to_numpy() == approx(min_loss, abs=1e-9)


def test_multiclass_probabilities(tables):
    features = list(TRIAL_FEATURES)
    trials = tables.sql_frame("SELECT * FROM balance_trials ORDER BY trial_id")
    trials = trials.dropna(subset=features)
    result = tables.frame("balance_multiclass_logistic").sort_values("trial_id")
    assert result.trial_id.tolist() == trials.trial_id.tolist()
    assert result.label.tolist() == trials.label.tolist()
    probs = result[["p_b", "p_l", "p_r"]].to_numpy()
    assert probs.sum(axis=1) == approx(1)
    assert result.prediction.tolist() == [
        "BLR"[index] for index in probs.argmax(axis=1)
    ]

    # The loss is convex, so half the squared Newton decrement estimates the optimality gap.
    is_train = trials.label.isin(list("BLR")).to_numpy()
    x = np.c_[np.ones(is_train.sum()), trials[features][is_train]]
    p = probs[is_train]
    y_one_hot = np.array([trials.label[is_train] == label for label in "BLR"]).T
    gradient = np.einsum("nk,ni->ki", p - y_one_hot, x)[1:].ravel() / len(x)
    curvature = np.einsum("nk,kl->nkl", p, np.eye(3)) - np.einsum("nk,nl->nkl", p, p)
    hessian = np.einsum("nkl,ni,nj->kilj", curvature[:, 1:, 1:], x, x).reshape(
        10, 10
    ) / len(x)
    assert gradient @ np.linalg.solve(hessian, gradient) / 2 < 1e-5


def test_multiclass_loss_is_finite_and_near_minimum(spark, data_folder):
    large_tables = Tables(spark, data_folder / "sf0.1")
    rows = large_tables.frame("balance_multiclass_logistic").query(
        "label in ['B', 'L', 'R']"
    )
    rows = rows.merge(
        large_tables.sql_frame("SELECT * EXCLUDE (label) FROM balance_trials")
    )
    log_probs = np.log(rows[["p_b", "p_l", "p_r"]].to_numpy())
    y_one_hot = np.array([rows.label == label for label in "BLR"]).T

    # Recover the margins from rows without extreme probabilities; the gradient is 0 at the minimum.
    x = np.c_[np.ones(len(rows)), rows[list(TRIAL_FEATURES)]]
    is_stable = log_probs.min(axis=1) > -99
    margins = (
        x @ np.linalg.lstsq(x[is_stable], (log_probs - log_probs[:, :1])[is_stable])[0]
    )
    exact_log_probs = margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)
    assert np.abs((np.exp(exact_log_probs) - y_one_hot).T @ x / len(x)).max() < 1e-4
    assert -log_probs[y_one_hot].mean() == approx(
        -exact_log_probs[y_one_hot].mean(), abs=1e-3
    )


def test_multiclass_fit_converges_with_mislabelled_outlier(spark):
    base_df = spark.range(100_000).selectExpr(
        "IF((id % 2 = 0) = (id % 20 < 18), 'R', 'L') AS label",
        "IF(id % 2 = 0, 1, -1) AS x",
    )
    df = base_df.union(
        create_local_dataframe(spark, [("L", 1_000)], "label string, x int")
    )
    scored_df = multinomial.fit_multinomial(df, ["x"], ["L", "R"]).score(df)
    assert 0 < scored_df.filter("x = 1000").first().probabilities.L < 1e-300
    residuals_df = scored_df.selectExpr("x", "probabilities.R - int(label = 'R') AS r")
    assert list(residuals_df.selectExpr("avg(r)", "avg(r * x)").first()) == approx(
        [0, 0], abs=1e-5
    )


def test_multiclass_fit_with_single_training_class(spark):
    df = create_local_dataframe(
        spark, [("L", 1), ("L", 2), ("other", 3)], "label string, x int"
    )
    scored = multinomial.fit_multinomial(df, ["x"], ["L", "R"]).score(df).collect()
    assert {row.prediction for row in scored} == {"L"}
    assert [row.probabilities.L for row in scored] == approx([1, 1, 1])


def test_fit_pipeline_raises_on_empty_training_set(odd):
    empty_df = load_training_passengers(odd.spark, odd.folder).filter("age < 0")
    with pytest.raises(EmptyTrainingSetError):
        pipelines.fit_pipeline(
            empty_df, PASSENGER_FEATURES, pipelines.logistic_regression()
        )


def test_newton_stays_finite_on_separable_and_collinear_terms():
    x = np.c_[np.ones(20), np.arange(20.0), np.arange(20.0) * 2, np.ones(20)]
    design = DesignMatrix(np.tile(np.arange(4), (20, 1)), x, (x[:, 1] > 9).astype(int))
    free_mask = np.array([True, True, True, False])
    weights, objectives = newton.minimise(
        design.sums, np.zeros(4, int), np.array([20]), free_mask
    )
    assert np.isfinite(weights).all() and weights[-1] == 0
    assert objectives[0] < 1e-9
