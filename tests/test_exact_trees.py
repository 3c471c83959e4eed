"""Exact trees and their cross-validation, against a brute-force learner."""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline

from foldwood.datasets import PASSENGER_NUMBERS, TRIAL_FEATURES
from foldwood.errors import EmptyTrainingSetError
from foldwood.operators.folds import contiguous_folds
from foldwood.operators.metrics import COUNTINGS, METRIC_FORMULAS
from foldwood.operators.prepare import with_test_flag
from foldwood.operators.trees import growth, large_nodes, splits
from foldwood.operators.trees.classifier import ExactTreeClassifier, ExactTreeModel
from foldwood.operators.trees.growth import grow_trees
from foldwood.operators.trees.leaves import explode_class_counts
from foldwood.operators.trees.rules import tree_rules
from foldwood.operators.trees.subtrees import finish_subtrees
from foldwood.operators.trees.validation import compute_fold_metrics, fold_report
from foldwood.plans.inputs import build_trial_folds
from foldwood.plans.inputs_sql import TRAINING_PASSENGERS, TRAINING_TRIALS
from foldwood.plans.raw_files_sql import BALANCE_ROWS_INGEST
from foldwood.plans.stored_trees_sql import CLASSIFIED_TRIALS
from foldwood.runtime import create_local_dataframe
from tests.brute_force import ReferenceTree, assign_chunks, compute_weighted_metrics
from tests.support import assert_same_rows

FEATURES = list(TRIAL_FEATURES)
ORDERED_TRIALS_SQL = f"SELECT * FROM {TRAINING_TRIALS} ORDER BY trial_id"
ORDERED_PASSENGERS_SQL = f"SELECT * FROM {TRAINING_PASSENGERS} ORDER BY passenger_id"
ORDERED_VALID_LINES_SQL = (
    f"SELECT * FROM ({BALANCE_ROWS_INGEST}) WHERE status = 'ok' ORDER BY row_position"
)


@pytest.fixture(params=["in tasks", "on the cluster"])
def either_way(request):
    """Runs a test with the usual limits, and again with the upper levels split by Spark."""
    if request.param == "on the cluster":
        request.getfixturevalue("tiny_limits")


def fit_reference_tree(trials, features=FEATURES) -> ReferenceTree:
    return ReferenceTree(trials[features].to_numpy(), trials.label)


@cache
def fold_trees(
    tables, statement: str, n_folds: int, n_chunks: int, without: str | None = None
):
    """Per fold: its tree, its test rows, and the path that each of those takes."""
    trials = tables.sql_frame(statement)
    if without:
        trials[without] = trials[without].mean()
    chunk = assign_chunks(len(trials), n_chunks)
    folds = [
        (fit_reference_tree(trials[chunk != fold]), trials[chunk == fold])
        for fold in range(n_folds)
    ]
    return [
        (t, rows, [t.path_of(x) for x in rows[FEATURES].to_numpy()])
        for t, rows in folds
    ]


def balance_scale_grid(spark):
    """Every setting of four values from 1 to 5, labelled by the side that it tips the beam to."""
    settings = product(range(1, 6), repeat=4)
    rows = [("LBR"[1 - np.sign(a * b - c * d)], a, b, c, d) for a, b, c, d in settings]
    return create_local_dataframe(
        spark, rows, "label string, " + ", ".join(f"{f} int" for f in FEATURES)
    )


def fit_tree_nodes(spark, rows: list[tuple], **options):
    table = create_local_dataframe(spark, rows, "label string, a double, b double")
    return explode_class_counts(grow_trees(table, ["a", "b"], **options))


def test_one_tree(tables):
    expected = fit_reference_tree(tables.sql_frame(ORDERED_TRIALS_SQL)).records(
        FEATURES
    )
    assert_same_rows(tables.query("exact_tree_nodes"), expected)


def test_continuous_features(tables, either_way):
    passengers = tables.sql_frame(TRAINING_PASSENGERS)
    features = list(PASSENGER_NUMBERS)
    expected = ReferenceTree(
        passengers[features].to_numpy(), passengers.label.tolist(), 5
    ).records(features)
    assert_same_rows(tables.query("exact_tree_continuous"), expected)


def test_tree_per_rig(tables, either_way):
    rigs = tables.sql_frame(ORDERED_TRIALS_SQL).groupby("rig_id")
    expected = [
        (rig, *node)
        for rig, own in rigs
        for node in fit_reference_tree(own).records(FEATURES)
    ]
    assert_same_rows(tables.query("exact_tree_per_rig"), expected)


def test_scoring_of_unlabelled_trials(tables):
    tree = fit_reference_tree(tables.sql_frame(ORDERED_TRIALS_SQL))
    unlabelled = tables.sql_frame("SELECT * FROM balance_trials WHERE label IS NULL")
    expected = []
    for trial_id, *x in (
        unlabelled[["trial_id", *FEATURES]].dropna().itertuples(index=False)
    ):
        path = tree.path_of(x)
        counts = tree.nodes[path][2]
        expected.append(
            (trial_id, path, tree.verdict(path), counts.total(), max(counts.values()))
        )
    assert expected
    assert_same_rows(tables.query("exact_tree_scoring"), expected)


def test_fold_measures(odd, either_way):
    expected = []
    for fold, (tree, rows, paths) in enumerate(
        fold_trees(odd, ORDERED_TRIALS_SQL, 100, 101)
    ):
        predictions = [tree.verdict(path) for path in paths]
        n_leaves = sum(feature is None for feature, _, _ in tree.nodes.values())
        sizes = (
            tree.nodes[""][2].total(),
            len(rows),
            n_leaves,
            sum(rows.label == predictions),
        )
        expected.append(
            (fold, *sizes, *compute_weighted_metrics(rows.label, predictions))
        )
    assert_same_rows(odd.query("cross_validation_fold_measures"), expected)


def test_out_of_fold_predictions(odd, either_way):
    expected = []
    for fold, (tree, rows, paths) in enumerate(
        fold_trees(odd, ORDERED_TRIALS_SQL, 100, 100)
    ):
        for trial_id, label, path in zip(rows.trial_id, rows.label, paths):
            counts = tree.nodes[path][2]
            share = counts[label] / counts.total()
            expected.append((trial_id, fold, label, tree.verdict(path), share))
    assert_same_rows(odd.query("out_of_fold_predictions"), expected)


def test_depth_selection(odd):
    folds = fold_trees(odd, ORDERED_TRIALS_SQL, 100, 100)
    tested = [
        (tree, *pair) for tree, rows, paths in folds for pair in zip(rows.label, paths)
    ]
    deepest = max(len(path) for tree, _, _ in folds for path in tree.nodes)
    correct = [
        sum(tree.verdict(path[:depth]) == label for tree, label, path in tested)
        for depth in range(deepest + 1)
    ]
    best = correct.index(max(correct))
    expected = [
        (depth, n, n / len(tested), depth == best) for depth, n in enumerate(correct)
    ]
    assert_same_rows(odd.query("tree_depth_selection"), expected)


def test_ablation(odd, either_way):
    def hits(label: str, without: str | None) -> list[bool]:
        return [
            tree.verdict(path) == label
            for tree, rows, paths in fold_trees(odd, ORDERED_TRIALS_SQL, 5, 5, without)
            for own, path in zip(rows.label, paths)
            if own == label
        ]

    expected = []
    for feature, label in product(
        FEATURES, set(odd.sql_frame(ORDERED_TRIALS_SQL).label)
    ):
        base = np.mean(hits(label, None))
        ablated = np.mean(hits(label, feature))
        support = len(hits(label, None))
        change = ablated - base
        expected.append((feature, label, support, base, ablated, change, abs(change)))
    assert_same_rows(odd.query("exact_tree_ablation"), expected)


def test_cross_validation_of_raw_lines(odd):
    folds = fold_trees(odd, ORDERED_VALID_LINES_SQL, 100, 101)
    expected = []
    for counting in COUNTINGS:
        per_fold = [
            compute_weighted_metrics(
                rows.label, [tree.verdict(path) for path in paths], counting
            )
            for tree, rows, paths in folds
        ]
        means = np.mean(per_fold, axis=0)
        half_width = 1.96 * np.sqrt(means[0] * (1 - means[0]) / 50)
        expected.append(
            (counting, odd.sql(ORDERED_VALID_LINES_SQL).num_rows, *means, half_width)
        )
    assert_same_rows(odd.query("balance_tree_cross_validation"), expected)


def test_each_fold_of_the_raw_lines_is_reported(odd):
    expected = [
        (
            fold,
            counting,
            *compute_weighted_metrics(
                rows.label, list(map(tree.verdict, paths)), counting
            ),
        )
        for fold, (tree, rows, paths) in enumerate(
            fold_trees(odd, ORDERED_VALID_LINES_SQL, 100, 101)
        )
        for counting in COUNTINGS
    ]
    reported = odd.query("balance_fold_measures").select(
        "fold", "counting", *METRIC_FORMULAS
    )
    assert_same_rows(reported, expected)


def test_rules_of_the_grown_tree(odd):
    tree = fit_reference_tree(odd.sql_frame(ORDERED_TRIALS_SQL))

    def visit(path: str, conditions: list[str]) -> list[tuple]:
        feature, threshold, counts = tree.nodes[path]
        predicate = " AND ".join(conditions) or "TRUE"
        if feature is None:
            histogram = ",".join(f"{label}:{n}" for label, n in sorted(counts.items()))
            return [(path, True, predicate, histogram)]
        true, false = (
            f"{FEATURES[feature]} {sign} {int(threshold)}" for sign in (">=", "<")
        )
        below = visit(path + "T", [*conditions, true]) + visit(
            path + "F", [*conditions, false]
        )
        return [(path, False, predicate, None), *below]

    expected = [
        (path, len(path), turn, *rest)
        for turn, (path, *rest) in enumerate(visit("", []))
    ]
    assert_same_rows(odd.query("exact_tree_rules"), expected)


def test_stored_against_regrown_trees(tables):
    sides = with_test_flag(
        tables.table("balance_trials").select("trial_id"), ["trial_id"]
    )
    usable = f"SELECT * FROM {CLASSIFIED_TRIALS} SEMI JOIN {TRAINING_TRIALS} USING (trial_id)"
    expected = []
    for rig, trials in (
        tables.sql_frame(usable).merge(sides.toPandas()).groupby("rig_id")
    ):
        training = trials[~trials.is_test]
        tested = trials[trials.is_test]
        guesses = (
            fit_reference_tree(training).predict(tested[FEATURES].to_numpy())
            if len(training)
            else None
        )
        stored = tested.label == tested.prediction
        regrown = tested.label == guesses
        counts = len(tested), stored.sum(), regrown.sum(), (stored != regrown).sum()
        if len(tested):
            expected.append(
                (rig, *counts, counts[2] - counts[1] > 1.96 * counts[3] ** 0.5)
            )
    assert_same_rows(tables.query("stored_vs_regrown_trees"), expected)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*(st.integers(0, top) for top in (2, 5, 3, 200))),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([None, 0, 2]),
    st.sampled_from([1, 2**40]),
)
def test_a_task_grows_what_brute_force_grows(rows, max_depth, copies):
    tree, label, a, b = np.array(rows).T
    held = pa.scalar([], pa.list_(pa.struct({"fold": pa.int32(), "n": pa.int64()})))
    shared = {"node_path": "", "_branch": "1", "n": copies, "held": held}
    shared = {name: pa.repeat(value, len(rows)) for name, value in shared.items()}
    cells = pa.table({"tree": tree, "a": a, "b": b, "label": label, **shared})
    grown = pa.concat_tables(
        finish_subtrees(cells, ["tree"], ["a", "b"], max_depth=max_depth)
    )
    found = {own: {} for own in tree}
    for node in grown.to_pylist():
        counts = {entry["label"]: entry["n"] / copies for entry in node["class_counts"]}
        found[node["tree"]][node["node_path"]] = (
            node["feature_index"],
            node["threshold"],
            counts,
        )
    for own, nodes in found.items():
        assert (
            nodes
            == ReferenceTree(
                np.c_[a, b][tree == own], label[tree == own], max_depth
            ).nodes
        )


def test_a_tie_between_features_goes_to_the_last(spark):
    best = splits.find_best_split(balance_scale_grid(spark), FEATURES).first()
    assert (best.n, best.feature, best.threshold, best.n_true) == (
        625,
        "right_distance",
        3,
        375,
    )
    assert best.gain == pytest.approx(0.063397, abs=1e-6)


def test_no_question_helps_with_exclusive_or(spark):
    rows = [
        ("even" if a == b else "odd", a, b) for a, b in product((0.0, 1.0), repeat=2)
    ]
    only_a_root = [("", "even", 2, None, None), ("", "odd", 2, None, None)]
    assert_same_rows(fit_tree_nodes(spark, rows), only_a_root)


def test_a_large_node_without_gain_is_a_leaf(spark, tiny_limits):
    rows = [("same", float(a), 0.0) for a in range(300)]
    assert_same_rows(fit_tree_nodes(spark, rows), [("", "same", 300, None, None)])


@pytest.mark.parametrize("max_depth", [0, 1])
def test_the_depth_limit_stops_large_nodes(spark, tiny_limits, max_depth):
    rows = balance_scale_grid(spark)
    trials = rows.toPandas()
    expected = ReferenceTree(
        trials[FEATURES].to_numpy(), trials.label, max_depth
    ).records(FEATURES)
    assert_same_rows(
        explode_class_counts(grow_trees(rows, FEATURES, max_depth=max_depth)), expected
    )


def test_an_empty_training_set_fails_clearly(spark):
    with pytest.raises(EmptyTrainingSetError):
        fit_tree_nodes(
            spark, [(None, 1.0, 1.0), ("x", float("nan"), 1.0), ("x", 1.0, None)]
        )


def test_no_rows_give_no_trees_per_group(spark):
    assert (
        grow_trees(
            balance_scale_grid(spark).where("FALSE"), FEATURES[1:], by=FEATURES[:1]
        ).count()
        == 0
    )


def test_stray_labels_in_one_tree_and_in_many(stray):
    test_one_tree(stray)
    test_tree_per_rig(stray, None)


def assert_fold_report(
    actual,
    rows,
    features: list[str],
    n_folds: int,
    n_chunks: int,
    max_depth: int | None,
) -> None:
    chunk = assign_chunks(len(rows), n_chunks)
    x = rows[features].to_numpy()
    expected = []
    for fold in range(n_folds):
        tree = ReferenceTree(
            x[chunk != fold], rows.label[chunk != fold].tolist(), max_depth
        )
        labels = rows.label[chunk == fold]
        predictions = tree.predict(x[chunk == fold])
        n_leaves = sum(feature is None for feature, _, _ in tree.nodes.values())
        sizes = (len(rows) - len(labels), len(labels), n_leaves)
        fitted = rows.label[chunk != fold] == tree.predict(x[chunk != fold])
        n_correct = sum(fitted), sum(labels == predictions)
        expected.append(
            (fold, *sizes, *n_correct, *compute_weighted_metrics(labels, predictions))
        )
    assert_same_rows(actual.drop("counting"), expected)


def test_stray_labels_in_cross_validation(stray, either_way, monkeypatch):
    monkeypatch.setattr(growth, "WAVE_COPIES", 1)
    report = fold_report(
        build_trial_folds(stray.spark, stray.folder, 3), FEATURES, max_depth=2
    )
    assert_fold_report(report, stray.sql_frame(ORDERED_TRIALS_SQL), FEATURES, 3, 3, 2)


def test_cross_validation_on_continuous_features(sample, either_way):
    passengers = sample.sql_frame(ORDERED_PASSENGERS_SQL)
    report = sample.query("exact_tree_continuous_cross_validation", n_folds=10)
    assert_fold_report(report, passengers, list(PASSENGER_NUMBERS), 10, 11, 5)


def test_a_hundred_continuous_folds_and_their_means(sample, caplog):
    with caplog.at_level("INFO", "foldwood"):
        report = sample.query("exact_tree_continuous_cross_validation")
    passengers = sample.sql_frame(ORDERED_PASSENGERS_SQL)
    assert_fold_report(report, passengers, list(PASSENGER_NUMBERS), 100, 101, 5)
    assert "Means over the folds" in caplog.text and all(
        name in caplog.text for name in METRIC_FORMULAS
    )


def test_folds_that_agree_share_their_cells(spark, monkeypatch):
    # Every row is distinct, but the two coarse features decide the upper levels in every fold.
    rows = spark.range(1_200).selectExpr(
        "id",
        "id % 2 AS a",
        "id % 3 DIV 2 AS b",
        "IF(id % 2 = 0, 0, 1 + id % 3 DIV 2) AS label",
    )
    finish, finished = growth._finish_in_tasks, []

    def count_and_finish(frontier, *rest):
        finished.append(frontier.count())
        return finish(frontier, *rest)

    monkeypatch.setattr(growth, "TASK_VALUES", 2_500)
    monkeypatch.setattr(growth, "_finish_in_tasks", count_and_finish)
    measures = compute_fold_metrics(
        contiguous_folds(rows, ["id"], 50), ["id", "a", "b"]
    )
    assert {(row.n_leaves, row.accuracy) for row in measures.collect()} == {(3, 1.0)}
    assert sum(finished) == 600


def test_only_values_near_the_best_cut_are_shuffled(spark, monkeypatch):
    rows = spark.range(4_000).selectExpr("id", "id * 1237 % 4000 AS x")
    rows = rows.selectExpr("*", "int((x >= 1700) <> (id % 10 = 0)) AS label")
    search = large_nodes._search_range
    searched = spark.sparkContext.accumulator(0)

    def count_and_search(node, is_categorical, histogram, outside):
        searched.add(len(histogram))
        return search(node, is_categorical, histogram, outside)

    monkeypatch.setattr(growth, "TASK_VALUES", 10_000)
    monkeypatch.setattr(large_nodes, "_search_range", count_and_search)
    report = fold_report(contiguous_folds(rows, ["id"], 5, 1), ["x"], max_depth=1)
    assert_fold_report(report, rows.toPandas(), ["x"], 5, 6, 1)
    assert 0 < searched.value < 1_000


@pytest.mark.parametrize("n_labels", [2, 7])
def test_skipping_ranges_changes_no_tree_on_noise_ties_and_odd_rows(
    spark, monkeypatch, n_labels
):
    # ``b`` mirrors ``a``, so that their best cuts tie. The labels depend only faintly on either.
    random = np.random.default_rng(n_labels)
    a = random.normal(size=1_500).round(2)
    a[::5], a[::101], a[::103], a[::107] = 0.0, np.inf, -np.inf, -0.0
    labels = (random.integers(n_labels, size=len(a)) + (a > 1.5) * n_labels).clip(
        max=n_labels - 1
    )
    records = [
        (i, int(label), float(x), float(-x))
        for i, (label, x) in enumerate(zip(labels, a))
    ]
    columns = "id int, label int, a double, b double"
    rows = create_local_dataframe(spark, records, columns)
    incomplete = [(0, None, 1.0, 1.0), (1, 0, None, 1.0), (2, 0, float("nan"), 1.0)]
    odd_rows = create_local_dataframe(
        spark, records + records[:300] + incomplete, columns
    )
    odd_rows = odd_rows.selectExpr("*", "nullif(id % 2, 0) AS tree")
    in_tasks = grow_trees(odd_rows, ["a", "b"], ["tree"], 2)
    in_tasks = explode_class_counts(in_tasks, ["tree"]).collect()

    monkeypatch.setattr(growth, "TASK_VALUES", 300)
    report = fold_report(contiguous_folds(rows, ["id"], 4, 1), ["a", "b"], max_depth=2)
    assert_fold_report(report, rows.toPandas(), ["a", "b"], 4, 5, 2)
    on_the_cluster = grow_trees(odd_rows, ["a", "b"], ["tree"], 2)
    assert_same_rows(explode_class_counts(on_the_cluster, ["tree"]), in_tasks)


def test_the_estimator_fits_a_pipeline_and_survives_a_trip_through_storage(
    spark, tmp_path
):
    rows = balance_scale_grid(spark).withColumnRenamed("label", "tilt")
    stage = ExactTreeClassifier(inputCols=FEATURES, labelCol="tilt")
    Pipeline(stages=[stage]).fit(rows).stages[0].nodes.write.parquet(
        str(tmp_path / "tree")
    )
    model = ExactTreeModel(spark.read.parquet(str(tmp_path / "tree")), FEATURES)
    assert model.transform(rows).where("prediction = tilt").count() == 625


def test_a_rule_selects_the_training_rows_of_its_leaf(spark):
    rows = balance_scale_grid(spark)
    for rule in (
        tree_rules(grow_trees(rows, FEATURES, max_depth=2)).where("is_leaf").collect()
    ):
        counts = sorted(rows.where(rule.predicate).groupBy("label").count().collect())
        assert rule.histogram == ",".join(f"{label}:{n}" for label, n in counts)
