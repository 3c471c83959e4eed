"""Tests for cluster scalability: query plans, bounded group sizes and shared storage."""

from __future__ import annotations

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from foldwood import runtime
from foldwood.operators import joins
from foldwood.operators.trees import leaves, routing, splits
from foldwood.operators.trees.routing import TreeRouter
from foldwood.operators.trees.subtrees import finish_subtrees
from foldwood.plans.inputs import build_trial_folds
from foldwood.runtime import create_local_dataframe
from foldwood.sources.csv_lines import parse_csv_lines
from foldwood.sources.ingest import get_accepted_rows
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 500, 1)) AS key"
    )


def test_salting_splits_hot_key_into_bounded_slices(spark, skewed):
    lookup_df = spark.range(500).selectExpr("int(id) AS key")
    salted_df, replicated_df = joins.add_salt_keys(
        skewed, lookup_df, ["key"], bundles=50, rows_per_slice=500
    )
    assert (
        salted_df.groupBy(*joins.SLICE_KEYS).count().agg(F.max("count")).first()[0]
        < 600
    )
    assert (
        salted_df.join(replicated_df, ["key", *joins.SLICE_KEYS]).count()
        == skewed.dropna().count()
    )
    assert replicated_df.count() < 3 * 500


@pytest.mark.parametrize(
    ("filter_keys", "most_shuffled"), [(1_000, 13_000), (0, 30_000)]
)
def test_unmatched_rows_bypass_shuffle(
    spark, skewed, tiny_limits, monkeypatch, filter_keys, most_shuffled
):
    original_join = joins._join_in_slices
    shuffled_counts = []

    def count_and_join(df, *args):
        shuffled_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "FILTER_KEYS", filter_keys)
    monkeypatch.setattr(joins, "_join_in_slices", count_and_join)
    lookup_df = spark.range(40).selectExpr("int(nullif(id, 1)) AS key", "-id AS value")
    values_by_key = dict(lookup_df.collect())
    expected = [(*row, values_by_key.get(row.key)) for row in skewed.collect()]
    assert_same_rows(joins.sparse_lookup_join(skewed, lookup_df, ["key"]), expected)
    assert 10_000 < sum(shuffled_counts) <= most_shuffled


def test_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, monkeypatch, plan_of
):
    lookup_df = spark.range(400).selectExpr(
        "nullif(id, 1) AS key", "repeat('x', int(id)) AS text"
    )
    broadcast_join_df = joins.lookup_join(skewed, lookup_df, ["key"], "left")
    assert not any(
        marker in plan_of(broadcast_join_df)
        for marker in ("hashpartitioning", "_slice")
    )

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    salted_join_df = joins.lookup_join(skewed, lookup_df, ["key"], "left")
    assert "_slice" in plan_of(salted_join_df)
    assert_same_rows(salted_join_df, broadcast_join_df)


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_routing_reaches_leaves_of_deep_tree(spark, limits, request):
    if limits:
        request.getfixturevalue(limits)
    depth = 36
    nodes = [("T" * level, "x", level + 1) for level in range(depth)]
    nodes += [(("T" * level + "F")[:depth], None, None) for level in range(depth + 1)]
    nodes_df = create_local_dataframe(
        spark, nodes, "node_path string, feature string, threshold int"
    )
    router = TreeRouter(nodes_df, ["x"])
    expected = [(x, ("T" * x + "F")[:depth]) for x in range(depth + 2)]
    assert_same_rows(router.route(spark.range(depth + 2).toDF("x")), expected)


def test_paged_routing_applies_only_to_large_trees(spark, monkeypatch):
    deep_tree = [(0, "T" * level, "x", level + 1) for level in range(5)]
    deep_tree += [(0, ("T" * level + "F")[:5], None, None) for level in range(6)]
    stump = [(1, "", "x", 3), (1, "T", None, None), (1, "F", None, None)]
    schema = "tree bigint, node_path string, feature string, threshold int"
    monkeypatch.setattr(routing, "PAGE_LEVELS", 2)
    router = TreeRouter(
        create_local_dataframe(spark, deep_tree + stump, schema), ["x"], ["tree"]
    )
    checkpointed = []
    monkeypatch.setattr(routing, "checkpoint", lambda df: checkpointed.append(df) or df)

    routed_df = router.route(
        spark.range(14).selectExpr("id % 2 AS tree", "id DIV 2 AS x")
    )
    expected_deep_rows = [(0, x, ("T" * x + "F")[:5]) for x in range(7)]
    assert_same_rows(
        routed_df, expected_deep_rows + [(1, x, "FT"[x > 2]) for x in range(7)]
    )
    assert {row.tree for df in checkpointed for row in df.collect()} == {0}


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("out_of_fold_predictions", 3),
        ("fold_train_test_sets", 2),
        ("stored_vs_regrown_trees", 2),
    ],
)
def test_trials_scan_count_is_bounded(odd, monkeypatch, name, most):
    trials_df = odd.table("balance_trials")
    rows_scanned = odd.spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    instrumented_df = trials_df.mapInArrow(count_scanned_rows, trials_df.schema)
    for module in ("inputs", "stored_trees"):
        monkeypatch.setattr(
            f"foldwood.plans.{module}.read_table", lambda *_: instrumented_df
        )
    odd.query(name).collect()
    assert trials_df.count() <= rows_scanned.value <= most * trials_df.count()


@pytest.fixture
def stumps(spark):
    """Return decision stumps with keys 0, 2 and null, each splitting on ``x >= 1``."""
    stump = [
        ("", "x", 1, None),
        ("T", None, None, [{"label": "a", "n": 5}]),
        ("F", None, None, []),
    ]
    schema = """key bigint, node_path string, feature string, threshold int,
        class_counts array<struct<label: string, n: bigint>>"""
    return create_local_dataframe(
        spark, [(key, *node) for key in (0, 2, None) for node in stump], schema
    )


def test_leaf_merge_preaggregates_without_shuffle(stumps, skewed, monkeypatch, plan_of):
    checkpointed = []
    monkeypatch.setattr(leaves, "checkpoint", lambda df: checkpointed.append(df) or df)
    input_df = skewed.selectExpr("key", "id % 2 AS x", "'a' AS label")
    leaves.add_to_leaves(stumps, input_df, ["x"], ["key"])
    (partial_counts_df,) = checkpointed
    assert "Exchange" not in plan_of(partial_counts_df)
    assert (
        partial_counts_df.filter("key = 0").count()
        <= 2 * input_df.rdd.getNumPartitions()
    )


@pytest.mark.parametrize("copies", [0, 40])
def test_partial_counts_are_summed_per_leaf(
    spark, stumps, tiny_limits, monkeypatch, copies
):
    monkeypatch.setattr(leaves, "HELD_CELLS", 4)
    valid_rows = [
        (1, 0, 1, None, "a"),
        (1, 0, 1, None, "a"),
        (2, 0, 7, 0, "a"),
        (3, 0, 0, 0, ""),
    ]
    dropped_rows = [
        (4, 0, None, 0, "a"),
        (5, 0, 1, 0, None),
        (6, None, 1, 0, "a"),
        (7, 1, 1, 0, "a"),
    ]
    schema = "id bigint, key bigint, x int, unasked int, label string"
    input_df = create_local_dataframe(
        spark, (valid_rows + dropped_rows) * copies, schema
    ).repartition(4)
    merged_df = leaves.add_to_leaves(stumps, input_df, ["x", "unasked"], ["key"])
    expected = [(key, "T", "a", 5, 0, 5) for key in (2, None)]
    expected += [(0, "T", "a", 5, 3 * copies, 5 + 3 * copies)]
    expected += [(0, "F", "", 0, copies, copies)] if copies else []
    assert_same_rows(leaves.summarise_leaf_updates(merged_df, ["key"]), expected)


def test_routing_partitions_scale_with_row_count_without_forcing_buffered_shuffle(
    spark,
):
    session = spark.newSession()
    for shuffle_partitions, expected in ((70, [40, 200]), (500, [40, 4_000])):
        session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
        assert [
            routing._choose_partition_count(session, n) for n in (5 * 10**6, 5 * 10**8)
        ] == expected


def test_routing_preserves_rows_without_matching_tree(odd):
    router = TreeRouter(
        odd.table("rig_trees").filter("FALSE"), ["left_weight"], ["rig_id"]
    )
    trials_df = odd.table("balance_trials")
    expected_df = trials_df.withColumn("leaf_path", F.lit(None).cast("string"))
    assert_same_rows(router.route(trials_df), expected_df)


@pytest.fixture
def measured(skewed):
    """Return the skewed rows with two features and a label, each containing some nulls."""
    return skewed.selectExpr(
        "key",
        "nullif(pmod(hash(id), 12), 0) AS a",
        "nullif(pmod(hash(id, 1), 90), 0) AS b",
        "IF(key = 2, 1, nullif(pmod(hash(id, 2), 4), 0)) AS label",
    )


def test_best_split_for_small_groups_uses_one_shuffle(measured, monkeypatch, plan_of):
    original_winners = splits.winners
    captured_dfs = []

    def capture_best_splits(*args):
        captured_dfs.append(original_winners(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(splits, "winners", capture_best_splits)
    splits.find_best_split(measured, ["a", "b"], ["key"])
    plan = plan_of(captured_dfs[-1])
    assert plan.count(") Exchange") == 1 and "ExistingRDD" not in plan
    keys = {row.key for row in captured_dfs[-1].collect()}
    assert len(keys) > 400 and 0 not in keys


def test_low_cardinality_groups_avoid_raw_row_shuffle(skewed, plan_of):
    input_df = skewed.selectExpr("key", "id % 2 AS a", "1 AS label")
    assert "Union" not in plan_of(splits.find_best_split(input_df, ["a"], ["key"]))


@pytest.mark.parametrize("kept", ["TRUE", "FALSE"])
def test_split_strategies_agree_on_nulls_ties_and_duplicates(
    measured, monkeypatch, kept
):
    input_df = (
        measured.union(measured.filter("a < 3"))
        .withColumn("twin", F.col("a"))
        .filter(kept)
    )
    size_based_splits = splits.find_best_split(input_df, ["a", "b", "twin"], ["key"])
    monkeypatch.setattr(splits, "_scattered_groups", lambda *_: (F.lit(False), 0))
    histogram_splits = splits.find_best_split(input_df, ["a", "b", "twin"], ["key"])
    assert size_based_splits.schema == histogram_splits.schema
    assert_same_rows(size_based_splits, histogram_splits, tolerance=0)


def test_folds_are_assigned_without_shuffle(sample, plan_of):
    assert "Exchange" not in plan_of(
        build_trial_folds(sample.spark, sample.folder, 100).test_rows(3)
    )


def test_filters_and_projections_are_pushed_down(sample, plan_of):
    plan = plan_of(sample.query("split_candidates"))
    assert "IsNotNull(embarked)" in plan and "In(survived, [0,1])" in plan
    assert "full_name" not in plan


@pytest.mark.parametrize("name", ["logistic_holdout_scores", "tree_holdout_scores"])
def test_scoring_uses_no_shuffles_or_udfs(sample, plan_of, name):
    plan = plan_of(sample.query(name))
    assert not any(marker in plan for marker in ("Exchange", "UDF", "Python"))


def test_status_filter_does_not_repeat_parsing(sample, plan_of):
    parsed_df = parse_csv_lines(sample.table("manifest_lines"), "a int, b double")
    filtered_df = get_accepted_rows(parsed_df).filter("a > b")
    assert plan_of(filtered_df).count("regexp_extract_all") == 1


def test_task_code_unpickles_without_importing_foldwood(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'foldwood' not in sys.modules"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    pickled_task = cloudpickle.dumps(finish_subtrees)
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=pickled_task, cwd=tmp_path, env=environment, check=True
    )


def test_intermediate_output_paths_are_unique_and_under_shared_folder(spark):
    session = spark.newSession()
    assert runtime.new_output_path(session, "x").startswith(
        runtime.get_shared_folder(spark).rstrip("/")
    )
    assert runtime.new_output_path(session, "x") != runtime.new_output_path(
        session, "x"
    )


def test_cluster_never_falls_back_to_local_folder():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
    assert runtime.get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_cluster_session({}))


def test_jobs_leave_nothing_cached(sample):
    for name in (
        "logistic_cross_validation",
        "balance_rows_ingest",
        "sparse_elastic_net_fit",
    ):
        sample.query(name)
    assert sample.spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
