"""Incrementally update each rig's decision tree with newly labelled trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import TRIAL_FEATURES, filter_valid_trials
from foldwood.operators.metrics import Z_95, count_where
from foldwood.operators.prepare import with_test_flag
from foldwood.operators.trees.growth import grow_trees
from foldwood.operators.trees.leaves import (
    add_to_leaves,
    aggregate_instances,
    build_majority_router,
)
from foldwood.runtime import checkpoint
from foldwood.sources.stored_table import StoredTable
from foldwood.sources.tables import SCHEMAS

_TREE_COLUMNS = (
    f"{SCHEMAS['rig_trees']}, added_counts array<struct<label: string, n: bigint>>"
)


def get_tree_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the tree node table that ``merge_trials`` maintains in ``folder``."""
    return StoredTable(spark, f"{folder}/trees", _TREE_COLUMNS)


def merge_trials(initial_trees: DataFrame, trials: DataFrame, folder: str) -> DataFrame:
    """Add labelled trials to the leaf counts and write a new version of the trees.

    The first run starts from ``initial_trees``, which is not modified; later runs resume from the
    latest version in ``folder``. Merged trial ids are stored alongside it, so reruns and
    overlapping inputs never double-count. A version is committed only once its trees are written.
    """
    spark = trials.sparkSession
    tree_table = get_tree_table(spark, folder)
    merged_ids = StoredTable(spark, f"{folder}/merged_trials", "trial_id bigint")
    version = tree_table.next_batch()

    nodes = initial_trees
    new_trials = trials.filter(F.isnotnull("label")).select(
        "trial_id", "rig_id", "label", *TRIAL_FEATURES
    )
    if version > 0:
        nodes = tree_table.read().drop("added_counts")
        new_trials = new_trials.join(
            merged_ids.read(before=version), "trial_id", "left_anti"
        )
    merged_ids.upsert(new_trials.select("trial_id"), version)
    tree_table.replace(
        add_to_leaves(nodes, new_trials, TRIAL_FEATURES, ["rig_id"]), version
    )
    return tree_table.read()


def compare_with_retrained(
    stored_trees: DataFrame, trials: DataFrame, z: float = Z_95
) -> DataFrame:
    """Evaluate each rig's stored tree against a retrained one, using a 70/30 train/test split.

    A trial that a tree cannot classify counts as incorrect. ``should_replace`` flags the rigs where
    the retrained tree is significantly better, according to McNemar's test on the trials that
    exactly one of the two trees classified correctly.
    """
    split = with_test_flag(filter_valid_trials(trials), ["trial_id"])
    retrained_trees = checkpoint(
        grow_trees(split.filter("NOT is_test"), TRIAL_FEATURES, ["rig_id"])
    )
    test_set = aggregate_instances(split.filter("is_test"), TRIAL_FEATURES, ["rig_id"])

    def with_correct_flag(
        instances: DataFrame, trees: DataFrame, flag_col: str
    ) -> DataFrame:
        predictions = build_majority_router(trees, TRIAL_FEATURES, ["rig_id"]).route(
            instances
        )
        return predictions.selectExpr(
            *instances.columns, f"prediction <=> label AS {flag_col}"
        )

    scored = with_correct_flag(
        checkpoint(with_correct_flag(test_set, stored_trees, "stored")),
        retrained_trees,
        "regrown",
    )
    rig_metrics = scored.groupBy("rig_id").agg(
        F.sum("n").alias("n_test"),
        count_where(F.col("stored")).alias("n_stored_correct"),
        count_where(F.col("regrown")).alias("n_regrown_correct"),
        count_where(F.expr("stored <> regrown")).alias("n_one_correct"),
    )
    improvement = F.expr("n_regrown_correct - n_stored_correct")
    return rig_metrics.withColumn(
        "should_replace", improvement > z * F.sqrt("n_one_correct")
    )
