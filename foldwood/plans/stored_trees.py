"""Queries that read, apply and update each rig's stored decision tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwood.datasets import TRIAL_FEATURES, TRIAL_LABELS
from foldwood.functions.class_counts import get_class_count
from foldwood.jobs.tree_updates import compare_with_retrained, merge_trials
from foldwood.operators import metrics
from foldwood.operators.trees import leaves, rules
from foldwood.operators.trees.routing import TreeRouter
from foldwood.runtime import checkpoint, new_output_path
from foldwood.sources.tables import read_rig_trees, read_table

_RIG = ("rig_id",)


def tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List stored nodes as SQL predicates, with leaf class counts, visiting true branches first."""
    return rules.tree_rules(read_rig_trees(spark, sf_dir), _RIG)


def leaf_percentages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each stored leaf's class counts to truncated integer percentages."""
    return leaves.leaf_percentages(read_rig_trees(spark, sf_dir), _RIG)


def tree_route(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each trial to a leaf of its rig's tree and attach that leaf's class counts."""
    class_counts = F.col("class_counts")
    count_cols = {
        f"n_{label.lower()}": get_class_count(class_counts, label)
        for label in TRIAL_LABELS
    }
    nodes = leaves.normalise_class_counts(read_rig_trees(spark, sf_dir)).withColumns(
        count_cols
    )
    router = TreeRouter(nodes, TRIAL_FEATURES, _RIG, list(count_cols))
    return router.route(_read_trials(spark, sf_dir).drop("label")).drop(*TRIAL_FEATURES)


def tree_majority_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each trial by its leaf's majority class, with that class's share of the leaf."""
    return _classify_trials(spark, sf_dir, _read_trials(spark, sf_dir)).select(
        "trial_id",
        "label",
        "prediction",
        F.try_divide("n_majority", "n_leaf").alias("share"),
    )


def stored_tree_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the five support-weighted metrics of each rig's tree on its labelled trials."""
    instance_counts = leaves.aggregate_instances(
        _read_trials(spark, sf_dir), TRIAL_FEATURES, _RIG
    )
    grouped = _classify_trials(spark, sf_dir, instance_counts).groupBy(
        *_RIG, "label", "prediction"
    )
    confusion_counts = checkpoint(grouped.agg(F.sum("n").alias("n")))
    rig_totals = confusion_counts.groupBy(*_RIG).agg(
        F.sum("n").alias("n_trials"), metrics.count_scored().alias("n_scored")
    )
    rig_metrics = metrics.compute_weighted_metrics(confusion_counts, _RIG).select(
        *_RIG, *metrics.METRIC_FORMULAS
    )
    return rig_totals.join(rig_metrics, list(_RIG), "left")


def leaf_counts_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all labelled trials into the leaf counts and write the updated trees.

    Return the counts added per leaf and label.
    """
    trees = read_rig_trees(spark, sf_dir)
    merged = merge_trials(
        trees, _read_trials(spark, sf_dir), new_output_path(spark, "rig-trees")
    )
    return leaves.summarise_leaf_updates(merged, _RIG)


def stored_vs_regrown_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each rig's stored tree with one retrained on its trials, to find trees to replace."""
    return compare_with_retrained(
        read_rig_trees(spark, sf_dir), _read_trials(spark, sf_dir)
    )


def _read_trials(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "balance_trials").drop("measured_at")


def _classify_trials(spark: SparkSession, sf_dir: str, trials: DataFrame) -> DataFrame:
    trees = read_rig_trees(spark, sf_dir)
    return leaves.build_majority_router(trees, TRIAL_FEATURES, _RIG).route(trials)
