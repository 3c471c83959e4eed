"""Cross-validation of the exact decision tree.

The trees of all folds are grown together from one aggregation of the rows. Each fold's test rows
propagate down its tree as held-out counts on the weighted instances, so every node can be evaluated
on unseen rows, and only per-row predictions need another scan. Rows must be labelled and have no
missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwood.functions.class_counts import (
    get_class_count,
    get_majority_class,
    total_count,
)
from foldwood.operators import metrics
from foldwood.operators.folds import Folds
from foldwood.operators.prepare import BASELINE, build_constant_variants
from foldwood.operators.trees.cells import (
    WeightedInstances,
    count_by_chunk,
    build_fold_instances,
)
from foldwood.operators.trees.growth import grow_from_instances
from foldwood.operators.trees.routing import TreeRouter
from foldwood.operators.trees.splits import feature_name_expr
from foldwood.runtime import checkpoint


def compute_fold_metrics(
    folds: Folds,
    features: Sequence[str],
    counting_methods: Sequence[str] = (metrics.STANDARD,),
    max_depth: int | None = None,
) -> DataFrame:
    """Compute train, test and tree sizes and five weighted metrics per fold and counting method."""
    return fold_report(folds, features, counting_methods, max_depth).drop(
        "n_train_correct"
    )


def fold_report(
    folds: Folds,
    features: Sequence[str],
    counting_methods: Sequence[str] = (metrics.STANDARD,),
    max_depth: int | None = None,
) -> DataFrame:
    """Return ``compute_fold_metrics`` output plus ``n_train_correct``, to measure overfitting."""
    confusion = checkpoint(
        _grow_and_evaluate(_instances_from_folds(folds, features), max_depth)
    )
    sizes = confusion.groupBy("fold").agg(
        (folds.n_rows - F.sum("n")).alias("n_train"),
        F.sum("n").alias("n_test"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("n_train_correct").alias("n_train_correct"),
        metrics.count_correct().alias("n_correct"),
    )
    return sizes.join(
        metrics.compute_weighted_metrics(confusion, ["fold"], counting_methods).drop(
            "n"
        ),
        "fold",
    )


def out_of_fold_predictions(
    folds: Folds, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys``, ``fold`` and out-of-fold ``prediction`` of each test row.

    ``label_share`` is the proportion of the row's label in its leaf; a low value suggests that the
    row may be mislabelled.
    """
    counts = F.col("class_counts")
    leaf_cols = {
        "prediction": _majority_label_expr(),
        "n_leaf": total_count(counts),
        "class_counts": counts,
    }
    visited_nodes = checkpoint(
        grow_from_instances(_instances_from_folds(folds, features))
        .filter("size(held_counts) > 0")
        .select(
            "fold",
            "node_path",
            feature_name_expr(features),
            "threshold",
            *(
                F.when(F.isnull("threshold"), expr).alias(name)
                for name, expr in leaf_cols.items()
            ),
        )
    )
    test_df = folds.rows.filter(F.col("chunk") < folds.n_folds).select(
        *keys, F.col("chunk").alias("fold"), "label", *features
    )
    router = TreeRouter(visited_nodes, features, ["fold"], list(leaf_cols))
    return router.route(test_df, rows_per_tree=folds.n_rows // folds.n_folds).select(
        *keys,
        "fold",
        "label",
        "prediction",
        (get_class_count(counts, F.col("label")) / F.col("n_leaf")).alias(
            "label_share"
        ),
    )


def cross_validate_depths(folds: Folds, features: Sequence[str]) -> DataFrame:
    """The cross-validated accuracy under every depth limit; ``is_best`` marks the first best one.

    A depth-limited tree is the top of the unlimited one, so each fold's tree is grown only once.
    """
    node_correct = get_class_count(F.col("held_counts"), F.col("prediction"))
    root_test_count = F.when(
        F.col("node_path") == "", total_count(F.col("held_counts"))
    )
    per_depth = (
        grow_from_instances(_instances_from_folds(folds, features))
        .withColumn("prediction", _majority_label_expr())
        .groupBy(F.length("node_path").alias("max_depth"))
        .agg(
            F.sum(F.when(F.isnull("threshold"), node_correct).otherwise(0)).alias(
                "in_leaves"
            ),
            F.sum(F.when(F.isnull("threshold"), 0).otherwise(node_correct)).alias(
                "if_cut_here"
            ),
            F.sum(root_test_count).alias("n_tested"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per depth.
    depth_window = Window.orderBy("max_depth")
    rank_window = Window.orderBy(F.desc("n_correct"), "max_depth")
    n_correct = F.sum("in_leaves").over(depth_window) + F.col("if_cut_here")
    return per_depth.withColumn("n_correct", n_correct).select(
        "max_depth",
        "n_correct",
        (F.col("n_correct") / F.first("n_tested").over(depth_window)).alias("accuracy"),
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def compute_ablation_counts(
    chunked_df: DataFrame,
    n_folds: int,
    features: Sequence[str],
    ablated_features: Sequence[str],
    categorical: Sequence[str] = (),
    max_depth: int | None = None,
) -> DataFrame:
    """Compute confusion counts per fold and ``variant`` (baseline, or one feature set to its mean).

    A constant column has no valid split, whatever its value, so 0 is used in place of the mean.
    The trees of all variants and folds are grown together.
    """
    constants = dict.fromkeys(ablated_features, 0)
    variants = build_constant_variants(
        count_by_chunk(chunked_df, features), constants, with_baseline=True
    )
    counts = variants.groupBy("variant", *features, "label", "chunk").agg(
        F.sum("n").alias("n")
    )
    instances = build_fold_instances(
        counts, n_folds, features, ["variant"], categorical
    )
    return _grow_and_evaluate(instances, max_depth).filter(F.isnotnull("label"))


def feature_ablation(folds: Folds, features: Sequence[str]) -> DataFrame:
    """Compute the change in per-label recall when each feature is replaced by its mean."""
    recalls = (
        compute_ablation_counts(folds.rows, folds.n_folds, features, features)
        .groupBy("variant", "label")
        .agg(
            F.sum("n").alias("support"), metrics.accuracy_expr().alias("ablated_recall")
        )
    )
    is_baseline = F.col("variant") == BASELINE
    baseline = F.max(F.when(is_baseline, F.col("ablated_recall"))).over(
        Window.partitionBy("label")
    )
    comparison = (
        recalls.withColumn("base_recall", baseline)
        .filter(~is_baseline)
        .selectExpr(
            "variant AS feature", "label", "support", "base_recall", "ablated_recall"
        )
    )
    return metrics.with_recall_change(comparison, "ablated_recall", "base_recall")


def _instances_from_folds(folds: Folds, features: Sequence[str]) -> WeightedInstances:
    return build_fold_instances(
        count_by_chunk(folds.rows, features), folds.n_folds, features
    )


def _majority_label_expr() -> Column:
    return get_majority_class(F.col("class_counts"))["label"]


def _grow_and_evaluate(
    instances: WeightedInstances, max_depth: int | None
) -> DataFrame:
    """Grow the trees and compute their confusion counts.

    Sum ``n_leaves`` and ``n_train_correct`` over a tree's output rows to get its totals. Leaves
    that no test row reaches are counted in rows with a null label.
    """
    leaves = grow_from_instances(instances, max_depth).filter(F.isnull("threshold"))
    test_counts = F.posexplode_outer("held_counts").alias("place", "tested")
    is_first_entry = F.expr("nvl(place, 0) = 0")
    return (
        leaves.select(
            *instances.by,
            "fold",
            get_majority_class(F.col("class_counts")).alias("top"),
            test_counts,
        )
        .groupBy(
            *instances.by,
            "fold",
            "tested.label",
            F.col("top.label").alias("prediction"),
        )
        .agg(
            F.sum("tested.n").alias("n"),
            F.count_if(is_first_entry).alias("n_leaves"),
            F.sum(F.when(is_first_entry, F.col("top.n"))).alias("n_train_correct"),
        )
    )
