"""Convert trees to human-readable rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.class_counts import format_histogram
from foldwood.operators.joins import lookup_join
from foldwood.operators.ordering import KeyRanges, with_running_totals
from foldwood.operators.trees.leaves import normalise_class_counts


def tree_rules(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each node with its ``predicate``, a SQL filter for the rows that reach it.

    ``visit_order`` is the pre-order position, with the true subtree first. ``histogram`` shows a
    leaf's class counts. The predicate is null if an ancestor is missing or has an incomplete split.
    """
    formatted = normalise_class_counts(nodes).select(
        *by,
        "node_path",
        F.isnull("feature").alias("is_leaf"),
        format_histogram(F.col("class_counts")).alias("histogram"),
        F.translate("node_path", "TF", "FT").alias("_true_first"),
        F.lit(1).alias("_one"),
    )
    ranges = KeyRanges.over(formatted, [*by, "_true_first"])
    ordered = with_running_totals(formatted, ["_one"], by, ranges)
    return ordered.join(
        _build_path_predicates(nodes, by), [*by, "node_path"], "left"
    ).selectExpr(
        *by,
        "node_path",
        "length(node_path) AS depth",
        "int(_one_before) AS visit_order",
        "is_leaf",
        "IF(node_path = '', 'TRUE', predicate) AS predicate",
        "histogram",
    )


def _build_path_predicates(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each non-root node's predicate from the split conditions of its ancestors.

    A path's prefixes are its ancestors, so one join finds them all, at any depth.
    """
    ancestors = (
        nodes.filter("node_path <> ''")
        .select(
            *by,
            "node_path",
            F.expr("explode(sequence(0, length(node_path) - 1)) AS _depth"),
        )
        .withColumn("_ancestor", F.expr("left(node_path, _depth)"))
    )
    splits = nodes.filter("feature IS NOT NULL AND threshold IS NOT NULL").select(
        *by, F.col("node_path").alias("_ancestor"), "feature", "threshold"
    )
    condition = "feature || IF(substr(node_path, _depth + 1, 1) = 'T', ' >= ', ' < ') || threshold"
    return (
        lookup_join(ancestors, splits, [*by, "_ancestor"])
        .groupBy(*by, "node_path")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(_depth, {condition} AS text))) AS _steps"
            )
        )
        .filter("size(_steps) = length(node_path)")
        .select(
            *by, "node_path", F.array_join("_steps.text", " AND ").alias("predicate")
        )
    )
