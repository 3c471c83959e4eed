"""Leaf operations on a node table: class percentages, predictions and incremental count updates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.class_counts import (
    get_class_count,
    get_majority_class,
    normalise_counts,
    total_count,
)
from foldwood.functions.expressions import prevent_pushdown
from foldwood.operators.batches import partial_sum_by_key
from foldwood.operators.trees.routing import TreeRouter
from foldwood.runtime import checkpoint

# Approximate limit on the instances a task buffers during map-side aggregation.
HELD_CELLS = 250_000


def normalise_class_counts(nodes: DataFrame) -> DataFrame:
    """Normalise leaf counts to one positive entry per label, and clear those of internal nodes."""
    leaf_counts = F.when(F.isnull("feature"), F.col("class_counts"))
    return nodes.withColumn("class_counts", normalise_counts(leaf_counts))


def explode_class_counts(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten a node table to one row per node and label."""
    return nodes.select(
        *by, "node_path", F.inline("class_counts"), "feature", "threshold"
    )


def leaf_percentages(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each leaf's class distribution as integer percentages.

    Percentages are truncated after floating-point division, so 29 of 100 gives 28.
    """
    leaves = normalise_class_counts(nodes.filter(F.isnull("feature")))
    return (
        leaves.withColumn("class_counts", prevent_pushdown(F.col("class_counts")))
        .withColumn("n_leaf", total_count(F.col("class_counts")))
        .select(*by, "node_path", F.inline("class_counts"), "n_leaf")
        .withColumn("percentage", F.expr("int(n / n_leaf * 100)"))
    )


def build_majority_router(
    nodes: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> TreeRouter:
    """Build a router that adds the ``prediction``, ``n_leaf`` and ``n_majority`` of a row's leaf.

    The prediction is the majority class, with ties going to the smallest label. It is null for a
    leaf without counts.
    """
    leaves = normalise_class_counts(nodes).withColumn(
        "_top", get_majority_class(F.col("class_counts"))
    )
    output_cols = {
        "prediction": F.col("_top.label"),
        "n_leaf": total_count(F.col("class_counts")),
        "n_majority": F.col("_top.n"),
    }
    return TreeRouter(leaves.withColumns(output_cols), features, by, list(output_cols))


def aggregate_instances(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    per_task: bool = False,
) -> DataFrame:
    """Count labelled rows as ``n`` per tree, feature vector and label, so each is routed once.

    With ``per_task``, aggregation is map-side only and needs no shuffle, so an instance may appear
    as several partial counts. This is cheaper when instances are routed once and summed afterwards.
    """
    labelled_df = df.filter(F.isnotnull("label"))
    if not per_task:
        return checkpoint(
            labelled_df.groupBy(*by, *features, "label").agg(F.count("*").alias("n"))
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Keeping each tree's instances contiguous improves compression in the next shuffle.
        return partial_sum_by_key(map(pa.table, batches), "n", HELD_CELLS, order=by)

    weighted_df = labelled_df.select(*by, *features, "label", F.expr("1L AS n"))
    return checkpoint(
        weighted_df.mapInArrow(aggregate_partition, weighted_df.schema.toNullable())
    )


def add_to_leaves(
    nodes: DataFrame, df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Route the labelled rows of ``df`` to their leaves and add them to the leaves' class counts.

    ``added_counts`` holds the part of each leaf's updated ``class_counts`` that came from ``df``.
    """
    instances = aggregate_instances(df, features, by, per_task=True)
    added_counts = (
        TreeRouter(nodes, features, by)
        .route(instances, n_rows=instances.count())
        .filter("leaf_path IS NOT NULL")
        .groupBy(*by, F.col("leaf_path").alias("node_path"), "label")
        .agg(F.sum("n").alias("n"))
        .groupBy(*by, "node_path")
        .agg(F.sort_array(F.collect_list(F.struct("label", "n"))).alias("added_counts"))
    )
    all_counts = F.flatten(F.array_compact(F.array("class_counts", "added_counts")))
    merged = F.when(F.isnull("feature"), normalise_counts(all_counts)).otherwise(
        F.col("class_counts")
    )
    return nodes.join(added_counts, [*by, "node_path"], "left").withColumn(
        "class_counts", merged
    )


def summarise_leaf_updates(
    updated_nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Summarise the output of ``add_to_leaves`` per leaf and label.

    ``n_stored`` is the previous count, ``n_added`` the increment and ``n`` their sum.
    """
    entries = updated_nodes.filter(F.isnull("feature")).select(
        *by, "node_path", "added_counts", F.inline("class_counts")
    )
    n_added = F.coalesce(
        get_class_count(F.col("added_counts"), F.col("label")), F.lit(0)
    )
    return entries.withColumn("n_added", n_added).selectExpr(
        *by, "node_path", "label", "n - n_added AS n_stored", "n_added", "n"
    )
