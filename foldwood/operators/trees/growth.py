"""Distributed training of any number of exact Gini trees at once.

Every distinct value is tried as a threshold and there is no depth limit, neither of which MLlib's
binned trees offer. As in PLANET (Panda et al., 2009), a node too large for one task is split by the
whole cluster, one level per pass, and the subtree of every smaller node is grown within a task.
Both paths choose the same splits, so the size limit affects only performance.

Folds with identical splits so far share a node and its instances. Instances are replicated only
where the trees diverge, and the copies are processed in batches of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwood.errors import EmptyTrainingSetError
from foldwood.functions.expressions import array_literal
from foldwood.operators.joins import lookup_join
from foldwood.operators.prepare import drop_incomplete
from foldwood.operators.trees.cells import (
    WeightedInstances,
    instance_size,
    build_training_instances,
)
from foldwood.operators.trees.large_nodes import (
    encode_branch_mask,
    get_node_key_columns,
    split_nodes,
    compute_value_ranges,
)
from foldwood.operators.trees.splits import (
    CANDIDATE,
    feature_name_expr,
    unpivot_features,
)
from foldwood.operators.trees.subtrees import finish_subtrees
from foldwood.runtime import checkpoint

# A node is large when its instances hold more values than this.
TASK_VALUES = 1_500_000
# Small nodes are grown in bundles of about this many values, to amortise Python UDF overhead.
BUNDLE_VALUES = 100_000
# Maximum size of a frontier batch, as a multiple of the total size of the training instances.
WAVE_COPIES = 4
LEVELS_PER_CHECKPOINT = 4


def grow_trees(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_depth: int | None = None,
) -> DataFrame:
    """Return the node table of one unpruned tree per ``by`` group, ignoring incomplete rows.

    Each node uses the split with the highest gain, breaking ties by the later feature and then the
    larger threshold. A node is a leaf if no split has positive gain or it is at ``max_depth``; the
    root has depth 0.
    """
    instances = build_training_instances(
        drop_incomplete(df, ["label", *features]), features, by
    )
    if instances.size == 0 and not by:
        raise EmptyTrainingSetError()
    nodes = grow_from_instances(instances, max_depth)
    return nodes.select(
        *by, "node_path", feature_name_expr(features), "threshold", "class_counts"
    )


def grow_from_instances(
    cells: WeightedInstances, max_depth: int | None = None
) -> DataFrame:
    """Grow trees from weighted instances, returning one row per tree, ``fold`` and ``node_path``.

    Each row has the node's chosen split, ``class_counts`` and ``held_counts``.
    """
    if max_depth is not None and max_depth < 0:
        raise ValueError(f"max_depth must not be negative, but is {max_depth}")
    roots = cells.table.withColumns(
        {"node_path": F.lit(""), "_branch": F.lit("1" * cells.n_folds)}
    )
    if cells.largest_tree <= TASK_VALUES:
        return _finish_in_tasks(roots, cells, cells.size, max_depth)

    ranges = compute_value_ranges(cells)
    node_dfs = [_build_node_template(cells).limit(0)]
    frontiers = [(roots, 0)]
    while frontiers:
        frontier, depth = frontiers.pop()
        for batch, small_size, large_size in _iter_frontier_batches(frontier, cells):
            if (
                large_size
                and depth % LEVELS_PER_CHECKPOINT == LEVELS_PER_CHECKPOINT - 1
            ):
                batch = checkpoint(batch)
            if small_size:
                small_df = batch.filter("NOT _large")
                node_dfs.append(
                    checkpoint(_finish_in_tasks(small_df, cells, small_size, max_depth))
                )
            if large_size:
                large_df = batch.filter("_large")
                can_split = depth != max_depth
                level_nodes = checkpoint(
                    split_nodes(large_df, cells, ranges if can_split else None)
                )
                node_dfs.append(level_nodes.drop("_branch"))
                if can_split:
                    frontiers.append(
                        (_advance_frontier(large_df, level_nodes, cells), depth + 1)
                    )
    return reduce(DataFrame.unionByName, node_dfs)


def _iter_frontier_batches(
    frontier: DataFrame, cells: WeightedInstances
) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield the frontier as ``(batch, small_size, large_size)``, adding a ``_large`` node flag."""
    node_keys = get_node_key_columns(cells)
    size = F.col("_size")
    first_fold = F.instr("_branch", "1")
    nodes = checkpoint(
        frontier.groupBy(*node_keys).agg(
            F.sum(instance_size(cells.features)).alias("_size")
        )
    )
    fold_sizes = nodes.groupBy(first_fold).agg(
        F.sum(size).alias("size"), F.sum(F.when(size > TASK_VALUES, size).otherwise(0))
    )
    batches: list[list[Row]] = []
    for fold_row in sorted(fold_sizes.collect()):
        if (
            not batches
            or sum(row.size for row in [*batches[-1], fold_row])
            > WAVE_COPIES * cells.size
        ):
            batches.append([])
        batches[-1].append(fold_row)
    for batch in batches:
        first_folds, total_sizes, large_sizes = zip(*batch)
        batch_nodes = nodes.filter(first_fold.isin(*first_folds)).withColumn(
            "_large", size > TASK_VALUES
        )
        yield lookup_join(frontier, batch_nodes.drop("_size"), node_keys), sum(
            total_sizes
        ) - sum(large_sizes), sum(large_sizes)


def _build_node_template(cells: WeightedInstances) -> DataFrame:
    """Build a DataFrame with the output schema of ``grow_from_instances``."""
    values = unpivot_features(cells.table, cells.features, [*cells.by, "label", "n"])
    count_exprs = (
        f"array(struct(label, n)) AS {name}" for name in ("class_counts", "held_counts")
    )
    return values.selectExpr(
        *cells.by, "0 AS fold", "'' AS node_path", *CANDIDATE, *count_exprs
    )


def _advance_frontier(
    frontier: DataFrame, level_nodes: DataFrame, cells: WeightedInstances
) -> DataFrame:
    """Route each instance to a child node once per distinct split, dropping instances in leaves."""
    node_keys = get_node_key_columns(cells)
    by_split = level_nodes.filter(F.isnotnull("threshold")).groupBy(
        *node_keys, *CANDIDATE
    )
    split = F.struct(
        *CANDIDATE, encode_branch_mask(F.col("_folds"), cells).alias("_askers")
    )
    node_splits = by_split.agg(F.collect_list("fold").alias("_folds")).groupBy(
        *node_keys
    )
    node_splits = checkpoint(node_splits.agg(F.collect_list(split).alias("_asked")))
    exploded_df = lookup_join(frontier, node_splits, node_keys).select(
        "*", F.inline("_asked")
    )

    value = F.get(F.array(*cells.features), "feature_index")
    is_categorical = array_literal(
        (name in cells.categorical for name in cells.features), "boolean"
    )
    condition = F.when(
        F.get(is_categorical, "feature_index"), value == F.col("threshold")
    )
    condition = condition.otherwise(value >= F.col("threshold"))
    return exploded_df.select(
        *cells.table.columns,
        F.concat("node_path", F.when(condition, "T").otherwise("F")).alias("node_path"),
        F.col("_askers").alias("_branch"),
    )


def _finish_in_tasks(
    frontier: DataFrame, cells: WeightedInstances, size: int, max_depth: int | None
) -> DataFrame:
    """Grow the full subtree under every ``frontier`` node. Each node must fit in a single task."""
    spark = frontier.sparkSession
    template = _build_node_template(cells)
    n_folds = cells.n_folds
    by = cells.by
    features = cells.features
    categorical = cells.categorical

    # Distribute a node's folds across several tasks only if cores would otherwise be idle.
    n_nodes = max(size // max(min(cells.largest_tree, TASK_VALUES), 1), 1)
    n_shards = min(cells.n_folds, -(-spark.sparkContext.defaultParallelism // n_nodes))

    def grow_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = pa.Table.from_batches(batches)
        folds = range(bundle["_part"][0].as_py(), n_folds, n_shards)
        for nodes in finish_subtrees(
            bundle, by, features, folds, categorical, max_depth
        ):
            yield from nodes.to_batches()

    n_bundles = size // BUNDLE_VALUES + 1
    bundle_id = F.pmod(
        F.xxhash64(*get_node_key_columns(cells)), F.lit(n_bundles)
    ) * n_shards + F.col("_part")
    # The work per byte is high, so fix the partition count to stop AQE from coalescing by size.
    n_partitions = min(
        n_bundles * n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    value_type = template.schema["threshold"].dataType
    return (
        frontier.withColumns({name: F.col(name).cast(value_type) for name in features})
        .withColumn("_part", F.explode(array_literal(range(n_shards), "int")))
        .withColumn("_bundle", bundle_id.cast("int"))
        .repartitionById(n_partitions, "_bundle")
        .groupBy("_bundle")
        .applyInArrow(grow_bundle, template.schema.toNullable())
    )
