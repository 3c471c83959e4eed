"""Distributed split search for nodes too large for one task, across all folds that share them.

Rows are first counted per value range of each feature. As in CLOUDS (Alsabti et al., 1998), this
gives the exact gain at each range boundary and an upper bound on the gain within each range. Only
ranges that may contain a fold's best split are then counted per distinct value, once for all folds.
Each task searches one such range, excluding each fold's holdout rows in turn. Rows outside its
range are passed to it only as a few aggregate statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwood.functions.class_counts import total_count
from foldwood.functions.expressions import array_literal
from foldwood.functions.impurity import gain_upper_bound, gini_gain
from foldwood.operators.folds import explode_folds
from foldwood.operators.joins import lookup_join
from foldwood.operators.ordering import KeyRanges
from foldwood.operators.trees.cells import WeightedInstances
from foldwood.operators.trees.splits import (
    CANDIDATE,
    unpivot_features,
    compute_cumulative_stats,
)
from foldwood.operators.trees.sweep import (
    NodeStats,
    PrefixStats,
    select_int_dtype,
    sum_by_key,
    sweep_splits,
)
from foldwood.runtime import checkpoint

# More ranges give tighter upper bounds, but each range is counted per node, label and fold.
RANGES_PER_FEATURE = 64
# A range is skipped only if its upper bound is at least this far below the best boundary gain.
# The margin is much larger than the tie tolerance and floating-point error.
GAIN_MARGIN = 1e-6


def get_node_key_columns(instances: WeightedInstances) -> list[str]:
    """Return the node key columns. ``_branch`` has one digit per fold: 1 if it shares the node."""
    return [*instances.by, "node_path", "_branch"]


def encode_branch_mask(folds: Column, instances: WeightedInstances) -> Column:
    """Encode an array of fold indices as a ``_branch`` mask."""
    all_folds = array_literal(range(instances.n_folds), "int")
    bits = F.transform(
        all_folds, lambda fold: F.array_contains(folds, fold).cast("int")
    )
    return F.array_join(bits.cast("array<string>"), "")


def compute_value_ranges(instances: WeightedInstances) -> KeyRanges:
    """Partition split candidates into task-sized ranges, subdivided at each feature's quantiles."""
    values = unpivot_features(instances.table, instances.features)
    ranges = KeyRanges.over(values, CANDIDATE)
    if not isinstance(values.schema["threshold"].dataType, NumericType):
        return ranges
    probabilities = (cut / RANGES_PER_FEATURE for cut in range(RANGES_PER_FEATURE))
    cut_points = F.percentile_approx(
        "threshold", array_literal(probabilities, "double")
    )
    quantiles = values.groupBy("feature_index").agg(cut_points.alias("cuts"))
    return ranges.also_starting_at(quantiles.withColumn("threshold", F.explode("cuts")))


def split_nodes(
    frontier: DataFrame, instances: WeightedInstances, ranges: KeyRanges | None
) -> DataFrame:
    """Return the best split, ``class_counts`` and ``held_counts`` per node and ``fold``.

    The split is null if no candidate has positive gain, or if ``ranges`` is None.
    """

    def collect_class_counts(count_col: str) -> Column:
        entry = F.when(
            F.col(count_col) > 0, F.struct("label", F.col(count_col).alias("n"))
        )
        return F.sort_array(F.collect_list(entry))

    if ranges is None:
        node_stats = _count_per_fold(
            _entries(frontier, instances), instances, ["label"]
        )
        split_cols = [F.lit(None).alias(name) for name in CANDIDATE]
    else:
        values = _assign_value_ranges(frontier, instances, ranges)
        range_counts = checkpoint(
            _count_per_fold(values, instances, ["feature_index", "_range", "label"])
        )
        # The ranges of any single feature cover every row exactly once.
        per_label = range_counts.filter("feature_index = 0").groupBy(
            *get_node_key_columns(instances), "fold", "label"
        )
        counts = per_label.agg(F.sum("n").alias("n"), F.sum("n_held").alias("n_held"))
        node_stats = counts.unionByName(
            _find_best_split_per_range(frontier, instances, ranges, range_counts), True
        )
        best_split = F.max(F.when(F.col("gain") > 0, F.struct("gain", *CANDIDATE)))
        split_cols = [best_split[name].alias(name) for name in CANDIDATE]
    return node_stats.groupBy(*get_node_key_columns(instances), "fold").agg(
        *split_cols,
        collect_class_counts("n").alias("class_counts"),
        collect_class_counts("n_held").alias("held_counts"),
    )


def _find_best_split_per_range(
    frontier: DataFrame,
    instances: WeightedInstances,
    ranges: KeyRanges,
    range_counts: DataFrame,
) -> DataFrame:
    node_keys = get_node_key_columns(instances)
    label_stats = F.collect_list(F.struct("label", "n_before", "n_total")).alias(
        "labels"
    )
    range_order = KeyRanges(("feature_index", "_range"), cuts=())
    partitioned_counts = range_counts.repartition(*node_keys, "fold")
    range_stats = compute_cumulative_stats(
        partitioned_counts,
        [*node_keys, "fold"],
        range_order,
        label_stats,
        whole_groups=True,
    )
    range_stats = checkpoint(_prune_candidate_ranges(range_stats, instances))

    candidate_ranges = range_stats.groupBy(*node_keys).agg(
        F.collect_set("_range").alias("_wanted")
    )
    histogram = (
        _assign_value_ranges(
            lookup_join(frontier, candidate_ranges, node_keys),
            instances,
            ranges,
            "_wanted",
        )
        .filter(F.array_contains("_wanted", F.col("_range")))
        .groupBy(*node_keys, *CANDIDATE, "_range", "label", "fold")
        .agg(F.sum("n").alias("n"))
    )

    range_keys = [*node_keys, "feature_index", "_range"]
    is_categorical = [name in instances.categorical for name in instances.features]
    schema = histogram.select(
        *node_keys, *CANDIDATE, "fold", F.col("n").alias("gain")
    ).schema
    cogrouped = histogram.groupBy(*range_keys).cogroup(
        range_stats.toDF(*range_stats.columns).groupBy(*range_keys)
    )
    search = partial(_search_range, node_keys, is_categorical)
    return cogrouped.applyInArrow(
        lambda counts, stats: search(counts, stats), schema.toNullable()
    )


def _prune_candidate_ranges(
    range_stats: DataFrame, instances: WeightedInstances
) -> DataFrame:
    """Keep only the ranges that may contain the best split for their node and fold.

    ``range_stats`` is the output of ``compute_cumulative_stats`` per node, fold and range. The
    upper bound does not apply to ``feature = threshold``, so all categorical ranges are kept.
    """
    in_range, prefix, (n, sum_squares, _) = (
        [F.col(name + suffix).cast("double") for name in ("n", "gained", "lost")]
        for suffix in ("", "_before", "_total")
    )
    is_categorical = array_literal(
        (name in instances.categorical for name in instances.features), "boolean"
    )
    is_interior = ~F.get(is_categorical, "feature_index") & F.expr(
        "n_before BETWEEN 1 AND n_total - 1"
    )
    boundary_gain = F.when(is_interior, gini_gain(*prefix, n, sum_squares))
    best_gain = F.max(boundary_gain).over(
        Window.partitionBy(*get_node_key_columns(instances), "fold")
    )
    shortfall = F.when(
        is_interior, best_gain - gain_upper_bound(prefix, in_range, n, sum_squares)
    )
    is_candidate = F.isnull("_shortfall") | (F.col("_shortfall") < GAIN_MARGIN)
    return (
        range_stats.withColumn("_shortfall", shortfall)
        .filter(is_candidate)
        .drop("_shortfall")
    )


def _assign_value_ranges(
    frontier: DataFrame,
    instances: WeightedInstances,
    ranges: KeyRanges,
    *extra_cols: str,
) -> DataFrame:
    """Unpivot the features of ``_entries`` and assign each value its ``_range``."""
    entries = _entries(frontier, instances, *extra_cols)
    base_cols = [*get_node_key_columns(instances), "label", "fold", "n"]
    return ranges.assign(
        unpivot_features(entries, instances.features, [*base_cols, *extra_cols]),
        "_range",
    )


def _entries(
    frontier: DataFrame, instances: WeightedInstances, *extra_cols: str
) -> DataFrame:
    """Explode instances into row counts ``n`` per holdout ``fold`` (null if never held out)."""
    remainder_df = frontier.withColumn("n", F.col("n") - total_count(F.col("held")))
    train_only_entry = F.struct(F.lit(None).cast("int").alias("fold"), "n")
    entries = F.inline(F.array_prepend("held", train_only_entry))
    return remainder_df.select(
        *get_node_key_columns(instances),
        *instances.features,
        "label",
        *extra_cols,
        entries,
    ).filter("n > 0")


def _count_per_fold(
    entries: DataFrame, instances: WeightedInstances, keys: Sequence[str]
) -> DataFrame:
    """Count training rows ``n`` and holdout rows ``n_held`` per node, ``keys`` and fold.

    Only folds that share the node are included.
    """
    group_cols = [*get_node_key_columns(instances), *keys]
    holdout_entry = F.when(F.isnotnull("fold"), F.struct("fold", "n"))
    fold_counts = entries.groupBy(*group_cols, "fold").agg(F.sum("n").alias("n"))
    totals = fold_counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n"),
        F.map_from_entries(F.collect_list(holdout_entry)).alias("held"),
    )
    exploded_df = totals.select("*", explode_folds(instances.n_folds))
    n_held = F.coalesce(F.try_element_at("held", "fold"), F.lit(0))
    return exploded_df.filter("substring(_branch, fold + 1, 1) = '1'").select(
        *group_cols, "fold", (F.col("n") - n_held).alias("n"), n_held.alias("n_held")
    )


def _search_range(
    node: list[str], is_categorical: list[bool], histogram: pa.Table, outside: pa.Table
) -> pa.Table:
    """Find each fold's best split within one value range of one feature.

    ``node`` lists the node key columns. ``outside`` has one row of cumulative statistics per fold.
    """
    _, row_by_rank, ranks = np.unique(histogram["threshold"].to_numpy(), True, True)
    labels = histogram["label"].combine_chunks().dictionary_encode()
    label_ids = labels.indices.to_numpy().astype(np.int64)
    n_labels = len(labels.dictionary)
    holdout_fold = pc.fill_null(histogram["fold"], -1).to_numpy()
    n = histogram["n"].to_numpy()
    categorical = is_categorical[histogram["feature_index"][0].as_py()]

    results = []
    for stats, label_stats in zip(
        outside.drop_columns("labels").to_pylist(), outside["labels"]
    ):
        dtype = select_int_dtype(stats["n_total"])
        label_values, *counts = label_stats.values.flatten()
        fold_label_ids = pc.index_in(label_values, labels.dictionary).to_numpy()
        prefix_counts, total_counts = (
            sum_by_key(fold_label_ids, c.to_numpy(), n_labels).astype(dtype)
            for c in counts
        )
        stat_cols = (
            "n_total",
            "gained_total",
            "n_before",
            "gained_before",
            "lost_before",
        )
        n_rows, sum_squares, *prefix_sums = (
            np.array([int(stats[name])], dtype) for name in stat_cols
        )

        train_counts = (n * (holdout_fold != stats["fold"])).astype(dtype)
        node_stats = NodeStats(
            np.zeros(n_labels, np.int64), total_counts, n_rows, sum_squares
        )
        _, split_ranks, gains = sweep_splits(
            label_ids,
            ranks,
            train_counts,
            len(row_by_rank),
            node_stats,
            categorical,
            PrefixStats(prefix_counts, *prefix_sums),
        )
        if len(gains):
            results.append(
                (
                    row_by_rank[split_ranks[gains == gains.max()][-1]],
                    stats["fold"],
                    gains.max(),
                )
            )

    row_indices, fold, gain = np.array(results, np.int64).reshape(-1, 3).T
    best_splits = histogram.select([*node, *CANDIDATE]).take(row_indices)
    return best_splits.append_column("fold", [fold.astype(np.int32)]).append_column(
        "gain", [gain]
    )
