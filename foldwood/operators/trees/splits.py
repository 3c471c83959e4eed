"""Find the best split ``feature >= threshold`` using Spark aggregations.

Rows are aggregated into a histogram with one row per observed combination of feature, value and
label. Running totals over it give both sides of every candidate split at once, so no candidate
needs a rescan, and a rare label only adds entries where it occurs. All functions expect rows
without missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwood.functions.expressions import array_literal
from foldwood.functions.impurity import quantise_gain, gini_gain, sum_of_squares_deltas
from foldwood.operators.ordering import KeyRanges, with_running_totals
from foldwood.runtime import checkpoint

CANDIDATE = ("feature_index", "threshold")
# A sketch of 2^14 registers has a standard error of 0.8%, and is exact for a few hundred values.
SKETCH_BITS = 14
# Minimum number of hash buckets, so that few other groups share a bucket with a hot key.
LEAST_BUNDLES = 256
# Target number of feature values per partition for groups that are shuffled as raw rows.
VALUES_PER_PARTITION = 500_000


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and feature: ``id_cols``, ``feature_index``, ``threshold``."""
    return df.select(*id_cols, F.posexplode(F.array(*features)).alias(*CANDIDATE))


def feature_name_expr(features: Sequence[str]) -> Column:
    """Return a ``feature`` column that maps ``feature_index`` to the feature name."""
    return F.get(array_literal(features, "string"), "feature_index").alias("feature")


def split_candidates(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the distinct values of each feature with their row counts."""
    counts = (
        unpivot_features(df, features).groupBy(*CANDIDATE).agg(F.count("*").alias("n"))
    )
    return counts.select(feature_name_expr(features), "threshold", "n")


def approx_candidate_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate ``n_distinct`` per group and feature."""
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(name), SKETCH_BITS)).alias(
            name
        )
        for name in features
    ]
    per_group = df.groupBy(*by).agg(F.count("*").alias("n_rows"), *estimates)
    return per_group.unpivot(
        [*by, "n_rows"], list(features), "feature", "n_distinct"
    ).select(*by, "feature", "n_rows", "n_distinct")


def compute_cumulative_stats(
    histogram: DataFrame,
    by: Sequence[str],
    ranges: KeyRanges,
    *extra_aggs: Column,
    whole_groups: bool = False,
) -> DataFrame:
    """Compute running totals of ``n``, ``gained`` and ``lost`` per group and key of ``ranges``.

    ``histogram`` holds the row count ``n`` per key and label. ``gained`` and ``lost`` come from
    ``sum_of_squares_deltas`` and use decimals to stay exact. ``extra_aggs`` aggregate the per-label
    running totals, unless the label is itself a key. Set ``whole_groups`` if the histogram is
    already partitioned by group.
    """
    feature_keys = [*by, "feature_index"]
    if not ranges.cuts and not whole_groups:
        # With this partitioning, none of the three steps below needs a shuffle of its own.
        histogram = histogram.repartition(*feature_keys)
    per_label = with_running_totals(histogram, ["n"], [*feature_keys, "label"], ranges)
    counts = (
        F.col(name).cast("decimal(16, 0)") for name in ("n", "n_before", "n_total")
    )
    deltas = dict(
        zip(("n", "gained", "lost"), (F.col("n"), *sum_of_squares_deltas(*counts)))
    )
    if "label" in ranges.keys:
        per_key = per_label.withColumns(deltas).select(*by, *ranges.keys, *deltas)
    else:
        per_key = per_label.groupBy(*by, *ranges.keys).agg(
            *(F.sum(delta).alias(name) for name, delta in deltas.items()), *extra_aggs
        )
    return with_running_totals(per_key, list(deltas), feature_keys, ranges)


def compute_split_gains(
    values: DataFrame,
    by: Sequence[str] = (),
    weight: Column | int = 1,
    whole_groups: bool = False,
) -> DataFrame:
    """Compute each candidate's ``n_true``, ``n_false`` and ``gain`` (null if a side is empty).

    ``values`` holds labelled ``unpivot_features`` output, optionally pre-aggregated with the counts
    as ``weight``. Set ``whole_groups`` if it is already partitioned by group, to avoid any shuffle.
    """
    counts = values.groupBy(*by, *CANDIDATE, "label").agg(
        F.sum(F.lit(weight)).alias("n")
    )
    if whole_groups:
        # The exclusive running totals at a value's first label are those of the value itself. Using
        # that row saves the memory of a second aggregation in a task that also holds the histogram.
        ranges = KeyRanges((*CANDIDATE, "label"), cuts=())
        value = F.struct("threshold")
        previous = F.lag(value).over(
            Window.partitionBy(*by, "feature_index").orderBy(*ranges.keys)
        )
        sums = compute_cumulative_stats(counts, by, ranges, whole_groups=True)
        sums = sums.withColumn("_again", previous.eqNullSafe(value)).filter(
            "NOT _again"
        )
    else:
        histogram = checkpoint(counts)
        sums = compute_cumulative_stats(
            histogram, by, KeyRanges.over(histogram, CANDIDATE)
        )
    stat_cols = ("n_before", "gained_before", "lost_before", "n_total", "gained_total")
    gain = gini_gain(*(F.col(name).cast("double") for name in stat_cols))
    return sums.select(
        *by,
        *CANDIDATE,
        F.expr("n_total - n_before AS n_true"),
        F.expr("n_before AS n_false"),
        F.when(F.col("n_before") > 0, F.greatest(gain, F.lit(0.0))).alias("gain"),
    )


def split_sort_key(*details: str) -> Column:
    """Build a sort key of quantised gain, feature index and threshold, followed by ``details``."""
    return F.struct(quantise_gain(F.col("gain")).alias("_rank"), *CANDIDATE, *details)


def winners(
    candidates: DataFrame, by: Sequence[str], details: Sequence[str]
) -> DataFrame:
    """Select each group's best split and its ``details``; the split is null if it has no gain."""
    best = candidates.groupBy(*by).agg(F.max(split_sort_key(*details)).alias("_best"))
    split = [
        F.expr(f"IF(_best._rank > 0, _best.{name}, NULL) AS {name}")
        for name in CANDIDATE
    ]
    return best.select(*by, *split, *(f"_best.{name}" for name in details))


def split_gains(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the gain of every split that leaves both sides non-empty."""
    values = unpivot_features(df, features, [*by, "label"])
    return (
        compute_split_gains(values, by)
        .filter("n_false > 0")
        .select(
            *by, feature_name_expr(features), "threshold", "n_true", "n_false", "gain"
        )
    )


def find_best_split(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row count ``n`` and best split.

    If no split reduces impurity, the split is null and the gain is 0. With ``by``, ``df`` is read
    up to three times, so checkpoint it first if it is expensive to compute.
    """

    def select_best_splits(
        subset_df: DataFrame, whole_groups: bool = False
    ) -> DataFrame:
        values = unpivot_features(subset_df, features, [*by, "label"])
        candidates = compute_split_gains(values, by, whole_groups=whole_groups)
        return winners(candidates, by, ["n_true", "n_false", "gain"])

    is_scattered, n_scattered = (
        _scattered_groups(df, features, by) if by else (F.lit(False), 0)
    )
    best = select_best_splits(df.filter(~is_scattered))
    if n_scattered:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            parallelism, n_scattered * len(features) // VALUES_PER_PARTITION + 1
        )
        # Sort first: a group's rows compress better in the shuffle when they are contiguous.
        colocated = (
            df.filter(is_scattered)
            .sortWithinPartitions(*by)
            .repartition(n_partitions, *by)
        )
        best = best.unionByName(select_best_splits(colocated, whole_groups=True))

    has_split = F.isnotnull("feature_index")
    return best.select(
        *by,
        F.expr("n_true + n_false AS n"),
        feature_name_expr(features),
        "threshold",
        F.when(has_split, F.col("n_true")).alias("n_true"),
        F.when(has_split, F.col("gain")).otherwise(0.0).alias("gain"),
    )


def _scattered_groups(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> tuple[Column, int]:
    """Return a filter for groups that are cheaper to shuffle as raw rows, and their row count.

    A task that reads only a few rows of a group produces more histogram entries than input rows.
    This is estimated over a fixed number of hash buckets of groups. A bucket with over twice the
    mean row count holds a hot key, so it still uses the histogram, which spreads it across tasks.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(LEAST_BUNDLES, 4 * shuffle_partitions)
    bucket = F.pmod(F.xxhash64(*by), F.lit(n_buckets)).cast("int")
    entry_count = sum(
        F.approx_count_distinct(F.xxhash64("_task", *by, name, "label"), rsd=0.2)
        for name in features
    )
    per_bucket = df.withColumn("_task", F.spark_partition_id()).groupBy(bucket)
    stats = per_bucket.agg(F.count("*"), entry_count).collect()
    max_rows = 2 * sum(n for _, n, _ in stats) / n_buckets
    scattered = {
        bucket_id: n
        for bucket_id, n, n_entries in stats
        if n <= min(n_entries, max_rows)
    }
    flags = array_literal(
        (bucket_id in scattered for bucket_id in range(n_buckets)), "boolean"
    )
    return F.get(flags, bucket), sum(scattered.values())
