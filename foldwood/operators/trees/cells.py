"""Training sets as weighted instances: distinct feature vectors and labels with their row counts.

These counts are sufficient to train an exact tree, and when values repeat there are far fewer
instances than rows. All cross-validation folds share one set of instances.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.runtime import checkpoint

# Holdout counts cost less memory: a task only stores them, but makes several working copies of the
# other values.
_HOLDOUT_COUNTS_PER_VALUE = 8


@dataclass(frozen=True)
class WeightedInstances:
    """Weighted instances for training one tree per ``by`` group and fold.

    ``table`` has the ``by`` columns, the features, ``label``, the row count ``n``, and ``held``: an
    array of ``(fold, n)`` giving the number of those rows that each fold holds out. The
    ``categorical`` features hold category indices and split on ``feature = threshold``. Sizes are
    sums of ``instance_size``.
    """

    table: DataFrame
    by: tuple[str, ...]
    features: tuple[str, ...]
    categorical: tuple[str, ...]
    n_folds: int
    size: int
    largest_tree: int


def instance_size(features: Sequence[str]) -> Column:
    """Estimate an instance's memory footprint in a task, as a number of values."""
    return len(features) + 2 + F.floor(F.size("held") / _HOLDOUT_COUNTS_PER_VALUE)


def build_training_instances(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> WeightedInstances:
    """Aggregate complete, labelled rows into instances for a single fold with no holdout."""
    counts = df.groupBy(*by, *features, "label").agg(F.count("*").alias("n"))
    no_holdout = F.array().cast("array<struct<fold: int, n: bigint>>")
    return _build_instances_with_stats(
        counts.withColumn("held", no_holdout), by, features, (), 1
    )


def count_by_chunk(chunked_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows as ``n`` per feature vector, ``label`` and ``chunk``."""
    return chunked_df.groupBy(*features, "label", "chunk").agg(F.count("*").alias("n"))


def build_fold_instances(
    counts: DataFrame,
    n_folds: int,
    features: Sequence[str],
    by: Sequence[str] = (),
    categorical: Sequence[str] = (),
) -> WeightedInstances:
    """Build instances from ``count_by_chunk``; fold i holds out chunk i and trains on the rest."""
    holdout_entry = F.when(
        F.col("chunk") < n_folds, F.struct(F.col("chunk").alias("fold"), "n")
    )
    instances_df = counts.groupBy(*by, *features, "label").agg(
        F.sum("n").alias("n"), F.collect_list(holdout_entry).alias("held")
    )
    return _build_instances_with_stats(instances_df, by, features, categorical, n_folds)


def _build_instances_with_stats(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    categorical: Sequence[str],
    n_folds: int,
) -> WeightedInstances:
    df = checkpoint(df)
    tree_sizes = df.groupBy(*by).agg(F.sum(instance_size(features)).alias("_size"))
    sizes = (
        size or 0 for size in tree_sizes.agg(F.sum("_size"), F.max("_size")).first()
    )
    return WeightedInstances(
        df, tuple(by), tuple(features), tuple(categorical), n_folds, *sizes
    )
