"""Approximate splits from equal-frequency bins, which avoid shuffling distinct values.

The split condition here is ``feature > threshold``, as in MLlib's trees. Features must be finite.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import array_literal
from foldwood.operators.trees.splits import (
    compute_split_gains,
    feature_name_expr,
    unpivot_features,
)

BINS = 32
MAX_DEPTH = 5
# The relative rank error of a cut point is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_bin_thresholds(
    df: DataFrame, features: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Return an observed value near each feature's ``cut / bins`` quantile; ``cut`` starts at 1."""
    return (
        _compute_quantiles(df, features, bins)
        .select("n_rows", F.posexplode("quantiles").alias("feature_index", "cuts"))
        .select("*", F.posexplode("cuts").alias("place", "threshold"))
        .select(
            feature_name_expr(features),
            F.expr("place + 1 AS cut"),
            "threshold",
            "n_rows",
        )
    )


def collect_cut_points(
    df: DataFrame, features: Sequence[str], bins: int = BINS
) -> list[list[float]]:
    """Collect each feature's distinct thresholds, in ascending order."""
    quantiles = _compute_quantiles(df, features, bins).first().quantiles
    return [sorted(set(values or [])) for values in quantiles]


def bucketize_features(
    df: DataFrame, features: Sequence[str], cut_points: Sequence[Sequence[float]]
) -> DataFrame:
    """Replace each feature value with its bin index: the number of cut points below it."""
    # Bucketizer includes the lower edge but bins include the upper, so shift edges just above cuts.
    edges = [
        [
            -math.inf,
            *(math.nextafter(cut, math.inf) for cut in feature_cuts or [0.0]),
            math.inf,
        ]
        for feature_cuts in cut_points
    ]
    bucket_cols = {name: f"_bucket{index}" for index, name in enumerate(features)}
    bucketizer = Bucketizer(
        splitsArray=edges,
        inputCols=list(bucket_cols),
        outputCols=list(bucket_cols.values()),
        handleInvalid="keep",
    )
    bin_indices = {
        name: F.col(bucket_col).cast("int") for name, bucket_col in bucket_cols.items()
    }
    return bucketizer.transform(df).withColumns(bin_indices).drop(*bucket_cols.values())


def find_best_binned_splits(
    df: DataFrame, features: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Find each feature's best cut point, with its exact true-branch row count and exact gain."""
    cut_points = collect_cut_points(df, features, bins)
    values = unpivot_features(
        bucketize_features(df, features, cut_points), features, ["label"]
    )
    # ``bin >= b`` means ``value > cut_points[b - 1]``. Bin 0 is selected only if no value exceeds
    # any cut point.
    best_splits = (
        compute_split_gains(values)
        .groupBy("feature_index")
        .agg(F.expr("max(struct(gain, threshold AS bin, n_true, n_false)) AS best"))
        .select("feature_index", "best.*")
    )
    feature_cuts = F.get(array_literal(cut_points, "array<double>"), "feature_index")
    return best_splits.select(
        feature_name_expr(features),
        F.expr("n_true + n_false AS n_rows"),
        F.get(feature_cuts, F.expr("greatest(bin - 1, 0)")).alias("threshold"),
        F.expr("IF(bin > 0, n_true, 0) AS n_true"),
        F.expr("coalesce(gain, 0) AS gain"),
    )


def _compute_quantiles(df: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Return a single row with an array of approximate quantiles per feature."""
    probabilities = array_literal((cut / bins for cut in range(1, bins)), "double")
    sketches = (
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        )
        for name in features
    )
    return df.agg(F.count("*").alias("n_rows"), F.array(*sketches).alias("quantiles"))
