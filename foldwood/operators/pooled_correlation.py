"""Per-group and pooled correlations for a table whose groups each have their own set of columns.

Rows are aggregated once into partial moments per group and column pair, which are then merged
into global moments (Chan et al., 1979). Column names never appear in a schema or query plan.

``column_stats_df`` has one row per group and numeric column: its ``name``, its ``position`` in the
``fields`` array, and its ``low`` and ``high`` value. Values are shifted and scaled by those bounds,
so that covariances neither lose precision on large IDs nor overflow on very large values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.functions.expressions import prevent_pushdown
from foldwood.operators.correlation import SYMMETRIC_PAIRS_SQL, clip_correlation
from foldwood.operators.joins import lookup_join
from foldwood.operators.ordering import RowOrder
from foldwood.runtime import repartition_for_expansion, checkpoint

_PAIR_COLUMNS = ["col_a", "col_b"]


def compute_partial_moments(
    df: DataFrame, column_stats_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute moments per group and column pair ``col_a <= col_b``, over pairwise-complete rows."""
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("name", "position", *_shift_and_scale_exprs()))
    )
    layouts_df = checkpoint(
        column_stats_df.groupBy(group_col).agg(sorted_columns.alias("own"))
    )
    raw_values = F.transform(
        "own.position", lambda pos: F.nullif(F.get("fields", pos), F.lit(""))
    )
    observations_df = (
        lookup_join(df, layouts_df, [group_col])
        .withColumn("numbers", prevent_pushdown(raw_values.cast("array<double>")))
        .selectExpr(
            group_col, "own", "numbers", "posexplode(numbers) AS (place_a, value_a)"
        )
        .filter("value_a IS NOT NULL")
        .selectExpr("*", "posexplode(numbers) AS (place_b, value_b)")
        .filter("value_b IS NOT NULL AND place_a <= place_b")
        .selectExpr(
            "*",
            *_expand_pair_templates(
                "(value_# - own[place_#].shift) / own[place_#].scale AS #"
            ),
        )
    )
    moments_df = observations_df.groupBy(group_col, "place_a", "place_b").agg(
        F.count("*").alias("n"),
        F.covar_pop("a", "b").alias("covariance"),
        *map(
            F.expr,
            _expand_pair_templates("avg(#) AS mean_#", "var_pop(#) AS variance_#"),
        ),
        *map(
            F.expr,
            _expand_pair_templates("min(value_#) AS low_#", "max(value_#) AS high_#"),
        ),
    )
    pairs_df = (
        layouts_df.selectExpr("*", "posexplode(own) AS (place_a, a)")
        .selectExpr("*", "posexplode(own) AS (place_b, b)")
        .filter("place_a <= place_b")
        .selectExpr(
            group_col,
            *_expand_pair_templates("place_#", "#.name AS col_#", "# AS unit_#"),
        )
    )
    return checkpoint(
        pairs_df.join(moments_df, [group_col, "place_a", "place_b"], "left")
    )


def merge_moments(moments_df: DataFrame, column_stats_df: DataFrame) -> DataFrame:
    """Merge ``compute_partial_moments`` results across groups for every pair of column names."""
    bounds_df = column_stats_df.groupBy("name").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    scaling_df = checkpoint(bounds_df.select("name", *_shift_and_scale_exprs()))
    partials_df = moments_df.filter("n > 0")
    for side in "ab":
        side_scaling_df = scaling_df.toDF(
            f"col_{side}", f"shift_{side}", f"scale_{side}"
        )
        partials_df = lookup_join(partials_df, side_scaling_df, [f"col_{side}"])
    partials_df = partials_df.selectExpr(
        "*", *_expand_pair_templates("unit_#.scale / scale_# AS factor_#")
    ).selectExpr(
        "n",
        "covariance * factor_a * factor_b AS covariance",
        *_expand_pair_templates(
            "(unit_#.shift - shift_#) / scale_# + mean_# * factor_# AS mean_#"
        ),
        *_expand_pair_templates(
            "variance_# * factor_# * factor_# AS variance_#", "col_#", "low_#", "high_#"
        ),
    )

    means_df = partials_df.groupBy(*_PAIR_COLUMNS).agg(
        *map(F.expr, _expand_pair_templates("sum(n * mean_#) / sum(n) AS centre_#"))
    )
    centred_df = lookup_join(partials_df, checkpoint(means_df), _PAIR_COLUMNS)
    centred_df = centred_df.selectExpr(
        "*", *_expand_pair_templates("mean_# - centre_# AS gap_#")
    )
    pooled_df = centred_df.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("n").alias("n"),
        F.expr("sum(n * (covariance + gap_a * gap_b)) / sum(n) AS covariance"),
        *map(
            F.expr,
            _expand_pair_templates(
                "sum(n * (variance_# + gap_# * gap_#)) / sum(n) AS variance_#"
            ),
        ),
        *map(
            F.expr,
            _expand_pair_templates("min(low_#) AS low_#", "max(high_#) AS high_#"),
        ),
    )
    return _build_column_pairs(scaling_df.select("name")).join(
        pooled_df, _PAIR_COLUMNS, "left"
    )


def build_correlation_matrix(
    moments_df: DataFrame, *passthrough_cols: Column
) -> DataFrame:
    """Return the symmetric matrix in long format. Correlation is null unless both columns vary."""
    pearson_r = F.expr("try_divide(covariance, sqrt(variance_a) * sqrt(variance_b))")
    correlation = F.when(F.col("col_a") == F.col("col_b"), 1.0).otherwise(
        clip_correlation(pearson_r)
    )
    return moments_df.select(
        *passthrough_cols,
        F.expr(SYMMETRIC_PAIRS_SQL),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(F.expr("low_a < high_a AND low_b < high_b"), correlation).alias(
            "correlation"
        ),
    )


def _shift_and_scale_exprs() -> tuple[Column, Column]:
    """Return the ``shift`` and ``scale`` that bring values near 0 without losing precision."""
    shift = F.expr("greatest(low, least(high, 0D))")
    scale = F.expr("pow(2, floor(least(log2(greatest(-low, high, 1e-300D)), 1023)))")
    return shift.alias("shift"), scale.alias("scale")


def _build_column_pairs(names_df: DataFrame) -> DataFrame:
    """Return the column name pairs in the matrix's upper triangle, including the diagonal."""
    order = RowOrder(names_df, ["name"])
    ranked_df = order.numbered()
    return (
        repartition_for_expansion(
            ranked_df.toDF("col_b", "rank_b"), ["rank_b"], order.n_rows**2 // 2
        )
        .withColumn("rank_a", F.expr("explode(sequence(0, rank_b))"))
        .join(ranked_df.toDF("col_a", "rank_a"), "rank_a")
    )


def _expand_pair_templates(*templates: str) -> list[str]:
    """Expand SQL templates for both columns of a pair, replacing ``#`` with ``a`` and ``b``."""
    return [template.replace("#", side) for template in templates for side in "ab"]
