"""Pearson correlation between the columns of a table, or between sparse features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.errors import UnusableInputError
from foldwood.functions.expressions import array_literal, quoted
from foldwood.functions.numbers import finite_or_null
from foldwood.operators.batches import partial_sum_by_key
from foldwood.operators.ordering import RowOrder
from foldwood.runtime import (
    repartition_for_expansion,
    checkpoint,
    create_local_dataframe,
)

LABEL_POSITION = -1
# Sparse samples are multiplied in dense tiles of this many features to bound task memory.
TILE_WIDTH = 512
# SQL generator expression that mirrors a long-form triangular matrix into a symmetric one.
SYMMETRIC_PAIRS_SQL = """inline(array_distinct(array(
    struct(col_a, col_b), struct(col_b AS col_a, col_a AS col_b))))"""


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one correlation per group and pair of distinct columns, paired in the order given."""
    return _correlate(df, columns, list(combinations(range(len(columns)), 2)), by)


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's full symmetric matrix in long form, computing each pair once."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    return _correlate(df, columns, pairs, by).selectExpr(
        *by, SYMMETRIC_PAIRS_SQL, "n", "correlation"
    )


def _correlate(
    df: DataFrame,
    columns: Sequence[str],
    pairs: list[tuple[int, int]],
    by: Sequence[str],
) -> DataFrame:
    """Correlate each pair over the rows where both values are finite, in one aggregation.

    Spark's ``corr`` raises on a constant column, and floating-point error can hide that a column is
    constant, so min and max determine whether a correlation is defined. Rows are exploded into
    pairs only just before partial aggregation. A single wide aggregate would be slower, as it is
    too large for whole-stage code generation.
    """
    if not pairs:
        raise UnusableInputError("there are no numeric columns to correlate")
    indices_a, indices_b = (array_literal(side, "int") for side in zip(*pairs))
    names = array_literal(columns, "string")
    index_a = F.get(indices_a, "_pair")
    index_b = F.get(indices_b, "_pair")
    finite_cols = (finite_or_null(F.col(quoted(name))) for name in columns)
    values_df = df.select(*by, F.array(*finite_cols).alias("_values"))
    if not by:
        # A null placeholder row does not affect the statistics, but makes empty input yield every pair.
        values_df = values_df.union(
            create_local_dataframe(df.sparkSession, [[None]], "_values array<double>")
        )
    observations = (
        values_df.withColumn(
            "_pair", F.explode(array_literal(range(len(pairs)), "int"))
        )
        .withColumns({"_x": F.get("_values", index_a), "_y": F.get("_values", index_b)})
        .selectExpr(
            *by, "_pair", "nvl2(_y, _x, NULL) AS _x", "nvl2(_x, _y, NULL) AS _y"
        )
    )
    moments = observations.groupBy(*by, "_pair").agg(
        F.count("_x").alias("n"),
        F.expr("min(_x) < max(_x) AND min(_y) < max(_y)").alias("_varies"),
        F.expr("try_divide(covar_pop(_x, _y), stddev_pop(_x) * stddev_pop(_y))").alias(
            "_ratio"
        ),
    )
    correlation = F.when(index_a == index_b, 1.0).otherwise(
        clip_correlation(F.col("_ratio"))
    )
    return moments.select(
        *by,
        F.get(names, index_a).alias("col_a"),
        F.get(names, index_b).alias("col_b"),
        "n",
        F.when(F.col("_varies"), correlation).alias("correlation"),
    )


def sparse_correlations(samples: DataFrame) -> DataFrame:
    """Correlate all sparse features with each other and with the label; absent values are 0.

    ``samples`` has columns ``label``, ``positions`` and ``values`` and is read twice. Samples are not
    exploded into pairs: tasks multiply whole batches, and only sums of products are shuffled.
    """
    entries = samples.select(
        F.array_prepend("positions", LABEL_POSITION).alias("positions"),
        F.array_prepend("values", F.col("label").cast("double")).alias("values"),
    )
    variable_stats, shifts, n_samples = _describe_variables(entries)
    products = (
        entries.mapInArrow(
            lambda batches: partial_sum_by_key(
                _sum_products(batches, shifts), "product"
            ),
            "position_a int, position_b int, product double",
        )
        .groupBy("position_a", "position_b")
        .agg(F.sum("product").alias("product"))
    )
    covariance = F.coalesce("product", F.lit(0.0)) / n_samples - F.col(
        "mean_a"
    ) * F.col("mean_b")
    return (
        _upper_triangle(variable_stats)
        .join(products, ["position_a", "position_b"], "left")
        .select(
            "position_a",
            "position_b",
            F.lit(n_samples).cast("bigint").alias("n"),
            clip_correlation(
                F.try_divide(covariance, F.expr("spread_a * spread_b"))
            ).alias("correlation"),
        )
    )


def _describe_variables(entries: DataFrame) -> tuple[DataFrame, dict[int, float], int]:
    """Return per-variable statistics, the shifts to apply, and the sample count.

    The statistics are ``mean`` and ``spread`` (the standard deviation, null for a constant).
    Products of values far from 0 would cause catastrophic cancellation in the covariance. A variable
    with implicit zeros is never that far from 0. Any other variable occurs in every sample, so it is
    shifted by its value in a reference sample.
    """
    reference_sample = dict(zip(*(entries.first() or ())))
    reference_map = F.map_from_arrays(
        array_literal(reference_sample, "int"),
        array_literal(reference_sample.values(), "double"),
    )
    reference_value = F.coalesce(
        F.try_element_at(reference_map, "position"), F.lit(0.0)
    )
    entry_stats = checkpoint(
        entries.selectExpr("inline(arrays_zip(positions, values)) AS (position, value)")
        .groupBy("position", reference_value.alias("anchor"))
        .agg(
            F.count("*").alias("n"),
            F.avg(F.col("value") - reference_value).alias("offset"),
            F.var_pop(F.col("value") - reference_value).alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    reference_stats = entry_stats.filter(
        F.map_contains_key(reference_map, F.col("position"))
    )
    counts = dict(reference_stats.select("position", "n").collect())
    n_samples = counts.get(LABEL_POSITION, 0)
    variable_stats = entry_stats.withColumn("share", F.col("n") / n_samples).selectExpr(
        "position",
        "IF(share = 1, offset, share * (anchor + offset)) AS mean",
        """CASE WHEN low < high OR (share < 1 AND low <> 0)
                THEN sqrt(share * (variance + (1 - share) * pow(anchor + offset, 2)))
           END AS spread""",
    )
    return (
        variable_stats,
        {p: reference_sample[p] for p, count in counts.items() if count == n_samples},
        n_samples,
    )


def _upper_triangle(variable_stats: DataFrame) -> DataFrame:
    """Return one row for each pair of variables with ``position_a < position_b``."""
    order = RowOrder(variable_stats, ["position"])
    ranked_df = order.numbered().select("row_position", "position", "mean", "spread")
    left_df = ranked_df.toDF("rank_a", "position_a", "mean_a", "spread_a")
    right_df = ranked_df.toDF("rank_b", "position_b", "mean_b", "spread_b")
    return (
        repartition_for_expansion(
            right_df.filter("rank_b > 0"), ["rank_b"], order.n_rows**2 // 2
        )
        .withColumn("rank_a", F.expr("explode(sequence(0, rank_b - 1))"))
        .join(left_df, "rank_a")
    )


def _sum_products(
    batches: Iterator[pa.RecordBatch], shifts: dict[int, float]
) -> Iterator[pa.Table]:
    """Yield each batch's non-zero sums of products for pairs of distinct variables."""
    for batch in batches:
        row_idx = batch["positions"].value_parent_indices().to_numpy()
        positions, col_idx = np.unique(
            batch["positions"].flatten().to_numpy(), return_inverse=True
        )
        col_shifts = np.array(
            [shifts.get(position, 0.0) for position in positions.tolist()]
        )
        values = batch["values"].flatten().to_numpy() - col_shifts[col_idx]

        def build_tile(start: int) -> np.ndarray:
            dense = np.zeros((batch.num_rows, min(TILE_WIDTH, len(positions) - start)))
            in_tile = (col_idx >= start) & (col_idx < start + TILE_WIDTH)
            dense[row_idx[in_tile], col_idx[in_tile] - start] = values[in_tile]
            return dense

        for start_a in range(0, len(positions), TILE_WIDTH):
            tile_a = build_tile(start_a)
            for start_b in range(start_a, len(positions), TILE_WIDTH):
                is_diagonal = start_a == start_b
                sums = (
                    np.triu(tile_a.T @ tile_a, 1)
                    if is_diagonal
                    else tile_a.T @ build_tile(start_b)
                )
                a, b = np.nonzero(sums)
                yield pa.table(
                    {
                        "position_a": positions[start_a + a],
                        "position_b": positions[start_b + b],
                        "product": sums[a, b],
                    }
                )


def clip_correlation(correlation: Column) -> Column:
    """Clip a correlation to [-1, 1] to correct for floating-point error."""
    return F.when(
        ~F.isnan(correlation) & (F.abs(correlation) > 1), F.signum(correlation)
    ).otherwise(correlation)
