"""DataFrame profiling: schema, row previews, column means and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwood.functions.numbers import finite_or_null
from foldwood.operators.joins import lookup_join
from foldwood.runtime import checkpoint

PREVIEW_ROWS = 20


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def downcast_doubles(df: DataFrame) -> DataFrame:
    """Cast each double column to int if the cast is lossless."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    checks = (
        F.every(df[name].try_cast("int").eqNullSafe(df[name])) for name in double_cols
    )
    results = zip(double_cols, df.agg(F.count("*"), *checks).first()[1:])
    return df.withColumns(
        {name: df[name].cast("int") for name, lossless in results if lossless}
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery that any DataFrame can use as a column."""
    return df.agg(F.count("*")).scalar()


def preview(df: DataFrame, keys: Sequence[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows ordered by ``keys``."""
    return df.orderBy(*keys).limit(n)


def describe_first_row(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per column: its type and its value in the first row by ``keys``, if any."""
    descriptions = []
    for position, field in enumerate(df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        value = F.col("first")[field.name]
        null = F.lit(None)
        descriptions.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(is_numeric).alias("is_numeric"),
                (value if is_numeric else null).cast("double").alias("number_value"),
                (null if is_numeric else value).cast("string").alias("text_value"),
            )
        )
    first_row = F.min_by(F.struct("*"), F.struct(*keys, F.lit(0))).alias("first")
    return df.agg(first_row).select(F.inline(F.array(*descriptions)))


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and the mean of each column's finite values."""
    summaries = []
    for name in columns:
        value = finite_or_null(F.col(name))
        summaries.append(F.struct(F.lit(name), F.count(value), F.avg(value)))
    return df.agg(F.array(*summaries).alias("_summaries")).select(
        F.inline("_summaries").alias("column_name", "n", "mean_value")
    )


def class_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per group and class as ``n``, with ``n_group``, ``n_label`` and ``n_total``."""
    counts = checkpoint(_count_by_class(df, by))
    per_label = counts.groupBy("label").agg(F.sum("n").alias("n_label"))
    per_group = counts.withColumn("n_group", F.sum("n").over(Window.partitionBy(*by)))
    return lookup_join(per_group, per_label, ["label"]).withColumn(
        "n_total", counts.agg(F.sum("n")).scalar()
    )


def gini_impurity(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's Gini impurity: 1 minus the sum of the squared class proportions."""
    return (
        _count_by_class(df, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").cast("int").alias("n_classes"),
            F.expr("1 - sum(pow(n, 2)) / pow(sum(n), 2)").alias("gini"),
        )
    )


def _count_by_class(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        df.filter(F.isnotnull("label"))
        .groupBy(*by, "label")
        .agg(F.count("*").alias("n"))
    )
