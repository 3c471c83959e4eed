"""Helpers for adding columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.operators.joins import sparse_lookup_join


def make_temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used inside an array lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given fields of ``struct_col`` as top-level columns, evaluating the struct once."""
    temp_col = make_temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def left_join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame
) -> DataFrame:
    """Left join ``lookup`` on ``join_keys``, adding its non-key columns (null if unmatched).

    ``lookup`` must be checkpointed and have unique keys. The join is null-safe and uses
    ``sparse_lookup_join``, which spreads hot keys and shuffles few rows unless ``lookup`` is huge.
    """
    packed = df.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in join_keys.items()),
    )
    hashable_cols = [
        F.col("row")[name] for name, dtype in df.dtypes if _is_cheap_to_hash(dtype)
    ]
    joined = sparse_lookup_join(
        packed, lookup, list(join_keys), spread_by=[*hashable_cols, *join_keys]
    )

    value_cols = [name for name in lookup.columns if name not in join_keys]
    temp_col = make_temp_column_name()
    unpacked = joined.select("row.*", F.struct(*value_cols).alias(temp_col))
    return with_struct_fields(unpacked, F.col(temp_col), value_cols).drop(temp_col)


def text_digest(text_col: Column | str) -> Column:
    """Return a 16-byte digest to use as a join key, to avoid shuffling the full text."""
    return F.unhex(F.substring(F.sha2(text_col, 256), 1, 32))


def _is_cheap_to_hash(dtype: str) -> bool:
    return "<" not in dtype and dtype != "variant"
