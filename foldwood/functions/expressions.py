"""General-purpose helpers for column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND as a balanced tree, so even thousands won't overflow the stack."""
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(True)
    mid = len(conditions) // 2
    return all_of(conditions[:mid]) & all_of(conditions[mid:])


def quoted(name: str) -> str:
    """Quote a column name so it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def prevent_pushdown(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator to block predicate pushdown.

    Catalyst inlines an expression into every filter that it pushes below the projection, which
    repeats expensive parsing. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(column))


def hash_to_uniform(key_cols: Sequence[str], seed: int) -> Column:
    """Hash the key columns and seed to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")
    )
