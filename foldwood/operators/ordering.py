"""Row numbers and running totals over ordered data that no single task could hold.

The key space is cut into ranges at a few keys. Each range is ordered on its own, and the totals of
the earlier ranges are added afterwards. The cuts only spread the work; they never change a result.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from foldwood.functions.expressions import (
    array_literal,
    prevent_pushdown,
    hash_to_uniform,
)
from foldwood.runtime import checkpoint

MAX_RANGES = 65_536
KEYS_PER_RANGE = 65_536
# Shorter ranges for row numbers: finding the key at a given position sorts only its range.
ROWS_PER_NUMBERED_RANGE = 2_048

_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive ranges of ``keys``. ``cuts`` holds, as JSON, where each but the first begins."""

    keys: tuple[str, ...]
    cuts: tuple[str, ...]

    @classmethod
    def starting_at(cls, first_rows: DataFrame, keys: Sequence[str]) -> KeyRanges:
        """Ranges that begin at the keys of ``first_rows``, whose number the caller has bounded."""
        ordered = F.sort_array(F.collect_list(F.struct(*keys)))
        as_json = F.transform(ordered, lambda key: F.to_json(key, _EXACT_JSON))
        return cls(tuple(keys), tuple(first_rows.agg(as_json).first()[0]))

    @classmethod
    def over(
        cls, rows: DataFrame, keys: Sequence[str], spacing: int | None = None
    ) -> KeyRanges:
        """Ranges of about ``spacing`` distinct keys each, or longer ones beyond ``MAX_RANGES``.

        A key's hash decides whether it is a cut, so gaps, clusters and frequent keys do not
        unbalance the ranges, and a repeated task finds the same cuts. ``rows`` is counted first,
        which keeps the sample of cuts from growing with it, so it should be cheap to read.
        """
        n_rows = rows.count()
        draw = hash_to_uniform(keys, seed=0)
        spacing = max(spacing or KEYS_PER_RANGE, n_rows / (2 * MAX_RANGES))
        if n_rows <= spacing:
            return cls(tuple(keys), ())
        cuts = rows.select(*keys).filter(draw < 1 / spacing).distinct()
        return cls.starting_at(cuts.orderBy(draw).limit(MAX_RANGES - 1), keys)

    def also_starting_at(self, first_rows: DataFrame) -> KeyRanges:
        """These ranges, cut further at the keys of a bounded number of ``first_rows``."""
        added = first_rows.select(*self.keys)
        cuts = F.from_json(
            F.lit(_to_json_array(self.cuts)), ArrayType(added.schema), _EXACT_JSON
        )
        own = added.sparkSession.range(1, numPartitions=1).select(F.inline(cuts))
        return self.starting_at(own.unionByName(added).distinct(), self.keys)

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's range number, from 0, without a shuffle.

        This is a binary search with one projection per bit, so that it stays in generated code.
        """
        bits = reversed(range(len(self.cuts).bit_length()))
        pivots = [
            _to_json_array(self.cuts[2**bit - 1 :: 2 ** (bit + 1)]) for bit in bits
        ]
        key_type = StructType([rows.schema[key] for key in self.keys])
        table = F.from_json(
            F.lit(_to_json_array(pivots)), ArrayType(ArrayType(key_type)), _EXACT_JSON
        )
        searched = rows.withColumns({"_pivots": table, "_found": F.lit(0)})
        for step in range(len(pivots)):
            beyond = self._is_at_least(f"_pivots[{step}]", "_found")
            searched = searched.withColumn(
                "_found", F.expr(f"2 * _found + IF({beyond}, 1, 0)")
            )
        return searched.withColumn(name, prevent_pushdown(F.col("_found"))).drop(
            "_pivots", "_found"
        )

    def _is_at_least(self, pivots: str, place: str) -> str:
        """SQL that compares a row with one of an array of pivots, key by key."""
        condition = None
        for key in reversed(self.keys):
            pivot = f"get({pivots}.`{key}`, {place})"
            tie_break = f" AND (`{key}` > {pivot} OR {condition})" if condition else ""
            condition = f"(`{key}` >= {pivot}{tie_break})"
        return condition


class RowOrder:
    """The order of a table by unique ``keys``, found from one scan that keeps only those keys."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        narrow = checkpoint(rows.select(*keys))
        self._rows, self._keys = rows, list(keys)
        self._ranges = KeyRanges.over(narrow, keys, ROWS_PER_NUMBERED_RANGE)
        self._narrow = self._ranges.assign(narrow, "_range")
        sizes = dict(self._narrow.groupBy("_range").count().collect())
        ends = accumulate(
            sizes.get(number, 0) for number in range(len(self._ranges.cuts) + 1)
        )
        *self._starts, self.n_rows = [0, *ends]

    def numbered(self) -> DataFrame:
        """The rows with ``row_position``, which runs from 0 without gaps."""
        return self._number(self._ranges.assign(self._rows, "_range"))

    def cut_at(self, positions: Sequence[int]) -> KeyRanges:
        """The ranges that begin at the given row positions. Only keys near them are shuffled."""
        holders = {bisect_right(self._starts, position) - 1 for position in positions}
        nearby = self._number(self._narrow.filter(_is_in("_range", holders)))
        return KeyRanges.starting_at(
            nearby.filter(_is_in("row_position", positions)), self._keys
        )

    def _number(self, rows: DataFrame) -> DataFrame:
        in_range = F.row_number().over(
            Window.partitionBy("_range").orderBy(*self._keys)
        )
        start = F.get(array_literal(self._starts, "bigint"), "_range")
        return rows.withColumn("row_position", start + in_range - 1).drop("_range")


def with_running_totals(
    rows: DataFrame, weights: Sequence[str], by: Sequence[str], ranges: KeyRanges
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's earlier rows, and ``<weight>_total``.

    Rows are ordered by the keys of ``ranges``, which must be unique within a group. A task sees at
    most one range of a group at a time.
    """
    if not ranges.cuts:
        return rows.withColumns(_window_total_exprs(weights, by, ranges.keys))

    # Each range of a group is headed by one extra row that carries the sums of the other ranges.
    ranged = ranges.assign(rows, "_range")
    heads = (
        ranged.groupBy(*by, "_range")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .withColumns(_window_total_exprs(weights, by, ["_range"]))
        .withColumns(
            {"_head": F.lit(True), **{w: F.col(f"{w}_before") for w in weights}}
        )
    )
    earlier = (
        Window.partitionBy(*by, "_range")
        .orderBy(F.desc_nulls_last("_head"), *ranges.keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {f"{w}_before": F.sum(w).over(earlier) for w in weights}
    totals |= {f"{w}_total": F.max(f"{w}_total").over(earlier) for w in weights}
    headed = ranged.unionByName(heads, allowMissingColumns=True).withColumns(totals)
    return headed.filter(F.isnull("_head")).drop("_head", "_range")


def _window_total_exprs(
    weights: Sequence[str], by: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    group = Window.partitionBy(*by).orderBy(*order)
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {f"{w}_before": F.sum(w).over(so_far) - F.col(w) for w in weights}
    return totals | {f"{w}_total": F.sum(w).over(whole) for w in weights}


def _to_json_array(items: Iterable[str]) -> str:
    return f"[{','.join(items)}]"


def _is_in(name: str, numbers: Iterable[int]) -> Column:
    return F.expr(f"{name} IN ({', '.join(map(str, numbers)) or 'NULL'})")
