"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwood.functions.expressions import all_of
from foldwood.runtime import checkpoint

BROADCAST_BYTES = 32 * 2**20
LOOKUP_BUNDLES = 8_192
SLICE_KEYS = ("_bundle", "_slice")
# Maximum Bloom filter size in 64-bit words, and the key count above which it is not worth building.
FILTER_WORDS = 2**20
FILTER_KEYS = 16 * FILTER_WORDS

_BYTES_PER_FIELD = 16


def can_broadcast(table: DataFrame) -> bool:
    """Check whether ``table``, including strings and arrays, fits the broadcast threshold."""
    lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum(lengths, F.lit(_BYTES_PER_FIELD * len(table.columns)))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def add_salt_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    bundles: int,
    rows_per_slice: int,
    spread_by: Sequence[Column | str] | None = None,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join with ``SLICE_KEYS`` to bound the number of rows per salted key.

    Join keys are hashed into ``bundles`` buckets. An oversized bucket is split across salt values,
    and its ``table`` rows are replicated for each. The salt is a hash of ``spread_by`` (all columns
    by default), so it is deterministic across task retries. Rows should therefore have an id, or
    have their duplicates aggregated into counts first. Pass ``counts``, the row count ``n`` per
    key, to avoid a scan of ``rows``.
    """
    cast_keys = [F.col(key).cast(rows.schema[key].dataType) for key in keys]
    bucket = F.pmod(F.xxhash64(*cast_keys), F.lit(bundles))
    row_hash = F.xxhash64(*(spread_by or rows.columns))
    rows, table = rows.withColumn("_bundle", bucket), table.withColumn(
        "_bundle", bucket
    )

    source_df, row_count = (
        (rows, F.count("*")) if counts is None else (counts, F.sum("n"))
    )
    salt_factor = F.ceil(row_count / rows_per_slice).alias("_slices")
    factors = source_df.groupBy(bucket.alias("_bundle")).agg(salt_factor)
    if bundles * 2 * _BYTES_PER_FIELD <= BROADCAST_BYTES:
        factors = F.broadcast(factors)
        table = table.join(factors, "_bundle")
    else:
        factors = checkpoint(factors.filter("_slices > 1"))
        factors = F.broadcast(factors) if can_broadcast(factors) else factors
        table = table.join(factors, "_bundle", "left")

    n_salts = F.coalesce("_slices", F.lit(1))
    salted = rows.join(factors, "_bundle", "left").withColumn(
        "_slice", F.pmod(row_hash, n_salts)
    )
    replicated = table.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.drop("_slices"), replicated.drop("_slices")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Run a null-safe, many-to-one join of ``rows`` to the lookup ``table``.

    The table is broadcast if it is small enough; otherwise hot keys are salted to spread them
    across tasks. Both sides may be read more than once, so checkpoint expensive inputs first.
    """
    if can_broadcast(table):
        return _join_null_safe(rows, F.broadcast(table), keys, how)
    return _join_in_slices(rows, table, keys, how, spread_by, rows.count())


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Run a left ``lookup_join`` optimised for wide rows that are mostly unmatched.

    When ``table`` is too large to broadcast, a Bloom filter of its keys may still fit. Rows that
    the filter rejects then bypass the shuffle, at the cost of one extra scan.
    """
    if can_broadcast(table):
        return _join_null_safe(rows, F.broadcast(table), keys, "left")
    n_rows, n_keys = rows.count(), table.count()
    if n_keys > min(FILTER_KEYS, n_rows // 2):
        return _join_in_slices(rows, table, keys, "left", spread_by, n_rows)

    # Each key sets three bits in one word, so a row is tested with one probe of a broadcast join.
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_code, {n}) & 63))" for n in (46, 52, 58)
    )
    word = f"pmod(_code, {min(FILTER_WORDS, n_keys // 4 + 1)})"
    probe_df, build_df = (
        df.withColumn("_code", key_hash).selectExpr(
            "*", f"{word} AS _word", f"{mask} AS _bits"
        )
        for df in (rows, table)
    )
    bloom_filter = checkpoint(
        build_df.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    probed = probe_df.join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.expr("nvl(_set, 0) & _bits = _bits")
    candidates, unmatched = (
        probed.filter(c).select(*rows.columns) for c in (may_match, ~may_match)
    )
    joined = _join_in_slices(candidates, table, keys, "left", spread_by, n_rows)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _join_in_slices(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[Column | str] | None,
    n_rows: int,
) -> DataFrame:
    rows_per_slice = 2 * n_rows // LOOKUP_BUNDLES + 1
    salted, replicated = add_salt_keys(
        rows, table, keys, LOOKUP_BUNDLES, rows_per_slice, spread_by
    )
    return _join_null_safe(salted, replicated, [*keys, *SLICE_KEYS], how).drop(
        *SLICE_KEYS
    )


def _join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_twin_{key}" for key in keys}
    join_condition = all_of(F.equal_null(key, alias) for key, alias in aliases.items())
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
