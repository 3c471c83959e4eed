"""Block nested loop join of two DataFrames by bucket, with salting for skewed buckets."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.operators.joins import can_broadcast
from foldwood.runtime import checkpoint


def block_nested_loop_join(
    probes: DataFrame,
    members: DataFrame,
    join_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_size: int,
    row_size: Column | None = None,
) -> DataFrame:
    """Apply ``join_fn(probes, members)``, covering each probe-member pair in a ``bucket`` once.

    If either side of a bucket exceeds ``tile_size`` (in rows, or in total ``row_size``), it is split
    into slices, and each pair of probe and member slices is processed as a separate tile. Rows are
    assigned to slices by content hash, so they should be distinct. Either table passed to
    ``join_fn`` may be empty. Both inputs are read twice, so they should be checkpointed.
    """
    size = F.lit(1) if row_size is None else row_size
    row_sizes = probes.select(
        "bucket", size.alias("probe"), F.lit(0).alias("member")
    ).union(members.select("bucket", F.lit(0), size))
    slice_counts = [
        F.greatest(F.ceil(F.sum(side) / tile_size), F.lit(1)).alias(f"{side}_slices")
        for side in ("probe", "member")
    ]
    skewed_buckets = (
        row_sizes.groupBy("bucket")
        .agg(*slice_counts)
        .filter("probe_slices > 1 OR member_slices > 1")
    )
    skewed_buckets = checkpoint(skewed_buckets)

    join_keys = ["bucket"]
    if skewed_buckets.count():
        skewed_buckets = (
            F.broadcast(skewed_buckets)
            if can_broadcast(skewed_buckets)
            else skewed_buckets
        )
        probes = _salt_skewed_buckets(probes, skewed_buckets, "probe", "member")
        members = _salt_skewed_buckets(members, skewed_buckets, "member", "probe")
        join_keys += ["probe_slice", "member_slice"]
    # Re-alias the columns to avoid ambiguous references in a self-join.
    tiles = probes.groupBy(*join_keys).cogroup(
        members.toDF(*members.columns).groupBy(*join_keys)
    )
    return tiles.applyInArrow(lambda left, right: join_fn(left, right), schema)


def _salt_skewed_buckets(
    df: DataFrame, skewed_buckets: DataFrame, side: str, other_side: str
) -> DataFrame:
    n_slices, n_other_slices = (
        F.coalesce(f"{name}_slices", F.lit(1)) for name in (side, other_side)
    )
    return df.join(skewed_buckets, "bucket", "left").select(
        *df.columns,
        F.pmod(F.xxhash64(*df.columns), n_slices).alias(f"{side}_slice"),
        F.explode(F.sequence(F.lit(0), n_other_slices - 1)).alias(
            f"{other_side}_slice"
        ),
    )
