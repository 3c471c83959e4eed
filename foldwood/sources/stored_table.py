"""A single-writer Parquet table with incremental batch updates and crash recovery."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldwood.runtime import create_local_dataframe
from foldwood.sources.folders import Folder

PARTS_BEFORE_COMPACTING = 16
BATCHES_PER_SHELF = 1_000


class _Part(NamedTuple):
    """The output of one write attempt, covering batches ``first`` through ``batch``."""

    batch: int
    attempt: int
    first: int

    @property
    def name(self) -> str:
        batch_dir = f"shelf-{self.batch // BATCHES_PER_SHELF:09d}"
        return (
            f"{batch_dir}/batch-{self.batch:012d}-{self.attempt:06d}-{self.first:012d}"
        )


class StoredTable:
    """A merge-on-read table whose live parts in ``folder`` cover each batch exactly once.

    Each batch writes its rows to a new part, and ``merge`` combines rows with the same key at read
    time. Without ``merge`` the table is append-only. Once enough parts accumulate, a batch compacts
    the newest ones into its own part. An older part is not compacted until the newer ones add up to
    its size, which keeps write amplification logarithmic.

    Only a batch's last committed attempt is visible, so retries are idempotent and readers never
    see a partial batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._schema = schema
        self._merge = merge or (lambda df: df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        parts = self._live_parts(before)
        df = self._rows_of(parts)
        return self._merge(df) if len(parts) > 1 else df

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Can be used as a ``foreachBatch`` callback."""
        changes = self._merge(df)
        to_compact = self._worth_compacting(self._live_parts(before=batch_id))
        if to_compact:
            changes = self._merge(self._rows_of(to_compact).unionByName(changes)).hint(
                "rebalance"
            )
        self._write(
            changes, batch_id, first=to_compact[-1].first if to_compact else batch_id
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table contents with ``df`` as of this batch."""
        self._write(df, batch_id, first=0)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return next((part.batch + 1 for part in self._live_parts(None)), 0)

    def superseded_paths(self) -> list[str]:
        """Return paths that are safe to delete: no read or retry of the last batch needs them."""
        last_batch = self.next_batch() - 1
        retained = self._live_parts(before=last_batch)
        parts = (
            part for batch_dir in self._shelves() for part in self._parts_on(batch_dir)
        )
        return [
            self._folder.path_of(p.name)
            for p in parts
            if p.batch < last_batch and p not in retained
        ]

    def _shelves(self) -> Iterator[str]:
        return self._folder.names_descending("shelf-*")

    def _parts_on(self, batch_dir: str) -> Iterator[_Part]:
        names = self._folder.names_descending(f"{batch_dir}/batch-*")
        return (_Part(*map(int, name.split("-")[1:])) for name in names)

    def _live_parts(self, before: int | None) -> list[_Part]:
        """Return live parts, newest first, without listing directories a later part covers."""
        live = []
        before = float("inf") if before is None else before
        for batch_dir in self._shelves():
            if int(batch_dir.removeprefix("shelf-")) * BATCHES_PER_SHELF < before:
                for part in self._parts_on(batch_dir):
                    if part.batch < before and self._folder.is_complete(part.name):
                        live.append(part)
                        before = part.first
        return live

    def _worth_compacting(self, parts: list[_Part]) -> list[_Part]:
        """Select parts to compact, back to the oldest no larger than all newer parts combined."""
        if len(parts) < PARTS_BEFORE_COMPACTING:
            return []
        sizes = [self._folder.size_of(part.name) for part in parts]
        newer_totals = accumulate(sizes, initial=0)
        cutoffs = (
            n
            for n, (size, total) in enumerate(zip(sizes, newer_totals), 1)
            if size <= total
        )
        return parts[: max(cutoffs, default=0)]

    def _rows_of(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_local_dataframe(self._spark, [], self._schema)
        paths = [self._folder.path_of(part.name) for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int, first: int) -> None:
        latest = next(
            (
                part
                for batch_dir in self._shelves()
                for part in self._parts_on(batch_dir)
            ),
            None,
        )
        if latest and latest.batch > batch_id:
            raise ValueError(
                f"cannot write batch {batch_id}: the table already has {latest.batch}"
            )
        attempt = latest.attempt + 1 if latest and latest.batch == batch_id else 0
        name = _Part(batch_id, attempt, first).name
        df.write.parquet(self._folder.path_of(name))
        self._folder.mark_complete(name)
