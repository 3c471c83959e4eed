"""Small helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

HELD_ROWS = 2_000_000


def columns_to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """One matrix row per named column; nulls become NaN."""
    return np.stack([table[name].to_numpy() for name in columns])


def arrays_to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One matrix row per element of a column of equally long arrays; nulls become NaN."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def factorise_keys(keys: pa.Table) -> np.ndarray:
    """Number the distinct rows of ``keys`` 0, 1, 2, ... in order of first appearance."""
    numbers = np.zeros(keys.num_rows, np.int64)
    for column in keys.columns:
        codes = column.combine_chunks().dictionary_encode(null_encoding="encode")
        combined = numbers * len(codes.dictionary) + codes.indices.to_numpy()
        numbers = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return numbers


def lookup_row_indices(known: pa.Table, wanted: pa.Table) -> np.ndarray:
    """Each wanted row's index among the distinct ``known`` rows, or their number if it has none."""
    both = [known, wanted.rename_columns(known.column_names)]
    numbers = factorise_keys(pa.concat_tables(both, promote_options="permissive"))
    return np.minimum(numbers[known.num_rows :], known.num_rows)


def group_row_indices(numbers: np.ndarray) -> list[np.ndarray]:
    """The row indices of each distinct number, in ascending order of the numbers."""
    order = np.argsort(numbers, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)


def partial_sum_by_key(
    tables: Iterable[pa.Table],
    value: str,
    limit: int | None = None,
    order: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """The rows with ``value``, their last column, summed over those equal in all others.

    Sums are handed on whenever they grow past ``limit``, by default ``HELD_ROWS``, so the same keys
    may come again. Each such run is sorted by the columns in ``order``.
    """
    limit = limit or HELD_ROWS

    def summed(parts: list[pa.Table]) -> pa.Table:
        *keys, _ = names = parts[0].column_names
        groups = pa.concat_tables(parts).group_by(keys, use_threads=False)
        sums = groups.aggregate([(value, "sum")]).rename_columns(names)
        return sums.sort_by([(name, "ascending") for name in order]) if order else sums

    held, n_held = [], 0
    for table in tables:
        held.append(table)
        n_held += len(table)
        if n_held > limit:
            held = [summed(held)]
            if len(held[0]) > limit // 2:
                yield from held.pop().to_batches()
            n_held = sum(map(len, held))
    if held:
        yield from summed(held).to_batches()
