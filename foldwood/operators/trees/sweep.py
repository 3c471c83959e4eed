"""Compute the split gains of one feature, vectorised across many nodes within a task.

A group is a (node, label) pair. Only observed groups are stored, so the cost does not depend on
the number of classes. Sums use integer arithmetic and are exact for any number of rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foldwood.functions.impurity import (
    GAIN_RESOLUTION,
    gini_gain,
    sum_of_squares_deltas,
)


class NodeStats(NamedTuple):
    """Node index and row count per group; row count and sum of squared class counts per node."""

    node_of_group: np.ndarray
    group_rows: np.ndarray
    rows: np.ndarray
    squares: np.ndarray


class PrefixStats(NamedTuple):
    """Totals for the values below a sweep's range: row count per group, and three sums per node."""

    group_rows: np.ndarray
    rows: np.ndarray
    gained: np.ndarray
    lost: np.ndarray


def select_int_dtype(n_rows: int) -> type:
    """Return an integer dtype that holds the square of ``n_rows`` without overflow."""
    return np.int64 if n_rows < 2**30 else object


def sweep_splits(
    group: np.ndarray,
    rank: np.ndarray,
    n: np.ndarray,
    n_values: int,
    stats: NodeStats,
    is_categorical: bool,
    prefix: PrefixStats | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, rank and quantised gain of each candidate split with rows on both sides.

    Each input entry is ``n`` rows of a ``group`` at a ``rank`` among the feature's ``n_values``
    distinct values. Gains are quantised as in ``quantise_gain``.
    """
    keys, inverse = distinct(group * n_values + rank, len(stats.group_rows) * n_values)
    n = sum_by_key(inverse, n, len(keys))
    group = keys // n_values
    n_before = 0
    if not is_categorical:
        n_before = _exclusive_cumsum_by_key(group, n)[0] + (
            prefix.group_rows[group] if prefix else 0
        )
    deltas = n, *sum_of_squares_deltas(n, n_before, stats.group_rows[group])

    keys += (stats.node_of_group[group] - group) * n_values
    keys, inverse = distinct(keys, len(stats.rows) * n_values)
    per_value, node = [
        sum_by_key(inverse, delta, len(keys)) for delta in deltas
    ], keys // n_values
    side = per_value if is_categorical else _exclusive_cumsum_by_key(node, *per_value)
    if prefix and not is_categorical:
        side = [local_sum + offset[node] for local_sum, offset in zip(side, prefix[1:])]

    valid = np.flatnonzero(
        (per_value[0] > 0) & (side[0] > 0) & (side[0] < stats.rows[node])
    )
    node = node[valid]
    sums = *(term[valid] for term in side), stats.rows[node], stats.squares[node]
    gain = gini_gain(*(term.astype(np.float64) for term in sums))
    return node, keys[valid] - node * n_values, np.floor(gain * GAIN_RESOLUTION + 0.5)


def sum_by_key(key: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    """Sum ``values`` by key, preserving their dtype."""
    sums = np.zeros(n_keys, values.dtype)
    np.add.at(sums, key, values)
    return sums


def distinct(keys: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unique keys and inverse indices like ``np.unique``, without sorting dense keys."""
    if upper_bound > 32 * len(keys):
        return np.unique(keys, return_inverse=True)
    seen = np.zeros(upper_bound, bool)
    seen[keys] = True
    unique_keys = np.flatnonzero(seen)
    key_to_index = np.empty(upper_bound, np.int64)
    key_to_index[unique_keys] = np.arange(len(unique_keys))
    return unique_keys, key_to_index[keys]


def _exclusive_cumsum_by_key(
    sorted_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Return the exclusive cumulative sum of each column, restarting at each new key."""
    indices = np.arange(len(sorted_keys))
    indices[1:] *= sorted_keys[1:] != sorted_keys[:-1]
    key_starts = np.maximum.accumulate(indices)
    prefix_sums = (np.cumsum(column) - column for column in columns)
    return [sums - sums[key_starts] for sums in prefix_sums]
