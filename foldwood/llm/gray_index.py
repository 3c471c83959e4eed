"""A hierarchical index for Hamming search over 64-bit codes (based on Tang et al., EDBT 2015)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
VISITS_PER_STEP = 50_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's rank in reflected Gray order, where adjacent codes differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree over Gray-ordered codes that stores each bit as close to the root as possible.

    A node stores the bits shared by all codes in its subtree, excluding those in its ancestors.
    A root-to-leaf path thus compares every bit once, and its mismatches sum to the Hamming distance.
    """

    def __init__(self, codes: np.ndarray):
        self._order = np.argsort(gray_rank(codes))
        and_bits = or_bits = codes[self._order]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(and_bits) > 1:
            patterns = and_bits
            shared_mask = ~(and_bits ^ or_bits)
            group_starts = np.arange(0, len(patterns), FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_diff_mask = np.repeat(and_bits ^ or_bits, FAN_OUT)[: len(patterns)]
            self._levels.append((patterns, shared_mask & parent_diff_mask))
        self._levels.append((and_bits, ~(and_bits ^ or_bits)))

    def search(
        self, queries: np.ndarray, max_distance: int, exact_match_mask: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(query index, code index)`` pairs within ``max_distance``.

        Pairs must also agree on every bit set in ``exact_match_mask``.
        """
        if not len(self._order):
            return
        zeros = np.zeros(len(queries), np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(queries)),
                zeros,
                zeros.astype(np.uint8),
            )
        ]
        while stack:
            level, query_idx, node_idx, distance = stack.pop()
            if len(query_idx) > VISITS_PER_STEP:
                halves = (
                    np.array_split(array, 2)
                    for array in (query_idx, node_idx, distance)
                )
                stack += [(level, *half) for half in zip(*halves)]
                continue
            patterns, masks = self._levels[level]
            diff_bits = (queries[query_idx] ^ patterns[node_idx]) & masks[node_idx]
            distance = distance + np.bitwise_count(diff_bits)
            is_match = (distance <= max_distance) & (
                (diff_bits & np.uint64(exact_match_mask)) == 0
            )
            query_idx, node_idx, distance = (
                query_idx[is_match],
                node_idx[is_match],
                distance[is_match],
            )
            if level == 0:
                yield query_idx, self._order[node_idx]
            elif len(query_idx):
                children = (node_idx[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                in_bounds = children < len(self._levels[level - 1][0])
                query_idx, distance = (
                    query_idx.repeat(FAN_OUT)[in_bounds],
                    distance.repeat(FAN_OUT)[in_bounds],
                )
                stack.append((level - 1, query_idx, children[in_bounds], distance))
