"""Minimal perfect hashing for a fixed set of byte strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwood.llm.texts import hash_strings, mix64

MAX_LEVELS = 64
CELLS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct keys one-to-one onto the slots ``0 .. n - 1``.

    Uses the multi-level BBHash construction (Limasset et al., 2017). Keys without collisions set a
    bit in the current level's bit array, and colliding keys are rehashed into the next, smaller
    array. A key's slot is the rank of its bit.
    """

    def __init__(self, keys: pa.Array):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        hashes = hash_strings(keys)
        pending = hashes
        while len(pending):
            if len(self._levels) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_cells = 64 * -(-CELLS_PER_KEY * len(pending) // 64)
            cells = self._cells(pending, len(self._levels), n_cells).astype(np.int64)
            is_singleton = np.bincount(cells, minlength=n_cells) == 1
            bits = np.packbits(is_singleton, bitorder="little").view("<u8")
            popcounts = np.bitwise_count(bits).astype(np.int64)
            self._levels.append(
                (bits, len(hashes) - len(pending) + popcounts.cumsum() - popcounts)
            )
            pending = pending[~is_singleton[cells]]
        self._key_in_slot = np.argsort(self.slots(hashes))
        self._keys = keys

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each key hash. Unknown keys map to arbitrary slots."""
        slots = np.zeros(len(hashes), np.int64)
        pending = np.arange(len(hashes))
        for level, (bits, ranks) in enumerate(self._levels):
            word_idx, bit_offset = np.divmod(
                self._cells(hashes[pending], level, 64 * len(bits)), 64
            )
            mask = np.uint64(1) << bit_offset
            found = (bits[word_idx] & mask) != 0
            slots[pending[found]] = (
                ranks[word_idx] + np.bitwise_count(bits[word_idx] & (mask - 1))
            )[found]
            pending = pending[~found]
        return slots

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the key array, or -1 if it is not found."""
        indices = self._key_in_slot[self.slots(hash_strings(strings))]
        is_key = pc.equal(self._keys.take(indices), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, indices, -1)

    @staticmethod
    def _cells(hashes: np.ndarray, level: int, n_cells: int) -> np.ndarray:
        return mix64(hashes + np.uint64(level)) % np.uint64(n_cells)
