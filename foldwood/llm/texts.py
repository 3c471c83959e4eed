"""Batch text processing inside Spark tasks, using Arrow arrays rather than Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20
BATCH_BYTES = 8 * 2**20
MAX_CACHE_ENTRIES = 1_000_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and code points 9 to 13)."""
    word_lists = pc.ascii_split_whitespace(texts)
    values = word_lists.flatten()
    non_empty = pc.binary_length(values).to_numpy() > 0
    offsets = sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    return Words(values if non_empty.all() else values.filter(non_empty), offsets)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return each group's start offset in a flattened array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and group offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield chunks of about ``CHUNK_BYTES`` without splitting a text; nulls become empty strings."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    chunk_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield slice(start, stop), texts[start:stop]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a size.

    Spark's default suits narrow rows; texts and their results are held in memory in several copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def make_text_udf(
    spark: SparkSession, chunk_fn: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``chunk_fn`` on chunks of texts; nulls become empty strings."""
    limit_arrow_batches(spark)

    def apply(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results = [
            chunk_fn(chunk, *(c[rows] for c in extra_cols))
            for rows, chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Catalyst does not inline the call into each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that calls ``factory`` once per Python worker rather than once per task."""
    # A worker caches a broadcast value while its tasks use it, and releases it afterwards.
    broadcast_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not broadcast_cache.value:
            broadcast_cache.value.append(factory())
        return broadcast_cache.value[0]

    return get_or_create


class StringCache:
    """Caches ``compute`` results per string, evicting the least frequently used when full."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = MAX_CACHE_ENTRIES
    ):
        self._compute, self._capacity = compute, capacity
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if len(self._keys) > self._capacity:
            self._forget_half()
        encoded = strings.dictionary_encode()
        slots = self._places(encoded.dictionary)
        self._uses[slots] += 1
        return self._values.take(slots).take(encoded.indices)

    def _places(self, lookup_keys: pa.Array) -> np.ndarray:
        match_indices = pc.fill_null(
            pc.index_in(self._keys, value_set=lookup_keys), -1
        ).to_numpy()
        slots = np.full(len(lookup_keys), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)

        missing_keys = lookup_keys.filter(slots < 0)
        slots[slots < 0] = len(self._keys) + np.arange(len(missing_keys))
        self._values = pa.concat_arrays([self._values, self._compute(missing_keys)])
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._uses = np.concatenate([self._uses, np.zeros(len(missing_keys), np.int64)])
        return slots

    def _forget_half(self) -> None:
        retained_slots = np.argsort(-self._uses)[: self._capacity // 2]
        self._keys, self._values = self._keys.take(retained_slots), self._values.take(
            retained_slots
        )
        self._uses = self._uses[retained_slots] // 2


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists ``group_offsets[i]:group_offsets[i + 1]`` into output list ``i``."""
    value_offsets = lists.offsets.to_numpy()
    return to_list_array(
        lists.flatten(), value_offsets[group_offsets] - value_offsets[0]
    )
