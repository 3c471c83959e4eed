"""Content-defined anchors, used as keys to co-locate all occurrences of a word window.

A window's anchor is the minimum hash of its n-grams (winnowing; Schleimer et al., 2003). Identical
windows have the same anchor, and adjacent windows usually do too, so one row covers about a dozen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldwood.llm.texts import (
    iter_text_chunks,
    hash_strings,
    ranges,
    mix64,
    split_words,
)

# An anchor that occurs at least this often in a chunk of texts is common. Its first two runs keep
# it, so they can match the rest of the corpus. The others are surplus: they are resolved within the
# chunk and merged with adjacent surplus runs. This limits skew to three rows per anchor per chunk.
CHUNK_FREQUENCY_THRESHOLD = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with its occurrence stats in the chunk."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    n_earlier: np.ndarray
    n_all: np.ndarray
    earliest: np.ndarray

    @property
    def is_common(self) -> np.ndarray:
        return self.n_all >= CHUNK_FREQUENCY_THRESHOLD

    @property
    def is_surplus(self) -> np.ndarray:
        return self.is_common & (self.n_earlier >= 2)


def find_ngram_anchors(
    texts: DataFrame, window_size: int, ngram_size: int, join: bool = True
) -> DataFrame:
    """Return one row per run of windows in ``text`` that share an ``anchor``.

    Other input columns pass through. The run's windows start at word offsets ``first`` to ``last``.
    ``common`` flags anchors that are frequent within the chunk. With ``join=False``, surplus runs
    are not merged, so identical texts always produce the same runs.
    """
    return _find_anchors(
        texts,
        window_size,
        ngram_size,
        join,
        lambda runs, _: [runs.is_common],
        "common boolean",
    )


def find_window_anchors(
    texts: DataFrame, window_size: int, windows_per_route: int
) -> DataFrame:
    """Like ``find_ngram_anchors``, but use the hash of the whole window as its anchor.

    Surplus windows are flagged as ``settled``: identical ones get the same ``local_route``, and two
    of them are flagged as ``local_reference``.
    """

    def assign_local_routes(runs: _AnchorRuns, salt: np.uint64) -> list[np.ndarray]:
        route = mix64((runs.earliest // windows_per_route).astype(np.uint64)) ^ salt
        return [
            runs.is_surplus,
            route.view(np.int64),
            runs.n_earlier < CHUNK_FREQUENCY_THRESHOLD,
        ]

    metadata_ddl = "settled boolean, local_route bigint, local_reference boolean"
    return _find_anchors(
        texts, window_size, window_size, True, assign_local_routes, metadata_ddl
    )


def _find_anchors(
    texts: DataFrame,
    window_size: int,
    ngram_size: int,
    join: bool,
    compute_metadata: Callable[[_AnchorRuns, np.uint64], list[np.ndarray]],
    metadata_ddl: str,
) -> DataFrame:
    keys = texts.drop("text")
    anchor_schema = StructType.fromDDL(
        f"anchor bigint, first int, last int, {metadata_ddl}"
    )
    schema = StructType([*keys.schema, *anchor_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salts = map(np.uint64, count((TaskContext.get().partitionId() << 32) + 1))
        for batch in batches:
            for (rows, chunk), salt in zip(iter_text_chunks(batch["text"]), salts):
                runs = _find_anchor_runs(chunk, window_size, ngram_size)
                metadata, is_surplus = compute_metadata(runs, salt), runs.is_surplus
                # Surplus runs don't need to match other rows, so each gets a unique salted anchor.
                salted_anchors = (
                    mix64(np.arange(len(is_surplus), dtype=np.uint64)) ^ salt
                )
                anchors = np.where(is_surplus, salted_anchors, runs.anchor).view(
                    np.int64
                )

                is_boundary = np.ones(len(is_surplus) + 1, bool)
                if join:
                    same_as_prev = [
                        np.diff(column) == 0 for column in (runs.text, *metadata)
                    ]
                    is_boundary[1:-1] = ~np.all(
                        [is_surplus[1:], is_surplus[:-1], *same_as_prev], axis=0
                    )
                first_run, last_run = np.flatnonzero(is_boundary[:-1]), np.flatnonzero(
                    is_boundary[1:]
                )
                key_batch = batch[rows].drop_columns("text").take(runs.text[first_run])
                anchor_columns = [
                    anchors[first_run],
                    runs.first[first_run],
                    runs.last[last_run],
                ]
                anchor_columns += [column[first_run] for column in metadata]
                yield pa.record_batch(
                    [*key_batch.columns, *anchor_columns], schema.names
                )

    # Sort so that a retried task produces the same chunks.
    return texts.sortWithinPartitions(*keys.columns).mapInArrow(
        process_partition, schema
    )


def _find_anchor_runs(
    texts: pa.Array, window_size: int, ngram_size: int
) -> _AnchorRuns:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    word_hashes = np.pad(
        hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], (0, window_size)
    )
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    ngram_hashes = mix64(ngram_hashes)

    window_starts = ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    anchor_positions = _sliding_argmin(ngram_hashes, window_size - ngram_size + 1)[
        window_starts
    ]
    run_offsets = np.flatnonzero(np.diff(anchor_positions, prepend=-1, append=-1))
    first, last = window_starts[run_offsets[:-1]], window_starts[run_offsets[1:] - 1]
    text_idx = np.searchsorted(words.bounds, first, side="right") - 1
    first, last = (
        (pos - words.bounds[text_idx]).astype(np.int32) for pos in (first, last)
    )
    anchors = ngram_hashes[anchor_positions[run_offsets[:-1]]]
    return _AnchorRuns(
        text_idx, first, last, anchors, *_compute_occurrence_stats(anchors)
    )


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``window_size`` values."""
    indices = np.arange(len(values), dtype=np.int32)
    span = 1
    while span < window_size:
        shift = min(span, window_size - span)
        right_is_smaller = values[shift:] < values[:-shift]
        values = np.minimum(values[shift:], values[:-shift])
        indices = indices[:-shift] + right_is_smaller * (
            indices[shift:] - indices[:-shift]
        )
        span += shift
    return indices


def _compute_occurrence_stats(values: np.ndarray) -> np.ndarray:
    """Return each value's prior occurrence count, total count and first occurrence index."""
    order = np.argsort(values, kind="stable")
    _, counts = np.unique(values[order], return_counts=True)
    n_earlier = ranges(0 * counts, counts)
    stats = np.empty((3, len(values)), np.int64)
    stats[:, order] = (
        n_earlier,
        np.repeat(counts, counts),
        order[np.arange(len(order)) - n_earlier],
    )
    return stats
