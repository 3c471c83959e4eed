"""Order-preserving packing of documents into training sequences with little padding.

Token ids from consecutive documents are concatenated into a stream. Dynamic programming chooses
cut points that minimise padding plus penalties for splitting documents. Each task tokenizes and
packs its own partition in bounded batches, so no shuffle is required.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwood.llm.subword import SubwordTokenizer
from foldwood.llm.texts import (
    iter_text_chunks,
    limit_arrow_batches,
    cache_per_worker,
    ranges,
)

RUN_TOKENS = 4_000_000
SEQUENCES_PER_PARTITION = 2**32
ID_BYTES = 4

_SEGMENT_SCHEMA = """start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint,
    offset bigint"""


@dataclass(frozen=True)
class CutCosts:
    """Sequence capacity and cut penalties, with penalties measured in padding tokens.

    Cuts at document boundaries have no penalty. A sentence can be split only if it exceeds
    ``long_sentence`` tokens, and only at multiples of ``step``.
    """

    capacity: int = 2048
    after_sentence: int = 8
    inside_sentence: int = 64

    @property
    def long_sentence(self) -> int:
        return max(self.capacity // 16, 1)

    @property
    def step(self) -> int:
        return max(self.capacity // 128, 1)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    costs: CutCosts = CutCosts(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document segment.

    The output columns are ``key_col``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (token offset in
    the sequence). Every token belongs to exactly one segment. ``eos_id`` is appended to each
    document, so a null or empty text yields only that token. Long texts span multiple sequences.
    Every input row is treated as a document, including duplicates and rows with null keys.

    Documents are ordered by partition, key (nulls first) and text. Range-partition by key first if
    a global order is required. Sequence ids increase in that order but are not consecutive.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = cache_per_worker(spark, lambda: SubwordTokenizer(tokenizer_config))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in _iter_tokenized_batches(batches, get_tokenizer()):
            first_sequence_id = (
                batch["partition"][0].as_py() * SEQUENCES_PER_PARTITION + n_sequences
            )
            token_ids, doc_ends = _build_token_stream(
                batch["ids"].combine_chunks(), eos_id
            )
            sentence_ends = np.flatnonzero(get_tokenizer().ends_sentence(token_ids)) + 1
            cuts = find_optimal_cuts(
                *find_candidate_cuts(doc_ends, sentence_ends, costs), costs.capacity
            )
            yield _build_segments(
                batch["id"].combine_chunks(),
                token_ids,
                doc_ends,
                cuts,
                first_sequence_id,
            )
            n_sequences += len(cuts)

    input_df = docs.select(
        F.col(key_col).alias("id"),
        F.col(text_col).alias("text"),
        F.spark_partition_id().alias("partition"),
    )
    # Sort so that task retries produce the same sequences.
    sorted_df = input_df.sortWithinPartitions("id", "text")
    segments_df = sorted_df.mapInArrow(
        pack_partition, f"id {input_df.dtypes[0][1]}, {_SEGMENT_SCHEMA}"
    )
    return segments_df.withColumnRenamed("id", key_col)


def assemble_sequences(
    segments_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble segments from ``pack_documents`` into ``(sequence_id, n_tokens, ids)`` rows.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    sorted_segments = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    token_ids = F.aggregate(
        sorted_segments, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), token_ids.alias("ids")
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences_df.withColumn(
        "ids", F.rpad("ids", (padded_length * ID_BYTES).cast("int"), padding)
    )


def find_candidate_cuts(
    doc_ends: np.ndarray, sentence_ends: np.ndarray, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed cut positions in ascending order, along with their penalties."""
    penalties = np.full(doc_ends[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = costs.after_sentence
    penalties[doc_ends] = 0

    ends = np.flatnonzero(penalties >= 0)
    lengths = np.diff(ends, prepend=0)
    n_inner_cuts = np.where(
        lengths > costs.long_sentence, (lengths - 1) // costs.step, 0
    )
    inner_cuts = np.repeat(ends - lengths, n_inner_cuts) + costs.step * ranges(
        np.ones_like(ends), n_inner_cuts
    )
    penalties[inner_cuts] = costs.inside_sentence

    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the cuts that minimise padding plus penalties, always including the last position.

    The cost at ``end`` is its penalty plus the minimum ``cost[start] + capacity - (end - start)``
    over starts within ``capacity`` tokens. A monotonic queue ordered by ``cost[start] + start``
    tracks this sliding-window minimum in linear time. Ties favour the later cut.
    """
    queue = deque([(0, 0, -1)])
    backpointers = []
    for idx, (end, penalty) in enumerate(zip(positions.tolist(), penalties.tolist())):
        while queue[0][1] < end - capacity:
            queue.popleft()
        adjusted_cost, _, start_idx = queue[0]
        backpointers.append(start_idx)
        adjusted_cost += capacity + penalty
        while queue and queue[-1][0] >= adjusted_cost:
            queue.pop()
        queue.append((adjusted_cost, end, idx))

    path = [len(backpointers) - 1]
    while backpointers[path[-1]] >= 0:
        path.append(backpointers[path[-1]])
    return positions[path[::-1]]


def _iter_tokenized_batches(
    batches: Iterator[pa.RecordBatch], tokenize: Callable[[pa.Array], pa.ListArray]
) -> Iterator[pa.Table]:
    """Yield tokenized batches of at least ``RUN_TOKENS`` tokens; the last may be smaller."""
    buffer, n_tokens = [], 0
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            token_ids = tokenize(texts)
            buffer.append(
                batch[row_slice]
                .select(["id", "partition"])
                .append_column("ids", token_ids)
            )
            n_tokens += len(token_ids.values) + len(token_ids)
            if n_tokens >= RUN_TOKENS:
                yield pa.Table.from_batches(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_token_stream(
    tokenized_docs: pa.ListArray, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids with ``eos_id`` after each document, and document end offsets."""
    ends = tokenized_docs.offsets.to_numpy()[1:].astype(np.int64)
    token_ids = np.insert(
        tokenized_docs.flatten().to_numpy().astype("<u4"), ends, eos_id
    )
    return token_ids, ends + np.arange(1, len(ends) + 1)


def _build_segments(
    keys: pa.Array,
    token_ids: np.ndarray,
    doc_ends: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_offsets = np.append(0, doc_ends)
    sequence_offsets = np.append(0, cuts)
    segment_offsets = np.union1d(doc_offsets, sequence_offsets)
    starts = segment_offsets[:-1]
    doc_idx = np.searchsorted(doc_ends, starts, side="right")
    sequence_idx = np.searchsorted(cuts, starts, side="right")
    buffers = [
        None,
        pa.py_buffer((segment_offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "id": keys.take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(segment_offsets),
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - sequence_offsets[sequence_idx],
        }
    )
