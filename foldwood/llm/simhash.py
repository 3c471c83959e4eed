"""Near-duplicate document detection with SimHash.

Texts are read once, and only fingerprints are shuffled. Identical fingerprints are deduplicated.
Two fingerprints within Hamming distance d match on at least one of d + 1 bit blocks, so each is
assigned to one bucket per block. Each task indexes its bucket in a ``GrayIndex`` and returns a
spanning forest of the matches instead of every matching pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwood.llm.columns import left_join_lookup, make_temp_column_name
from foldwood.llm.components import EDGE_SCHEMA, UnionFind, with_component_min
from foldwood.llm.gray_index import GrayIndex
from foldwood.llm.texts import (
    sizes_to_offsets,
    to_list_array,
    ranges,
    split_words,
    make_text_udf,
)
from foldwood.llm.tiles import block_nested_loop_join
from foldwood.runtime import checkpoint

SEED = 42
BITS = 64
BUCKET_FINGERPRINTS = 20_000
TILE_FINGERPRINTS = 1_000_000

_MAX_BYTE_COUNTER = 255


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit long holding the bitwise majority of the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces (or all words of a shorter text), hashed with XXH64 using seed 42. Tied bits
    are 0. Null texts and texts without words get a fingerprint of 0.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint",
        make_text_udf(docs.sparkSession, fingerprint_batch, "long")(text_col),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum ID in the connected component. Rows with a null ID are matched like any other;
    ``component_id`` is null only if all IDs in the component are null. Texts without words share
    one fingerprint and therefore one component.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fingerprints = checkpoint(with_fingerprint(rows, shingle_words).drop("text"))
    grouped = _with_group_min(fingerprints, F.col("id"), max_distance)
    return grouped.select("id", "fingerprint", "smallest").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest ID in each group from ``find_near_duplicate_groups``.

    Null IDs sort last, and ties are broken by a hash of the text. Among rows with the same ID and
    text, an arbitrary one is kept. ``docs`` is read twice.
    """
    row_key = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col),
    )
    rows = docs.select(row_key.alias("identity"), F.col(text_col).alias("text"))
    fingerprints = checkpoint(with_fingerprint(rows, shingle_words).drop("text"))

    keep_col = make_temp_column_name()
    duplicates = _with_group_min(fingerprints, F.col("identity"), max_distance).filter(
        "has_company"
    )
    keep_flags = duplicates.groupBy(
        "identity", F.expr("identity = smallest").alias(keep_col)
    ).count()
    keep_flags = checkpoint(
        keep_flags.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    )

    flagged = left_join_lookup(docs, {"identity": row_key}, keep_flags)
    canonical_docs = flagged.filter(F.isnull(keep_col))
    if keep_flags.filter(F.col(keep_col)).count():
        resolved_ties = (
            flagged.filter(F.col(keep_col))
            .withColumn(keep_col, row_key)
            .dropDuplicates([keep_col])
        )
        return canonical_docs.drop(keep_col).union(resolved_ties.drop(keep_col))
    return canonical_docs.drop(keep_col)


def find_hamming_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct 64-bit ``node`` values within the given Hamming distance.

    The edges produce the same connected components as the full set of matching pairs.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    n_blocks = max_distance + 1
    width = BITS // n_blocks
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    buckets_per_block = max(parallelism, nodes.count() // BUCKET_FINGERPRINTS)

    def assign_bucket(block: int) -> Column:
        bits = F.shiftrightunsigned(F.shiftleft("node", block * width), BITS - width)
        return F.pmod(F.xxhash64(bits), F.lit(buckets_per_block)) * n_blocks + block

    def search_bucket(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        fingerprints = np.concatenate(
            [probes["node"].to_numpy(), candidates["node"].to_numpy()]
        )
        # Rotate this bucket's block into the high bits so the index splits on it first.
        shift = np.uint64(probes["bucket"][0].as_py() % n_blocks * width)
        unsigned = fingerprints.view(np.uint64)
        rotated = (unsigned << shift) | (
            unsigned >> (np.uint64(BITS) - shift) % np.uint64(BITS)
        )
        block_mask = (2**width - 1) << (BITS - width)

        union_find = UnionFind(fingerprints)
        index = GrayIndex(rotated[len(probes) :])
        for probe, candidate in index.search(
            rotated[: len(probes)], max_distance, block_mask
        ):
            union_find.unite(probe, len(probes) + candidate)
        return union_find.links()

    bucketed = nodes.select(
        "node", F.explode(F.array(*map(assign_bucket, range(n_blocks)))).alias("bucket")
    )
    return block_nested_loop_join(
        bucketed, bucketed, search_bucket, EDGE_SCHEMA, TILE_FINGERPRINTS
    )


def _with_group_min(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Add ``smallest``, the minimum ``value`` in each row's group, and a ``has_company`` flag.

    The flag is false if the row holds the group minimum and its fingerprint is unique.
    """
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    nodes = checkpoint(
        by_fingerprint.agg(F.min(value).alias("least"), F.count("*").alias("copies"))
    )
    components = with_component_min(
        nodes, find_hamming_edges(nodes, max_distance), "least"
    )
    duplicate_nodes = checkpoint(
        components.filter("copies > 1 OR NOT smallest <=> least").select(
            "node", "smallest"
        )
    )
    return left_join_lookup(
        fingerprints, {"node": F.col("fingerprint")}, duplicate_nodes
    ).withColumns(
        {
            "has_company": F.isnotnull("smallest"),
            "smallest": F.coalesce("smallest", value),
        }
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = ranges(words.bounds[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)

    # Join all words with single spaces so every shingle is a slice of one buffer.
    all_words = to_list_array(
        words.values.cast(pa.binary()), np.array([0, len(words.values)])
    )
    buffer = pc.binary_join(all_words, b" ")[0].as_py()
    offsets = sizes_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    slices = zip(memoryview(offsets[starts]), memoryview(offsets[ends] - 1))
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(buffer[start:end], SEED) for start, end in slices), "<u8", len(starts)
    )

    majority = 2 * _count_set_bits(hashes, n_shingles) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _count_set_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the set bits at each bit position for each contiguous group of hashes."""
    n_chunks = -(-sizes // _MAX_BYTE_COUNTER)
    chunk_starts = np.repeat(
        sizes_to_offsets(sizes)[:-1], n_chunks
    ) + _MAX_BYTE_COUNTER * ranges(0 * sizes, n_chunks)
    # SWAR: each addition updates eight one-byte counters. Chunks are too short to overflow them.
    lane_mask = np.uint64(0x0101010101010101)
    sums = [
        np.add.reduceat((hashes >> np.uint64(bit)) & lane_mask, chunk_starts)
        for bit in range(8)
    ]
    chunk_counts = np.stack(
        [packed.astype("<u8").view(np.uint8) for packed in sums], axis=1
    )
    counts = np.zeros((len(sizes), BITS), np.int64)
    np.add.at(
        counts,
        np.repeat(np.arange(len(sizes)), n_chunks),
        chunk_counts.reshape(-1, BITS),
    )
    return counts
