"""Exact top-k inner product search with term-at-a-time scoring.

Each vector dimension is a term. A task builds an inverted index of its candidates, with one posting
list per term. For each query term, the weighted postings are accumulated into a dense score array.
The top scores are selected with ``np.partition`` and merged into the running top k. Candidates are
never shuffled: they are scanned once per query block, and the block size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwood.llm.texts import limit_arrow_batches
from foldwood.llm.vectors import is_finite, to_padded_matrix
from foldwood.runtime import checkpoint

QUERY_BLOCK_VALUES = 4_000_000
QUERIES_PER_ARRAY = 64
CANDIDATES_PER_ARRAY = 2_048
# Posting lists covering more than this fraction of candidates are stored densely, without indices.
DENSITY_THRESHOLD = 0.1

_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = "query int, query_id bigint, id bigint, score bigint"


class _Hits(NamedTuple):
    query: np.ndarray
    id: np.ndarray
    score: np.ndarray


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Quantise components to ``floor(scale * x)``; return null if any is null, NaN or infinite."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), quantised)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``(query_id, rank, <key_col>, score)``.

    Keys and vectors hold integers, and the score is the exact inner product, clamped to the range
    of a long. Ranks start at 1 and ties go to the smaller key. Candidates with the query's own key
    are excluded. Shorter vectors are zero-padded. Rows with a null key, vector or component are
    dropped. Queries are deduplicated, but duplicate candidates can appear more than once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limit_arrow_batches(candidates.sparkSession)
    queries = checkpoint(_select_valid_vectors(queries, key_col, vector_col).distinct())
    candidates = _select_valid_vectors(candidates, key_col, vector_col)

    n_queries, max_dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = n_queries * ((max_dim or 0) + 3 * k) // QUERY_BLOCK_VALUES + 1
    block_id = F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks))
    block_hits = [
        _search_query_block(queries.filter(block_id == i).toArrow(), candidates, k)
        for i in range(n_blocks)
    ]
    hits = reduce(DataFrame.union, block_hits)
    return hits.select("query_id", "rank", F.col("id").alias(key_col), "score")


def _select_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(key_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
    )
    return typed_df.filter(
        F.isnotnull("id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _search_query_block(block: pa.Table, candidates: DataFrame, k: int) -> DataFrame:
    """Search one query block and destroy its broadcast before the next one is created."""
    queries = block["id"].to_numpy(), to_padded_matrix(block["vector"], dtype=np.int64)
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, weights = broadcast_queries.value
        starts = range(0, len(query_ids), QUERIES_PER_ARRAY)
        groups = [_QueryGroup(query_ids, weights, start, k) for start in starts]
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES_PER_ARRAY):
                index = _InvertedIndex(
                    batch.slice(start, CANDIDATES_PER_ARRAY), weights.shape[1]
                )
                for group in groups:
                    group.search(index)
        for query_idx, candidate_ids, scores in (group.best for group in groups):
            columns = [
                query_idx.astype(np.int32),
                query_ids[query_idx],
                candidate_ids,
                scores,
            ]
            yield pa.record_batch(columns, names=["query", "query_id", "id", "score"])

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    hits = candidates.mapInArrow(search_partition, _HIT_SCHEMA)
    top_hits = checkpoint(
        hits.withColumn("rank", F.row_number().over(rank_window)).filter(f"rank <= {k}")
    )
    broadcast_queries.destroy()
    return top_hits


class _InvertedIndex:
    """Posting lists for a batch of candidates, with rows sorted by candidate id."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int):
        batch = batch.sort_by("id")
        self.ids = batch["id"].to_numpy()
        term_matrix = to_padded_matrix(batch["vector"], n_terms, np.int64).T
        self._largest = np.abs(term_matrix.astype(float)).max(axis=1)
        self._postings = []
        for values in term_matrix:
            rows = np.flatnonzero(values)
            rows = slice(None) if len(rows) > DENSITY_THRESHOLD * len(values) else rows
            self._postings.append((rows, np.ascontiguousarray(values[rows])))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute all inner products, using the narrowest dtype that cannot overflow."""
        score_bound = (np.abs(weights.astype(float)) @ self._largest).max()
        dtype = (
            np.int32
            if score_bound < 2**30
            else np.int64 if score_bound < 2**62 else object
        )
        weights = weights.astype(dtype)
        scores = np.zeros((len(weights), len(self.ids)), dtype)
        for term in np.flatnonzero((weights != 0).any(axis=0) & (self._largest > 0)):
            rows, values = self._postings[term]
            query_idx = np.flatnonzero(weights[:, term])
            if not isinstance(rows, slice):
                score_idx = np.ix_(query_idx, rows)
            elif len(query_idx) > len(weights) // 2:
                score_idx = query_idx = slice(None)
            else:
                score_idx = query_idx
            scores[score_idx] += weights[query_idx, term, None] * values.astype(
                dtype, copy=False
            )
        return (
            scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            if dtype is object
            else scores
        )


class _QueryGroup:
    """Tracks the running top ``k`` hits per query for queries that share a score array."""

    def __init__(self, query_ids: np.ndarray, weights: np.ndarray, start: int, k: int):
        group_slice = slice(start, start + QUERIES_PER_ARRAY)
        self._ids = query_ids[group_slice]
        self._weights = weights[group_slice]
        self._start = start
        self._k = k
        self.best = _Hits(*np.zeros((3, 0), np.int64))

    def search(self, index: _InvertedIndex) -> None:
        scores = index.scores(self._weights)
        is_eligible = self._ids[:, None] != index.ids
        scores[~is_eligible] = np.iinfo(scores.dtype).min

        kth = max(scores.shape[1] - self._k, 0)
        threshold = np.partition(scores, kth, axis=1)[:, kth, None]
        query_idx, row_idx = np.nonzero((scores >= threshold) & is_eligible)
        new_hits = _Hits(
            query_idx + self._start,
            index.ids[row_idx],
            scores[query_idx, row_idx].astype(np.int64),
        )

        hits = _Hits(*map(np.concatenate, zip(self.best, new_hits)))
        order = np.lexsort((hits.id, ~hits.score, hits.query))
        query_idx = hits.query[order]
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < self._k
        ]
        self.best = _Hits(*(column[top_k_idx] for column in hits))
