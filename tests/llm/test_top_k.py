"""Tests for exact top-k search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from foldwood.llm.top_k import top_k
from foldwood.runtime import create_local_dataframe
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in {(key, tuple(vector)) for key, vector in rows}:
        scores = [
            (sum(a * b for a, b in zip(query, v)), key)
            for key, v in rows
            if key != query_id
        ]
        scores = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), key) for score, key in scores
        )
        expected += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scores[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("density", [0.03, 0.3, 1.0])
def test_handles_sparse_vectors_with_many_ties(spark, density):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (90, 20)) * (rng.random((90, 20)) < density)
    rows = list(zip(rng.permutation(90).tolist(), vectors.tolist()))
    vectors_df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    assert_same_rows(top_k(vectors_df, vectors_df, 4), brute_force_top_k(rows, 4))


@pytest.mark.parametrize("size", [1, 2**20, 2**40])
def test_handles_large_k_ragged_vectors_duplicates_and_overflow(spark, size):
    rows = [
        (1, [size, 1]),
        (2, [-size]),
        (2, [-size]),
        (3, []),
        (4, [size, 3, 9]),
        (5, [1, 1]),
    ]
    invalid_rows = [(None, [1]), (6, None), (7, [1, None])]
    vectors_df = create_local_dataframe(spark, rows + invalid_rows, VECTOR_SCHEMA)
    assert_same_rows(top_k(vectors_df, vectors_df, 9), brute_force_top_k(rows, 9))
