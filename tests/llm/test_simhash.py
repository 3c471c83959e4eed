"""Tests for SimHash grouping, the Gray code index and connected components against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from foldwood.llm import gray_index, simhash
from foldwood.llm.components import EDGE_SCHEMA, connected_components
from foldwood.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.support import assert_same_rows


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [brute_force.fingerprint(row[1]) for row in rows]
    components = brute_force.find_connected_components(
        ids, brute_force.hamming_adjacency(fingerprints, 3)
    )
    return list(zip(ids, (f"{value:016x}" for value in fingerprints), components))


def make_clustered_hashes(n: int) -> np.ndarray:
    """Generate distinct hashes around five centres, so many pairs are near any distance limit."""
    rng = np.random.default_rng(n)
    hashes = rng.integers(2**64, size=5, dtype=np.uint64)[rng.integers(5, size=n)]
    for _ in range(3):
        hashes ^= np.uint64(1) << rng.choice(np.arange(0, 64, 3, dtype=np.uint64), n)
    return np.unique(hashes)


@pytest.mark.parametrize("max_distance", [0, 2, 6])
def test_hamming_edge_components_match_brute_force(spark, max_distance):
    hashes = make_clustered_hashes(200)
    nodes = hashes.view(np.int64).tolist()
    roots = brute_force.find_connected_components(
        nodes, brute_force.hamming_adjacency(hashes, max_distance)
    )
    edges_df = simhash.find_hamming_edges(
        create_local_dataframe(spark, zip(nodes), "node bigint"), max_distance
    )
    assert_same_rows(
        connected_components(edges_df), [(n, r) for n, r in zip(nodes, roots) if n != r]
    )


@pytest.mark.parametrize("n", [0, 1, 2, 5, 600])
def test_gray_index_search_matches_brute_force(n, monkeypatch):
    monkeypatch.setattr(gray_index, "VISITS_PER_STEP", 500)
    hashes = make_clustered_hashes(n)
    match_counts = np.zeros((len(hashes), len(hashes)), int)
    for pairs in gray_index.GrayIndex(hashes).search(hashes, 4):
        np.add.at(match_counts, pairs, 1)
    assert np.array_equal(match_counts, brute_force.hamming_adjacency(hashes, 4))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_index.gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


def test_connected_components_merges_long_chains_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("foldwood.llm.components.LINKS_PER_FOREST", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    shuffled_nodes = np.random.default_rng(0).permutation(300).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(n + 1, n) for n in range(1_000, 1_300)]
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1_000) for n in range(1_001, 1_301)
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(session, edges, EDGE_SCHEMA)),
        expected,
    )
