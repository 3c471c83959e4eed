"""Tests for embedding near-duplicate detection against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from foldwood.llm.embedding_dedup import find_near_duplicate_vectors
from foldwood.llm.product_quantiser import fit_quantiser
from foldwood.runtime import create_local_dataframe
from tests.llm import brute_force
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    adjacency = brute_force.cosine_adjacency([row[1] for row in rows], 0.9)
    groups = brute_force.find_connected_components(ids, adjacency)
    return [
        (key, n, group, key == group)
        for key, n, group in zip(ids, adjacency.sum(axis=1), groups)
    ]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_mixed_density_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(900, 64)) * np.repeat([0.02, 0.24, 50.0], 300)[:, None]
    rows = list(enumerate((rng.normal(size=64) + noise).tolist()))
    rows += [(900, rows[0][1]), (901, rows[300][1])]
    assert_same_rows(
        find_near_duplicate_vectors(create_local_dataframe(spark, rows, VECTOR_SCHEMA)),
        compute_expected_groups(rows),
    )


@pytest.mark.parametrize("pull", [0.0, 1.0])
def test_high_recall_and_no_false_positives_near_threshold(spark, pull):
    rng = np.random.default_rng(0)
    centroids = pull * rng.normal(size=(12, 64))[rng.integers(12, size=2_000)]
    anchors, noise = rng.normal(size=(2, 2_000, 64))
    anchors = normalise_rows(anchors + centroids)
    orthogonal = normalise_rows(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    cosines = np.tile([0.9001, 0.8999], 1_000)[:, None]
    vectors = np.vstack(
        [anchors, cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal]
    ).tolist()

    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA)
    ).toPandas()
    n_links = result_df.sort_values("vec_id").n_links.to_numpy()
    expected = brute_force.cosine_adjacency(vectors, 0.9).sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.95 * expected.sum() > 0


def test_handles_threshold_ties_extreme_magnitudes_and_ragged_vectors(spark):
    vectors = [
        [1.0],
        [9.0, 3.0, 3.0, 1.0],
        [0.0, 1e300],
        [0.0, 1e-300, 0.0],
        [],
        [-1.0],
    ]
    result_df = find_near_duplicate_vectors(
        create_local_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA)
    )
    expected_duplicates = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    assert_same_rows(
        result_df, [*expected_duplicates, (4, 0, 4, True), (5, 0, 5, True)]
    )


def test_quantiser_prunes_lists_and_bounds_distance_error():
    unit_vectors = normalise_rows(
        np.random.default_rng(0).normal(size=(8_000, 64))
    ).astype(np.float32)
    quantiser = fit_quantiser(unit_vectors, n_lists=200, threshold=0.9, recall=0.99)
    list_ids, probe_mask = quantiser.lists(unit_vectors)
    assert probe_mask.mean() < 0.25

    members = unit_vectors[list_ids == 0]
    codes, errors = quantiser.encode(members, list_ids[list_ids == 0])
    estimated = np.sqrt(quantiser.squared_distances(unit_vectors[:500], 0, codes))
    exact = np.linalg.norm(members[:, None] - unit_vectors[:500], axis=2)
    assert (
        np.abs(estimated - exact) <= errors[:, None] + 1e-4
    ).all() and errors.max() < 0.5
