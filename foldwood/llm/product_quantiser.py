"""Inverted-file product quantisation (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
CODEBOOK_ROWS = 6_000
CALIBRATION_PAIRS = 4_000
KMEANS_ITERATIONS = 6
MATMUL_BATCH_ROWS = 1_024


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ model with coarse centroids, per-subspace residual codebooks and a probe margin.

    Each vector is assigned to the inverted list whose direction has the highest cosine similarity.
    Queries probe every list within ``probe_margin`` of that similarity, so those near a cluster
    boundary probe more lists.
    """

    directions: np.ndarray
    centres: np.ndarray
    codebooks: np.ndarray
    probe_margin: float

    @property
    def width(self) -> int:
        """The vector dimension after padding."""
        return self.directions.shape[1]

    def lists(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned inverted list and a mask of the lists to probe."""
        cosines = unit_vectors @ self.directions.T
        return (
            cosines.argmax(axis=1),
            cosines >= cosines.max(axis=1)[:, None] - self.probe_margin,
        )

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and L2 reconstruction error."""
        residuals = _split_subspaces(unit_vectors - self.centres[list_ids])
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((residuals - decoded) ** 2).sum(axis=(0, 2))
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute a list's ``[member, query]`` asymmetric squared distances using lookup tables."""
        residuals = queries - self.centres[list_id]
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvectors.T
            lookup_table += (codebook**2).sum(axis=1)[:, None]
            distances += lookup_table[subspace_codes]
        return distances


def padded_width(max_dim: int) -> int:
    """Round ``max_dim`` up to a multiple of ``SUBSPACE_WIDTH``."""
    return -(-max_dim // SUBSPACE_WIDTH) * SUBSPACE_WIDTH


def fit_quantiser(
    sample: np.ndarray, n_lists: int, threshold: float, recall: float, seed: int = 0
) -> ProductQuantiser:
    """Fit on shuffled unit vectors, calibrating probing for ``recall`` at cosine ``threshold``."""
    directions = sample[:n_lists]
    for _ in range(KMEANS_ITERATIONS):
        # Deduplicate centroids so that a large cluster of near-duplicates stays in one list.
        directions = directions[~_flag_near_duplicates(directions, max(threshold, 0.9))]
        centroids = _compute_centroids(
            sample, _find_nearest_centroids(sample, directions), directions
        )
        norms = np.linalg.norm(centroids, axis=1, keepdims=True)
        directions = centroids / np.maximum(norms, np.finfo(np.float32).tiny)

    codebook_sample = sample[:CODEBOOK_ROWS]
    codebooks = []
    for subvectors in _split_subspaces(
        codebook_sample
        - centroids[_find_nearest_centroids(codebook_sample, directions)]
    ):
        codebook = subvectors[:CODEWORDS]
        for _ in range(KMEANS_ITERATIONS):
            codebook = _compute_centroids(
                subvectors, _find_nearest_centroids(subvectors, codebook), codebook
            )
        codebooks.append(codebook)

    margin = _calibrate_probe_margin(
        sample, directions, threshold, recall, np.random.default_rng(seed)
    )
    return ProductQuantiser(directions, centroids, np.stack(codebooks), margin)


def _calibrate_probe_margin(
    sample: np.ndarray,
    directions: np.ndarray,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the probe margin needed for ``recall`` on synthetic pairs at cosine ``threshold``.

    Each pair is generated by rotating a sample vector towards another sample vector, so that the
    perturbations follow the data distribution.
    """
    queries, targets = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    targets = targets + 1e-3 * rng.standard_normal(targets.shape)
    orthogonal = targets - (targets * queries).sum(axis=1, keepdims=True) * queries
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    rotated = threshold * queries + np.sqrt(1 - threshold**2) * orthogonal
    direction_deltas = (
        directions[_find_nearest_centroids(queries, directions)]
        - directions[_find_nearest_centroids(rotated, directions)]
    )
    return float(np.quantile((queries * direction_deltas).sum(axis=1), recall)) + 1e-5


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(MATMUL_BATCH_ROWS, len(points), MATMUL_BATCH_ROWS))
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _compute_centroids(
    points: np.ndarray, cluster_ids: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    counts = np.bincount(cluster_ids, minlength=len(fallback))[:, None]
    sums = np.stack(
        [np.bincount(cluster_ids, column, len(fallback)) for column in points.T], axis=1
    )
    return np.where(counts > 0, sums / np.maximum(counts, 1), fallback).astype(
        np.float32
    )


def _flag_near_duplicates(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    duplicate_masks = [
        np.tril(
            unit_vectors[start : start + MATMUL_BATCH_ROWS] @ unit_vectors.T
            >= min_cosine,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(unit_vectors), MATMUL_BATCH_ROWS)
    ]
    return np.concatenate(duplicate_masks)
