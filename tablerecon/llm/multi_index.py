"""Inverted multi-index: a grid of cells defined by one codebook for each half of a vector.

Two codebooks of K centroids define K * K cells, and finding the cells nearest to a vector takes
only 2 * K distance computations (Babenko and Lempitsky, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12

# Number of sampled vectors that are paired with a neighbour to calibrate the search depth.
CALIBRATION_PAIRS = 4_096

_ROW_BATCH_SIZE = 256


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. Zero rows stay zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    vectors = vectors.astype(np.float64)
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """Two codebooks of equal size. Cell ``i * size + j`` pairs their centroids ``i`` and ``j``."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, rng: np.random.Generator) -> MultiIndex:
        """Train a separate k-means codebook for each half of the vectors."""
        return cls(
            *(_kmeans(half, size, rng) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def size(self) -> int:
        return len(self.front)

    @property
    def dimension(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def nearest_cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return each vector's ``depth`` nearest cells in order, starting with its own cell.

        This is a vectorized multi-sequence traversal. With both codebooks sorted by distance, each
        step takes the nearest cell from a frontier that holds one cell per grid row.
        """
        front_half, back_half = np.array_split(vectors, 2, axis=1)
        rows, row_distances = _nearest_centroids(front_half, self.front, depth)
        columns, column_distances = _nearest_centroids(back_half, self.back, depth)
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        vector_ids = np.arange(len(vectors))
        n_visited = np.zeros(rows.shape, int)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(vectors), depth), np.int32)
        for step in range(depth):
            row = frontier.argmin(axis=1)
            column = n_visited[vector_ids, row]
            cells[:, step] = (
                rows[vector_ids, row] * self.size + columns[vector_ids, column]
            )
            n_visited[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_distances[vector_ids, row]
                + column_distances[vector_ids, column + 1]
            )
        return cells

    def depth_for(self, left: np.ndarray, right: np.ndarray, recall: float) -> int:
        """Return the smallest search depth that reaches ``recall``, probing from either side."""
        depth = 1
        while len(left):
            left_cells = self.nearest_cells(left, depth)
            right_cells = self.nearest_cells(right, depth)
            is_found = np.logical_or.accumulate(
                (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]),
                axis=1,
            )
            if (meets_recall := is_found.mean(axis=0) >= recall).any():
                return int(meets_recall.argmax()) + 1
            depth = min(4 * depth, self.size**2)
        return depth


def generate_threshold_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate worst-case pairs by rotating sampled vectors to exactly the cosine threshold."""
    vectors, start, end = sample[rng.integers(len(sample), size=(3, CALIBRATION_PAIRS))]
    orthogonal = end - start + 1e-6 * rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return vectors, threshold * vectors + np.sqrt(1 - threshold**2) * normalize_rows(
        orthogonal
    )


def find_sample_pairs(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with their least similar match in the sample, by brute force."""
    vectors = sample[:CALIBRATION_PAIRS]
    match_indices, has_match = [], []
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        cosines = vectors[start : start + _ROW_BATCH_SIZE] @ sample.T
        np.fill_diagonal(cosines[:, start:], np.inf)
        cosines[cosines < threshold] = np.inf
        match_indices.append(cosines.argmin(axis=1))
        has_match.append(np.isfinite(cosines.min(axis=1)))
    has_match = np.concatenate(has_match)
    return vectors[has_match], sample[np.concatenate(match_indices)[has_match]]


def _centroid_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus the vector's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _centroid_distances(vectors, centroids)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :n]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    chunks = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    for _ in range(KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=n_clusters)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
