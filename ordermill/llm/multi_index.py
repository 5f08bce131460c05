"""Quantiser for an inverted multi-index (Babenko and Lempitsky, 2012), used for inner product search.

Each half of a vector is quantised independently, and each pair of centroids defines a cell. The distance
from a query to a centroid is their negated inner product; the distance to a cell is the sum over both centroids.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 15
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second subvectors. Cell ``i * len(second) + j`` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_centroids: int) -> Codebooks:
        """Run k-means on each half of the sample vectors, with at most ``max_centroids`` centroids per half."""
        return cls(
            *(
                _fit_kmeans(subvectors, max_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = _split_subvectors(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(
        self, query: np.ndarray, cell_sizes: list[int], budget: float
    ) -> list[int]:
        """Return non-empty cells in order of increasing distance until they cover ``budget`` entries.

        Uses the multi-sequence algorithm. With both codebooks sorted by distance, a pair can only be next
        once the previous pair in its row has been visited, so the heap holds at most one pair per row.
        """
        distances = [
            -(centroids @ subvector)
            for centroids, subvector in zip(
                (self.first, self.second), _split_subvectors(query)
            )
        ]
        row_order, column_order = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, column_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        visited = []
        num_columns = len(column_order)
        while heap and budget > 0:
            _, row, column = heapq.heappop(heap)
            cell = row_order[row] * num_columns + column_order[column]
            if cell_sizes[cell]:
                visited.append(cell)
                budget -= cell_sizes[cell]
            if column + 1 < num_columns:
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(row_order):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        return visited


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(vectors: np.ndarray, max_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct vectors, so a heavily duplicated vector gets only one centroid."""
    vectors = np.unique(vectors, axis=0)
    centroids = np.random.default_rng(0).permutation(vectors)[:max_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(vectors, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        for axis, values in enumerate(vectors.T):
            np.divide(
                np.bincount(labels, values, len(centroids)),
                cluster_sizes,
                out=centroids[:, axis],
                where=cluster_sizes > 0,
            )
    return centroids
