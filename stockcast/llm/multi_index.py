"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the left and right halves of a vector. Each left-right pair defines a cell."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroid_count: int) -> "Codebooks":
        """Run k-means on each half of the sample vectors, using the first rows as initial centroids."""
        return cls(
            *(
                _fit_kmeans(half, centroid_count)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.left.shape[1] + self.right.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of cells."""
        return len(self.left) * len(self.right)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the cell whose centroids are nearest to its two halves."""
        left, right = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(left, self.left) * len(
            self.right
        ) + _nearest_centroids(right, self.right)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances (negated inner products) from each query half to its centroids."""
        left, right = np.array_split(query, 2)
        return -(self.left @ left), -(self.right @ right)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield the cells in order of summed distance, without ranking all pairs."""
        left, right = (
            sorted(
                zip(half_distances.tolist(), range(len(half_distances)), strict=True)
            )
            for half_distances in self.distances(query)
        )
        frontier = [(left[0][0] + right[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield left[i][1] * len(right) + right[j][1]
            if j == 0 and i + 1 < len(left):
                heapq.heappush(frontier, (left[i + 1][0] + right[0][0], i + 1, 0))
            if j + 1 < len(right):
                heapq.heappush(frontier, (left[i][0] + right[j + 1][0], i, j + 1))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * points @ centroids.T).argmin(1)


def _fit_kmeans(points: np.ndarray, centroid_count: int) -> np.ndarray:
    centroids = points[:centroid_count].copy()
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, feature, len(centroids)) for feature in points.T],
            1,
        )
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
