"""Nearest-centroid search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

The centroids are sorted by value in each dimension. For each point, every sorted list is scanned
outward from the point's own value, computing the exact distance to each centroid encountered. An
unseen centroid lies beyond the frontier in every list, so the sum of squared gaps to the frontiers
is a lower bound on its distance. The scan stops when that sum exceeds the best exact distance. The
comparison must be strict, or an equidistant centroid with a lower index could be missed.
"""

import numpy as np

from stockcast.llm.lloyd import squared_norms

UNKNOWN_DISTANCE = np.iinfo(np.int64).max

# Pads both ends of every sorted list; larger in magnitude than any value on the grid.
_END_SENTINEL = 1 << 40
_CELLS_PER_BLOCK = 1 << 19


class SortedCentroids:
    """Centroid values sorted ascending in each dimension, with the centroid index of each value."""

    def __init__(self, centroids: np.ndarray) -> None:
        pad_width = ((0, 0), (1, 1))
        self._centroids = centroids
        self._owners = np.pad(np.argsort(centroids.T, kind="stable"), pad_width)
        self._values = np.pad(
            np.sort(centroids.T),
            pad_width,
            constant_values=(-_END_SENTINEL, _END_SENTINEL),
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and squared distance. Ties go to the lower index."""
        clusters, distances = np.empty((2, len(points)), np.int64)
        block_size = max(1, _CELLS_PER_BLOCK // self._centroids.size)
        for start in range(0, len(points), block_size):
            block = slice(start, start + block_size)
            block_distances = self.walk(points[block])
            clusters[block], distances[block] = block_distances.argmin(
                1
            ), block_distances.min(1)
        return clusters, distances

    def walk(self, points: np.ndarray) -> np.ndarray:
        """Return squared point-to-centroid distances, with ``UNKNOWN_DISTANCE`` where pruned."""
        values = self._values.ravel()
        centroid_ids = self._owners.ravel()
        upper = np.stack(list(map(np.searchsorted, self._values, points.T)), 1)
        upper += np.arange(0, len(values), self._values.shape[1])
        distances = np.full((len(points), len(self._centroids)), UNKNOWN_DISTANCE)
        active_rows = np.arange(len(points))
        exact_points, exact_centroids = _downcast_if_safe(points, self._centroids)
        for depth in range(len(self._centroids)):
            lower = upper - depth - 1
            active_distances = distances[active_rows]
            lower_gap = points - values.take(lower)
            upper_gap = values.take(upper) - points
            threshold = squared_norms(np.minimum(lower_gap, upper_gap))
            is_active = (threshold <= active_distances.min(1)) & (
                active_distances.max(1) == UNKNOWN_DISTANCE
            )
            if not is_active.any():
                break
            is_candidate = np.zeros(active_distances.shape, bool)
            np.put_along_axis(
                is_candidate,
                centroid_ids.take(lower + (upper_gap < lower_gap) * (depth + 1)),
                True,
                1,
            )
            rows, centroids = np.nonzero(
                is_candidate
                & (active_distances == UNKNOWN_DISTANCE)
                & is_active[:, None]
            )
            diffs = exact_points.take(active_rows[rows], 0)
            diffs -= exact_centroids.take(centroids, 0)
            distances[active_rows[rows], centroids] = squared_norms(diffs)
            upper += upper_gap < lower_gap
            active_rows = active_rows[is_active]
            points = points[is_active]
            upper = upper[is_active]
        return distances


def _downcast_if_safe(*matrices: np.ndarray) -> list[np.ndarray]:
    """Downcast the matrices to int32 if no squared distance between their rows can overflow."""
    fits_int32 = all(squared_norms(matrix).max() < 2**29 for matrix in matrices)
    return [matrix.astype(np.int32) if fits_int32 else matrix for matrix in matrices]
