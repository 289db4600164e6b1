"""Nearest codebook entry search using a dual k-d tree traversal (Curtin, 2017).

One tree indexes the points and the other the codebook entries. The bounding boxes of two nodes give
lower and upper bounds on the distances between their members. An entry node is pruned for a point
node when its lower bound exceeds another entry node's upper bound. A point node with one remaining
candidate is assigned in bulk, and its cached sum is used in place of its points. Exact integer
distances are computed only between unresolved leaves and their remaining candidates.
"""

from dataclasses import dataclass

import numpy as np

from stockcast.llm.lloyd import squared_norms, sum_by_centroid
from stockcast.llm.words import concat_ranges

POINTS_PER_LEAF = 12


class KdTree:
    """A balanced k-d tree rooted at node 1, where node ``n`` has children ``2n`` and ``2n + 1``.

    Node ``n`` holds ``sizes[n]`` points, starting at ``order[starts[n]]``. ``low`` and ``high`` are
    the corners of its bounding box, and ``sums`` is the sum of its points. Splitting a single-point
    node leaves one child empty.
    """

    def __init__(self, points: np.ndarray, leaf_size: int) -> None:
        level_offsets = [np.array([0, len(points)])]
        self.order = np.arange(len(points))
        while np.diff(offsets := level_offsets[-1]).max() > leaf_size:
            self.order = self.order[
                _argsort_by_widest_dimension(points.take(self.order, 0), offsets)
            ]
            level_offsets.append(
                np.sort(np.append(offsets, (offsets[:-1] + offsets[1:]) // 2))
            )
        self.depth = len(level_offsets) - 1
        self.starts = np.concatenate(
            [[0], *(offsets[:-1] for offsets in level_offsets)]
        )
        self.sizes = np.concatenate([[0], *map(np.diff, level_offsets)])
        sorted_points = points.take(self.order, 0)
        leaf_starts = offsets[:-1]
        is_non_empty = np.diff(offsets) > 0
        self.low = _aggregate_bottom_up(
            np.minimum, np.minimum.reduceat(sorted_points, leaf_starts)
        )
        self.high = _aggregate_bottom_up(
            np.maximum, np.maximum.reduceat(sorted_points, leaf_starts)
        )
        self.sums = _aggregate_bottom_up(
            np.add, np.add.reduceat(sorted_points, leaf_starts) * is_non_empty[:, None]
        )

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated indices of the points under each of ``nodes``."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]


@dataclass(frozen=True)
class Assignment:
    """Codebook assignments: in bulk for resolved ``nodes``, per point for unresolved leaves."""

    points: np.ndarray
    tree: KdTree
    nodes: np.ndarray
    node_entries: np.ndarray
    singles: np.ndarray
    single_entries: np.ndarray

    def entries(self) -> np.ndarray:
        """Return the index of the codebook entry assigned to each point."""
        entries = np.empty(len(self.points), np.int64)
        entries[self.tree.members(self.nodes)] = self.node_entries.repeat(
            self._node_sizes()
        )
        entries[self.singles] = self.single_entries
        return entries

    def totals(self, num_entries: int) -> np.ndarray:
        """Return one row per entry: the component sums of its points, followed by their count."""
        node_sums = self.tree.sums[self.nodes]
        single_points = self.points.take(self.singles, 0)
        node_totals = sum_by_centroid(
            self.node_entries, node_sums, self._node_sizes(), num_entries
        )
        return node_totals + sum_by_centroid(
            self.single_entries, single_points, 1, num_entries
        )

    def _node_sizes(self) -> np.ndarray:
        return self.tree.sizes[self.nodes]


def assign(points: np.ndarray, codebook: np.ndarray) -> Assignment:
    """Assign each point to its nearest entry by squared distance, breaking ties by lowest index."""
    # Deduplicate entries: only the first copy can be chosen, and the rest keep nodes unresolved.
    unique_entries, first_indices = np.unique(codebook, axis=0, return_index=True)
    point_tree = KdTree(points, POINTS_PER_LEAF)
    entry_tree = KdTree(unique_entries, 1)

    # Row i of ``active`` flags the entry nodes at this level that are candidates for ``nodes[i]``.
    nodes = np.array([1])
    active = np.ones((1, 1), bool)
    resolved_nodes = []
    resolved_entries = []
    for level in range(max(point_tree.depth, entry_tree.depth, 1)):
        if level < point_tree.depth:
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            active = active.repeat(2, 0)
        if level < entry_tree.depth:
            active = active.repeat(2, 1) & (
                entry_tree.sizes[2 << level : 4 << level] > 0
            )
        active = _prune(point_tree, nodes, entry_tree, active)
        first_active = active.shape[1] + active.argmax(1)
        is_resolved = (active.sum(1) == 1) & (entry_tree.sizes[first_active] == 1)
        resolved_nodes.append(nodes[is_resolved])
        resolved_entries.append(
            first_indices[entry_tree.members(first_active[is_resolved])]
        )
        nodes = nodes[~is_resolved]
        active = active[~is_resolved]

    rows, entry_nodes = _active_pairs(active)
    candidates = first_indices[entry_tree.members(entry_nodes)]
    rows = rows.repeat(entry_tree.sizes[entry_nodes])
    leaf_assignments = _assign_leaf_points(
        points, point_tree, nodes, rows, codebook, candidates
    )
    return Assignment(
        points,
        point_tree,
        np.concatenate(resolved_nodes),
        np.concatenate(resolved_entries),
        *leaf_assignments,
    )


def _argsort_by_widest_dimension(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices that sort each node's points along the node's widest dimension."""
    extents = np.maximum.reduceat(points, offsets[:-1]) - np.minimum.reduceat(
        points, offsets[:-1]
    )
    nodes = np.arange(len(extents)).repeat(np.diff(offsets))
    coords = points[np.arange(len(points)), extents.argmax(1)[nodes]]
    return np.argsort((nodes << 32) + coords)


def _aggregate_bottom_up(combine: np.ufunc, leaf_values: np.ndarray) -> np.ndarray:
    """Return one row per node by combining the rows of its children. Row 0 is padding."""
    levels = [leaf_values]
    while len(levels[0]) > 1:
        levels.insert(0, combine(levels[0][::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])


def _active_pairs(active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and entry node of each unpruned pair."""
    rows, columns = np.nonzero(active)
    return rows, active.shape[1] + columns


def _prune(
    point_tree: KdTree, nodes: np.ndarray, entry_tree: KdTree, active: np.ndarray
) -> np.ndarray:
    """Drop pairs whose lower distance bound exceeds the point node's smallest upper bound."""
    rows, entry_nodes = _active_pairs(active)
    # Corner distances can overflow integers, so bounds are doubles, compared with a tolerance.
    gap_above = (
        entry_tree.low.take(entry_nodes, 0) - point_tree.high.take(nodes[rows], 0)
    ).astype(float)
    gap_below = (
        point_tree.low.take(nodes[rows], 0) - entry_tree.high.take(entry_nodes, 0)
    ).astype(float)
    lower_bounds = squared_norms(np.maximum(gap_above, gap_below).clip(min=0))
    upper_bounds = np.minimum.reduceat(
        squared_norms(np.minimum(gap_above, gap_below)), _run_starts(rows)
    )
    keep_mask = np.zeros_like(active)
    keep_mask[active] = lower_bounds <= upper_bounds[rows] * (1 + 1e-12)
    return keep_mask


def _assign_leaf_points(
    points: np.ndarray,
    point_tree: KdTree,
    leaves: np.ndarray,
    rows: np.ndarray,
    codebook: np.ndarray,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the points in ``leaves`` and their nearest entries.

    ``candidates[i]`` is a candidate entry for ``leaves[rows[i]]``.
    """
    positions = np.arange(point_tree.sizes[leaves].max(initial=0))
    sizes = point_tree.sizes[leaves, None]
    point_indices = point_tree.order[
        point_tree.starts[leaves, None] + np.minimum(positions, sizes - 1)
    ]
    distances = np.zeros((len(rows), len(positions)), np.int64)
    for point_values, entry_values in zip(points.T, codebook.T, strict=True):
        distances += np.square(
            point_values[point_indices].take(rows, 0) - entry_values[candidates, None]
        )
    starts = _run_starts(rows)
    is_nearest = distances == np.minimum.reduceat(distances, starts).take(rows, 0)
    entries = np.minimum.reduceat(
        np.where(is_nearest, candidates[:, None], len(codebook)), starts
    )
    return point_indices[positions < sizes], entries[positions < sizes]


def _run_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(rows, prepend=-1))
