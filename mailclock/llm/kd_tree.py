"""A kd-tree that ranks its leaves by distance for a batch of query points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def squared_box_distances(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each bounding box. Both bounds arrays have one row per box."""
    axis_distances = np.maximum(
        np.maximum(lower_bounds - point, point - upper_bounds), 0
    )
    return np.einsum("...i,...i", axis_distances, axis_distances)


def find_leaves(
    points: np.ndarray, split_axes: np.ndarray, split_values: np.ndarray
) -> np.ndarray:
    """Return each point's zero-based leaf index in the tree defined by ``split_axes`` and ``split_values``."""
    nodes = np.ones(len(points), np.int32)
    for _ in range(len(split_axes).bit_length() - 1):
        nodes = 2 * nodes + (
            points[np.arange(len(points)), split_axes[nodes]] >= split_values[nodes]
        )
    return nodes - len(split_axes)


class KdTree:
    """A kd-tree built by repeated median splits on the widest axis. Node ``n`` has children ``2n`` and ``2n + 1``.

    Attributes:
        axes: Split axis of each internal node, with the root at index 1. ``cuts`` holds the split values.
        leaves: Row indices of the points in each leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        num_leaves = 1 << ((len(points) - 1) // leaf_size).bit_length()
        self.axes = np.zeros(num_leaves, np.int64)
        self.cuts = np.zeros(num_leaves)
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, num_leaves):
            node_points = points[indices_by_node[node]]
            split_axis = np.argmax(np.ptp(node_points, axis=0))
            mid = len(node_points) // 2
            partitioned = indices_by_node.pop(node)[
                np.argpartition(node_points[:, split_axis], mid)
            ]
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                partitioned[:mid],
                partitioned[mid:],
            )
            self.axes[node], self.cuts[node] = (
                split_axis,
                points[partitioned[mid], split_axis],
            )
        self.leaves = list(indices_by_node.values())
        self._low = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self._high = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def nearest_first(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield leaf indices and squared distances (one row per query), nearest first, in batches that double in size."""
        distances = squared_box_distances(self._low, self._high, queries[:, None])
        order = np.argsort(distances, axis=1, kind="stable")
        start = 0
        while start < len(self.leaves):
            leaf_indices = order[:, start : 2 * start + 1]
            start = 2 * start + 1
            yield leaf_indices, np.take_along_axis(distances, leaf_indices, axis=1)
