"""A k-d tree that partitions a low-dimensional subspace into cells and supports radius queries."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CellTree:
    """A complete k-d tree. Level ``l`` has ``2**l`` nodes, each splitting on one axis."""

    axes: list[np.ndarray]
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "CellTree":
        """Fit ``depth`` levels to integer points by median splits on the highest-variance axis."""
        tree = cls([], [])
        nodes = np.zeros(len(sample), np.int64)
        for level in range(depth):
            axes = np.zeros(2**level, np.int64)
            thresholds = np.full(2**level, 0.5)
            for node in np.unique(nodes):
                node_points = sample[nodes == node]
                axes[node] = node_points.var(axis=0).argmax()
                thresholds[node] = np.floor(np.median(node_points[:, axes[node]])) + 0.5
            tree.axes.append(axes)
            tree.cuts.append(thresholds)
            nodes = tree.homes(sample)
        return tree

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for axes, thresholds in zip(self.axes, self.cuts):
            nodes = 2 * nodes + (points[rows, axes[nodes]] > thresholds[nodes])
        return nodes

    def reach(
        self, points: np.ndarray, max_sq_distance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row and cell indices for cells within a squared distance of each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        sq_distances = np.zeros(points.shape, np.float32)
        for axes, thresholds in zip(self.axes, self.cuts):
            deltas = points[rows, axes[nodes]] - thresholds[nodes]
            far_sq_distances = sq_distances.copy()
            far_sq_distances[np.arange(len(rows)), axes[nodes]] = deltas**2
            crosses_split = far_sq_distances.sum(axis=1) <= max_sq_distance
            near_children = 2 * nodes + (deltas > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            sq_distances = np.concatenate(
                [sq_distances, far_sq_distances[crosses_split]]
            )
        return rows, nodes
