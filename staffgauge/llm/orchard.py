"""Vectorized nearest-centroid search using Orchard's algorithm (ICASSP 1991)."""

import numpy as np

# Maximum number of visited flags (one per point and centroid) held in memory at a time.
_MAX_MARKS = 1 << 24
_MAX_POINTS = 4096


class OrchardIndex:
    """An index of integer centroids, each with a list of all centroids sorted by distance.

    By the triangle inequality, any centroid at least as close to a point as the current one lies
    within twice the point's distance of the current one. The search scans the current centroid's
    neighbour list and stops at the first entry strictly beyond that bound, since one exactly at the
    bound could still tie. On finding a closer centroid, it restarts from the head of that
    centroid's list and skips those already visited.
    """

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        distances = np.stack(
            [_squared_norms(centroids - centroid) for centroid in centroids]
        )
        self._neighbours = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
        # Minimum squared distance at which a point must visit each entry. A sentinel ends the list.
        thresholds = -(-np.take_along_axis(distances, self._neighbours, axis=1) // 4)
        self._reach = np.pad(
            thresholds, ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max
        )
        self._axis = np.linalg.svd(
            centroids - centroids.mean(axis=0), full_matrices=False
        ).Vh[0]
        self._along_axis = np.argsort(centroids @ self._axis)
        projections = centroids[self._along_axis] @ self._axis
        self._midpoints = (projections[:-1] + projections[1:]) / 2
        self.distances_computed = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and its squared distance."""
        batch_size = max(1, min(_MAX_POINTS, _MAX_MARKS // len(self._centroids)))
        results = [
            self._search(batch)
            for batch in np.split(points, range(batch_size, len(points), batch_size))
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search a batch, starting each point at the nearest centroid along the principal axis."""
        current = self._along_axis[
            np.searchsorted(self._midpoints, points @ self._axis)
        ]
        distances = self._measure(points, current)
        active = np.arange(len(points))
        cursors = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), len(self._centroids)), bool)
        visited[active, current] = True
        while len(active):
            candidates = self._neighbours[current[active], cursors[active]]
            cursors[active] += 1
            is_new = ~visited[active, candidates]
            rows = active[is_new]
            candidates = candidates[is_new]
            visited[rows, candidates] = True
            new_dist = self._measure(points[rows], candidates)
            best_dist = distances[rows]
            is_better = (new_dist < best_dist) | (
                (new_dist == best_dist) & (candidates < current[rows])
            )
            improved = rows[is_better]
            current[improved], distances[improved], cursors[improved] = (
                candidates[is_better],
                new_dist[is_better],
                0,
            )
            active = active[
                self._reach[current[active], cursors[active]] <= distances[active]
            ]
        return current, distances

    def _measure(self, points: np.ndarray, centroid_idx: np.ndarray) -> np.ndarray:
        self.distances_computed += len(points)
        return _squared_norms(self._centroids[centroid_idx] - points)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
