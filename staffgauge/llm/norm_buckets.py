"""Top-k inner product search within one tile, based on LEMP (Teflioudi et al., SIGMOD 2015).

An inner product is the product of two norms and a cosine. Candidates are bucketed by descending
norm, so a query's minimum score becomes a *local threshold* on the cosine, which increases from
bucket to bucket. Above 1 the bucket is skipped. A high threshold restricts each coordinate of a
candidate's direction to a narrow range, while a low one only prunes the smallest norms.
"""

from collections import Counter
from functools import cached_property
from typing import NamedTuple

import numpy as np

from staffgauge.llm.batches import concat_ranges

# Sentinel below any real score, used as the lower bound until a query has enough results.
NO_LOWER_BOUND = -(2**62)

# Bounds are computed in floating point, so each is relaxed by this tolerance.
TOLERANCE = 1e-7

# Below this local threshold a coordinate's range covers nearly every direction.
_MIN_COORDINATE_THRESHOLD = 0.5
_FOCUS_COORDINATES = 3
# Cost of gathering a single candidate, relative to scoring one in a matrix product.
_GATHER_COST = 16
_BATCH_ROWS = 512


class Vectors(NamedTuple):
    """Integer vectors stored as matrix rows, with their ids and Euclidean norms."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray


class TileSearch:
    """Finds each query's top ``k`` candidates that meet its lower bound. Ties go to the smaller id.

    Candidates must be sorted by ascending id. ``choices`` counts the (query, bucket) pairs handled
    by each pruning strategy.
    """

    def __init__(
        self,
        queries: Vectors,
        lower_bounds: np.ndarray,
        candidates: Vectors,
        k: int,
        exclude_self: bool,
    ):
        self._queries = queries
        self._candidates = candidates
        self._k = k
        self._skip_own = exclude_self
        # Empty slots hold the lower bound and an out-of-range row index, which loses every tie.
        self._scores = np.repeat(lower_bounds.astype(np.int64)[:, None], k, axis=1)
        self._rows = np.full(self._scores.shape, len(candidates.ids))
        self.choices = Counter()

    def run(self, bucket_rows: int) -> "TileSearch":
        """Search all candidates by descending norm, in buckets of ``bucket_rows``."""
        norm_order = np.argsort(-self._candidates.lengths, kind="stable")
        for start in range(0, len(norm_order), bucket_rows):
            self._search(
                _Bucket(self._candidates, norm_order[start : start + bucket_rows])
            )
        return self

    @property
    def floors(self) -> np.ndarray:
        """The minimum score a new candidate needs to enter each query's top k."""
        return self._scores[:, -1]

    def results(self) -> dict[str, np.ndarray]:
        """Return the matches as ``query_id``, ``vec_id`` and ``score`` columns."""
        is_filled = self._rows < len(self._candidates.ids)
        return {
            "query_id": np.repeat(self._queries.ids, is_filled.sum(axis=1)),
            "vec_id": self._candidates.ids[self._rows[is_filled]],
            "score": self._scores[is_filled],
        }

    def _search(self, bucket: "_Bucket") -> None:
        # Integer vectors have a norm of 0 or at least 1, so this divisor is never too small.
        min_norms = self.floors / np.maximum(self._queries.lengths, 1) * (1 - TOLERANCE)
        thresholds = min_norms / max(bucket.lengths[0], 1)
        candidate_counts = np.searchsorted(-bucket.lengths, -min_norms, side="right")
        needs_scan = candidate_counts > 0
        self.choices["skip"] += np.count_nonzero(~needs_scan)
        for batch in _split_batches(
            np.flatnonzero(needs_scan & (thresholds >= _MIN_COORDINATE_THRESHOLD))
        ):
            handled = self._by_coordinates(
                bucket, batch, thresholds[batch], candidate_counts[batch]
            )
            needs_scan[handled] = False
            self.choices["coordinates"] += len(handled)
        remaining = np.flatnonzero(needs_scan)
        self.choices["length"] += len(remaining)
        for batch in _split_batches(remaining[np.argsort(candidate_counts[remaining])]):
            self._by_length(bucket, batch, candidate_counts[batch[-1]])

    def _by_length(self, bucket: "_Bucket", query_idx: np.ndarray, count: int) -> None:
        """Score the ``count`` largest-norm candidates in the fastest dtype that keeps sums exact."""
        max_score = (
            self._queries.lengths[query_idx].max() * bucket.lengths[0] * (1 + TOLERANCE)
        )
        dtype = (
            np.float32
            if max_score < 2**24
            else np.float64 if max_score < 2**53 else np.int64
        )
        scores = (
            self._queries.matrix[query_idx].astype(dtype)
            @ bucket.matrix[:count].astype(dtype).T
        )
        lower_bounds = self.floors[query_idx].astype(dtype)
        has_match = scores.max(axis=1) >= lower_bounds
        query_idx = query_idx[has_match]
        scores = scores[has_match]
        lower_bounds = lower_bounds[has_match]
        # Keep the bucket's top k + 1, since one of them may be the query itself.
        if (kth := count - self._k - 1) > 0:
            lower_bounds = np.maximum(
                lower_bounds, np.partition(scores, kth, axis=1)[:, kth]
            )
        left, right = np.nonzero(scores >= lower_bounds[:, None])
        self._offer(
            query_idx[left], bucket.rows[right], scores[left, right].astype(np.int64)
        )

    def _by_coordinates(
        self,
        bucket: "_Bucket",
        query_idx: np.ndarray,
        thresholds: np.ndarray,
        candidate_counts: np.ndarray,
    ) -> np.ndarray:
        """Use coordinate pruning where it is cheaper than norm pruning, and return those queries.

        If a candidate is within some angle of the query, their angles to any axis differ by at most
        that angle. The narrowest coordinate range is scanned and the others are applied as filters.
        """
        matrix = self._queries.matrix[query_idx].astype(np.int64)
        axes = np.argsort(-np.abs(matrix), axis=1)[:, :_FOCUS_COORDINATES]
        cosines = (
            np.take_along_axis(matrix, axes, axis=1)
            / self._queries.lengths[query_idx, None]
        )
        angles = np.arccos(cosines.clip(-1, 1))
        max_angles = np.arccos(thresholds)[:, None]
        lows = np.cos(np.minimum(angles + max_angles, np.pi)) - TOLERANCE
        highs = np.cos(np.maximum(angles - max_angles, 0)) + TOLERANCE
        starts = bucket.locate(axes, lows)
        ends = bucket.locate(axes, highs)
        selected = np.flatnonzero(
            _GATHER_COST * (ends - starts).min(axis=1) < candidate_counts
        )
        narrowest = selected, (ends - starts)[selected].argmin(axis=1)
        sizes = ends[narrowest] - starts[narrowest]
        left = np.repeat(selected, sizes)
        right = bucket.listed(concat_ranges(starts[narrowest], sizes))
        values = bucket.directions[right[:, None], axes[left]]
        in_range = ((lows[left] <= values) & (values <= highs[left])).all(axis=1)
        left, right = left[in_range], right[in_range]
        scores = np.einsum("ij,ij->i", matrix[left], bucket.matrix[right])
        self._offer(query_idx[left], bucket.rows[right], scores)
        return query_idx[selected]

    def _offer(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into each query's top k."""
        lower_bounds = self.floors[query_idx]
        qualifies = (scores > lower_bounds) | (
            (scores == lower_bounds) & (rows < self._rows[query_idx, -1])
        )
        if self._skip_own:
            qualifies &= self._queries.ids[query_idx] != self._candidates.ids[rows]
        changed = np.unique(query_idx[qualifies])
        query_idx = np.concatenate([np.repeat(changed, self._k), query_idx[qualifies]])
        rows = np.concatenate([self._rows[changed].ravel(), rows[qualifies]])
        scores = np.concatenate([self._scores[changed].ravel(), scores[qualifies]])
        order = np.lexsort((rows, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(self._k)
        ]
        self._rows[changed], self._scores[changed] = rows[top_k], scores[top_k]


class _Bucket:
    """Candidates in descending norm order, with lazily built sorted lists per coordinate."""

    def __init__(self, candidates: Vectors, rows: np.ndarray):
        self.rows = rows
        self.matrix = candidates.matrix[rows]
        self.lengths = candidates.lengths[rows]

    @cached_property
    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated sorted lists, offset by 4 per axis so one binary search covers all."""
        values = self.directions.T + 4 * np.arange(self.matrix.shape[1])[:, None]
        order = np.argsort(values, axis=1)
        return np.take_along_axis(values, order, axis=1).ravel(), order.ravel()

    def locate(self, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._lists[0], values + 4 * axes)

    def listed(self, positions: np.ndarray) -> np.ndarray:
        return self._lists[1][positions]


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BATCH_ROWS] for start in range(0, len(rows), _BATCH_ROWS)
    ]
