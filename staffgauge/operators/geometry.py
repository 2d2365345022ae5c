"""Per-task NumPy and Arrow routines for nearest-neighbour search in one size-bounded cell."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffgauge.operators.feature_sets import as_matrix

PLANES_SCHEMA = "dataset STRING, cell BIGINT, node BIGINT, normal ARRAY<DOUBLE>, cut DOUBLE, cut_id BIGINT"

# Each task splits its cell into blocks, using every 16th resident (a point assigned to the cell)
# as a sample, and compares a query only with the blocks within its search radius.
_BLOCK_ROWS = 768
_SAMPLE_STRIDE = 16
_QUERY_BATCH_SIZE = 128

# Routing copies the query vectors several times, so queries are chunked to bound memory use.
_QUERY_CHUNK_SIZE = 8192

# Ties and large radii produce far more candidate pairs than are kept, so distances are computed in
# small batches and the buffer is periodically pruned to the top k per query.
_PAIR_BATCH_SIZE = 4096
_MAX_BUFFERED_PAIRS = 65_536

# A conservative bound on the relative rounding error of a dot product of a few dozen doubles.
_ROUNDING_TOLERANCE = 1e-12

# Parallel arrays of query indices, neighbour ids and distances.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Points(NamedTuple):
    vectors: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Points":
        return cls(as_matrix(rows["vector"]), rows["id"].to_numpy())

    def take(self, indices: np.ndarray) -> "_Points":
        return _Points(self.vectors[indices], self.ids[indices])


class _SplitPlane(NamedTuple):
    """A splitting hyperplane. Points on the plane are split by id, so every split makes progress."""

    normal: np.ndarray
    cut: float
    cut_id: int


class _BoundingBox(NamedTuple):
    """The axis-aligned bounding box of a set of points."""

    low: np.ndarray
    high: np.ndarray

    def reached_by(
        self, points: _Points, indices: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Filter ``indices`` to the points whose search radius intersects the box."""
        vectors = points.vectors[indices]
        distances = np.linalg.norm(vectors - vectors.clip(self.low, self.high), axis=1)
        return indices[distances <= radii[indices] * (1 + _ROUNDING_TOLERANCE)]


class _Blocks:
    """An in-memory spatial index that partitions a cell's points into blocks."""

    def __init__(self, residents: _Points):
        self._residents, self._planes = residents, {}
        if len(residents.ids) > _BLOCK_ROWS:
            sample = residents.take(np.argsort(residents.ids)[::_SAMPLE_STRIDE])
            self._planes = _build_partition_tree(
                sample, 1, _BLOCK_ROWS // _SAMPLE_STRIDE
            )
        self._members = dict(_route_to_leaves(residents, self._planes, 1))

    def meetings(
        self, queries: _Points, radii: np.ndarray, reach: float | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and resident indices to compare for each block.

        A query matches the block that contains it and, if ``reach`` is set, nearby blocks too.
        """
        margins = None if reach is None else reach * radii
        for node, query_idx in _route_to_leaves(queries, self._planes, 1, margins):
            if (resident_idx := self._members.get(node)) is not None:
                vectors = self._residents.vectors[resident_idx]
                box = _BoundingBox(vectors.min(axis=0), vectors.max(axis=0))
                if len(query_idx := box.reached_by(queries, query_idx, radii)):
                    yield query_idx, resident_idx


def fit_planes(sample: pa.Table, largest_part: int) -> pa.Table:
    """Fit planes that split a cell's sample into leaves of at most ``largest_part`` points."""
    cell_key = {column: sample[column][0].as_py() for column in ("dataset", "cell")}
    planes = _build_partition_tree(
        _Points.of(sample.sort_by("id")), cell_key["cell"], largest_part
    )
    rows = [
        {**cell_key, "node": node, **plane._asdict()} for node, plane in planes.items()
    ]
    return pa.Table.from_pylist(rows)


def route_to_cells(
    rows: pa.Table, planes: pa.Table, reach: float | None = None
) -> pa.Table:
    """Route a cell's points to subcells, returning each one's ``position``, ``id`` and ``cell``.

    If ``reach`` is set, emit a row for every subcell within that fraction of the point's
    ``radius``, unless its bounding box is outside the full radius. In that case, ``planes`` must
    also have a row with ``node``, ``low`` and ``high`` for each non-empty subcell.
    """
    if not planes.num_rows:
        return rows.select(["id", "cell"]).add_column(
            0, "position", [np.arange(rows.num_rows)]
        )
    splits = planes.filter(planes["normal"].is_valid())
    columns = (
        as_matrix(splits["normal"]),
        splits["cut"].to_numpy(),
        splits["cut_id"].to_numpy(),
    )
    tree = dict(zip(splits["node"].to_pylist(), map(_SplitPlane, *columns)))
    points = _Points.of(rows)
    root = rows["cell"][0].as_py()
    if reach is None:
        indices_by_cell = dict(_route_to_leaves(points, tree, root))
    else:
        leaves = planes.filter(planes["low"].is_valid())
        radii = rows["radius"].to_numpy()
        corners = as_matrix(leaves["low"]), as_matrix(leaves["high"])
        boxes = dict(zip(leaves["node"].to_pylist(), map(_BoundingBox, *corners)))
        indices_by_cell = {
            node: (
                boxes[node].reached_by(points, indices, radii)
                if node in boxes
                else indices[:0]
            )
            for node, indices in _route_to_leaves(points, tree, root, reach * radii)
        }
    cells = np.repeat(
        list(indices_by_cell), [len(indices) for indices in indices_by_cell.values()]
    )
    positions = np.concatenate(list(indices_by_cell.values()))
    return pa.table(
        {"position": positions, "id": rows["id"].take(positions), "cell": cells}
    )


def with_parts(
    rows: pa.Table, planes: pa.Table, reach: float | None = None
) -> pa.Table:
    """Add a ``parts`` array with the subcells that :func:`route_to_cells` assigns to each point.

    The number of subcells within a radius grows with the dataset, so an array is used to avoid
    duplicating the point for each one.
    """
    if not rows.num_rows:
        return pa.table({})

    def route_chunk(chunk: pa.Table) -> pa.ListArray:
        routed = (
            route_to_cells(chunk, planes, reach).drop_columns("id").sort_by("position")
        )
        offsets = np.searchsorted(
            routed["position"].to_numpy(), np.arange(chunk.num_rows + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), routed["cell"].to_numpy()
        )

    return rows.append_column("parts", _search_in_chunks(rows, route_chunk))


def follow_top_planes(
    planes: pa.Table, reach: float | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`with_parts` per dataset to batches of points that all start at the root."""
    for batch in batches:
        for dataset in batch["dataset"].unique():
            subsets = (
                data.filter(pc.equal(data["dataset"], dataset))
                for data in (batch, planes)
            )
            yield from with_parts(*map(pa.table, subsets), reach).to_batches()


def search_own_cell(rows: pa.Table, k: int, reach: float) -> pa.Table:
    """Return the rows flagged ``asks``, with their k nearest neighbours in the cell as ``hits``."""
    query_rows = rows.filter(rows["asks"])
    if not query_rows.num_rows:
        return pa.table({})
    residents = _Points.of(rows)
    blocks = _Blocks(residents)

    def search_chunk(chunk: pa.Table) -> pa.ListArray:
        queries = _Points.of(chunk)
        radii = np.full(chunk.num_rows, np.inf)
        initial_hits = _find_neighbours(
            queries, radii, residents, blocks.meetings(queries, radii, None), k
        )
        has_k_hits = initial_hits.value_lengths().to_numpy() == k
        kth_hit_idx = initial_hits.offsets.to_numpy()[1:][has_k_hits] - 1
        radii[has_k_hits] = initial_hits.values.field("distance").to_numpy()[
            kth_hit_idx
        ]
        return _find_neighbours(
            queries, radii, residents, blocks.meetings(queries, radii, reach), k
        )

    return query_rows.append_column("hits", _search_in_chunks(query_rows, search_chunk))


def search_cell(visitors: pa.Table, rows: pa.Table, k: int, reach: float) -> pa.Table:
    """For each query in ``visitors``, find up to k nearest ``rows`` within its ``radius``."""
    if not visitors.num_rows or not rows.num_rows:
        return pa.table({})
    residents = _Points.of(rows)
    blocks = _Blocks(residents)

    def search_chunk(chunk: pa.Table) -> pa.ListArray:
        queries = _Points.of(chunk)
        radii = chunk["radius"].to_numpy()
        return _find_neighbours(
            queries, radii, residents, blocks.meetings(queries, radii, reach), k
        )

    return visitors.select(["dataset", "id"]).append_column(
        "hits", _search_in_chunks(visitors, search_chunk)
    )


def _search_in_chunks(
    queries: pa.Table, search: Callable[[pa.Table], pa.ListArray]
) -> pa.ChunkedArray:
    starts = range(0, queries.num_rows, _QUERY_CHUNK_SIZE)
    return pa.chunked_array(
        [search(queries.slice(start, _QUERY_CHUNK_SIZE)) for start in starts]
    )


def _build_partition_tree(
    points: _Points, root: int, largest_part: int
) -> dict[int, _SplitPlane]:
    """Bisect points along their principal direction until no leaf exceeds ``largest_part``.

    The points must be sorted by ascending id.
    """
    planes, stack = {}, [(root, points)]
    while stack:
        node, subset = stack.pop()
        normal = _principal_direction(subset.vectors)
        projections = _project_onto_normal(subset.vectors, normal)
        lower, upper = np.array_split(np.argsort(projections, kind="stable"), 2)
        planes[node] = _SplitPlane(
            normal, projections[lower[-1]], subset.ids[lower[-1]]
        )
        children = ((2 * node, lower), (2 * node + 1, upper))
        stack += [
            (child, subset.take(np.sort(idx)))
            for child, idx in children
            if len(idx) > largest_part
        ]
    return planes


def _route_to_leaves(
    points: _Points,
    planes: dict[int, _SplitPlane],
    root: int,
    margins: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the indices of the points in it, or within ``margins`` of it if given."""
    if margins is not None:
        margins = margins + _ROUNDING_TOLERANCE * (
            margins + np.abs(points.vectors).sum(axis=1)
        )
    stack = [(root, np.arange(len(points.ids)))]
    while stack:
        node, indices = stack.pop()
        if node not in planes:
            yield node, indices
            continue
        signed_dist = (
            _project_onto_normal(points.vectors[indices], planes[node].normal)
            - planes[node].cut
        )
        if margins is None:
            lower = (signed_dist < 0) | (
                (signed_dist == 0) & (points.ids[indices] <= planes[node].cut_id)
            )
            upper = ~lower
        else:
            lower = signed_dist <= margins[indices]
            upper = signed_dist >= -margins[indices]
        children = ((2 * node, indices[lower]), (2 * node + 1, indices[upper]))
        stack += [(child, idx) for child, idx in children if len(idx)]


def _find_neighbours(
    queries: _Points,
    radii: np.ndarray,
    residents: _Points,
    block_matches: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.ListArray:
    """Return each query's k nearest other points in its matched blocks, by distance, then id."""
    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    buffered_count = 0
    for pairs in _compute_exact_distances(queries, radii, residents, block_matches, k):
        buffer.append(pairs)
        if (buffered_count := buffered_count + len(pairs[0])) > max(
            _MAX_BUFFERED_PAIRS, k * len(radii)
        ):
            buffer = [_top_k_pairs(buffer, k)]
            buffered_count = 0
    query_idx, neighbour_ids, distances = _top_k_pairs(buffer, k)
    offsets = np.searchsorted(query_idx, np.arange(len(radii) + 1)).astype(np.int32)
    pairs = pa.record_batch({"neighbour": neighbour_ids, "distance": distances})
    return pa.ListArray.from_arrays(offsets, pairs.to_struct_array())


def _compute_exact_distances(
    queries: _Points,
    radii: np.ndarray,
    residents: _Points,
    block_matches: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> Iterator[_Pairs]:
    """Yield bounded batches of candidate pairs with exact distances, excluding self-matches."""
    for query_idx, resident_idx in block_matches:
        block = residents.take(resident_idx)
        for left, right in _find_candidate_pairs(
            queries.vectors, radii, query_idx, block.vectors, k + 1
        ):
            distances = np.linalg.norm(
                queries.vectors[left] - block.vectors[right], axis=1
            )
            not_self = queries.ids[left] != block.ids[right]
            yield left[not_self], block.ids[right][not_self], distances[not_self]


def _top_k_pairs(pair_batches: list[_Pairs], k: int) -> _Pairs:
    """Return the ``k`` nearest pairs per query, sorted by query, distance and neighbour id."""
    query_idx, neighbour_ids, distances = map(np.concatenate, zip(*pair_batches))
    order = np.lexsort((neighbour_ids, distances, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[order], neighbour_ids[order], distances[order]


def _find_candidate_pairs(
    queries: np.ndarray,
    radii: np.ndarray,
    query_idx: np.ndarray,
    block: np.ndarray,
    count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs covering each selected query's ``count`` nearest points within its radius.

    Computing squared distances with a matrix product is fast but inexact, so any point that
    rounding error could have excluded is kept as a candidate.
    """
    centre = np.median(block[::_SAMPLE_STRIDE], axis=0)
    block = block - centre
    right = np.column_stack(
        [block, np.square(block).sum(axis=1), np.ones(len(block))]
    ).T
    for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
        centred = queries[batch_idx] - centre
        sq_norms = np.square(centred).sum(axis=1)
        left = np.column_stack([-2 * centred, np.ones(len(batch_idx)), sq_norms])
        sq_distances = left @ right
        thresholds = np.square(radii[batch_idx])
        needs_pruning = (
            np.count_nonzero(sq_distances <= thresholds[:, None], axis=1) > 2 * count
        )
        if needs_pruning.any():
            thresholds[needs_pruning] = np.partition(
                sq_distances[needs_pruning], count - 1
            )[:, count - 1]
        thresholds += _ROUNDING_TOLERANCE * (sq_norms + np.abs(thresholds))
        candidates = np.flatnonzero(~(sq_distances > thresholds[:, None]))
        for offset in range(0, len(candidates), _PAIR_BATCH_SIZE):
            rows, columns = np.divmod(
                candidates[offset : offset + _PAIR_BATCH_SIZE], len(block)
            )
            yield batch_idx[rows], columns


def _project_onto_normal(vectors: np.ndarray, normal: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, einsum gives a point the same projection regardless of batching.
    return np.einsum("ij,j->i", vectors, normal)


def _principal_direction(vectors: np.ndarray) -> np.ndarray:
    centred = vectors - vectors.mean(axis=0)
    centred /= np.abs(centred).max() or 1.0
    direction = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    return direction * np.sign(direction[np.abs(direction).argmax()])
