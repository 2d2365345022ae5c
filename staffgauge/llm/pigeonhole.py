"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least c have a squared distance of at most 2 - 2c under
any rotation. If the dimensions are split into equal blocks, at least one block contributes no more
than its share of that distance budget. Each block is therefore range-joined independently, and the
candidate pairs are verified on the full vectors.

Rotated coordinates are quantized to int8, and the budget is widened to cover the rounding error.
Block distances are then exact, so all tasks agree on the first block that matches a pair. Only that
block emits the pair, so candidates can be unioned without a shuffle to deduplicate them.

The range joins shuffle only the quantized coordinates. Full vectors are sent only to the tiles
where they belong to a candidate pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, broadcast, expr, inline, size, xxhash64

from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.llm.batches import (
    sizes_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    records,
)
from staffgauge.llm.cells import CellTree
from staffgauge.llm.components import (
    connected_components,
    contract_partitions,
    union_sets,
)
from staffgauge.llm.frames import prepare_for_join
from staffgauge.llm.grid import deduplicate_embeddings
from staffgauge.storage import materialize

# The quantization grid covers this many standard deviations on either side of zero. Clipping
# outliers can only reduce distances, so it causes no false negatives.
_GRID_STEPS = 127
_GRID_DEVIATIONS = 2.75

_TILE_KEYS = ["block", "cell", "tile"]
_LEAF_ROWS = 256
_BATCH_ROWS = 1024
_ROUTING_BATCH_ROWS = 1024
_SPARSITY_FACTOR = 16

_IS_FINITE_NONZERO = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"

# Probe row indices, target row indices, and a boolean mask of the matching pairs.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JoinLayout:
    """Partitioning settings for the join. They do not affect the result.

    Each block of ``block_size`` dimensions is partitioned into cells of about ``cell_rows`` vectors,
    using the medians of up to ``sample_rows`` sampled vectors. Skewed cells are split further.
    """

    block_size: int = 8
    cell_rows: int = 16_384
    sample_rows: int = 16_384
    seed: int = 0


def link_similar_vectors(
    embeddings: DataFrame, min_cosine: float = 0.9, layout: JoinLayout = JoinLayout()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and ``kept``.

    Links every pair whose ``embedding`` cosine similarity, in double precision, is at least
    ``min_cosine``. Each connected component is identified by its smallest id, whose vector is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and
    vectors of different lengths are never linked. Rows with a null id are dropped. Duplicate ids
    are deduplicated by keeping the greatest vector. Other columns are ignored, and empty input
    returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").dropna(
        subset="vec_id"
    )
    fingerprint = f"if({_IS_FINITE_NONZERO}, struct(xxhash64(1, vector), xxhash64(2, vector)), NULL)"
    vectors = deduplicate_embeddings(rows, embeddings).toDF("id", "vector")
    vectors = materialize(with_columns(vectors, fingerprint=fingerprint))

    # Deduplicate identical vectors before the join, keeping their count as a weight.
    by_fingerprint = vectors.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    originals = by_fingerprint.agg(
        *aliased_columns(id="min(id)", copies="count(*)", vector="any_value(vector)")
    )
    originals = materialize(originals)
    joins = [
        _range_join(originals, *bucket, min_cosine, layout)
        for bucket in _length_ranges(originals)
    ]
    empty_edges = originals.limit(0).selectExpr("id", "id AS parent", "copies AS links")
    edges = materialize(reduce(DataFrame.union, joins, empty_edges))

    degrees = edges.groupBy("id").agg(*aliased_columns(links="sum(links)"))
    components = connected_components(contract_partitions(edges))
    joined = originals.join(degrees, "id", "left").join(components, "id", "left")
    assignments = joined.selectExpr(
        "fingerprint",
        "copies - 1 + nvl(links, 0) AS links",
        "coalesce(parent, id) AS root",
    )
    return vectors.join(
        prepare_for_join(assignments), "fingerprint", "left"
    ).selectExpr(
        "id AS vec_id",
        "nvl(links, 0) AS n_links",
        "coalesce(root, id) AS component_id",
        "coalesce(root, id) = id AS kept",
    )


def _length_ranges(originals: DataFrame) -> list[Row]:
    """Return the min length, max length and approximate vector count of each length bucket.

    Lengths are bucketed by powers of two with one join per bucket, so there are at most 32 joins.
    """
    lengths = originals.groupBy(expr("size(vector) AS length")).agg(
        *aliased_columns(vectors="count(*)")
    )
    aggregations = aliased_columns(
        shortest="min(length)", longest="max(length)", vectors="sum(vectors)"
    )
    buckets = lengths.filter("vectors > 1").groupBy(
        expr("ceil(log2(length)) AS octave")
    )
    return buckets.agg(*aggregations).drop("octave").collect()


def _range_join(
    originals: DataFrame,
    shortest: int,
    longest: int,
    count: int,
    min_cosine: float,
    layout: JoinLayout,
) -> DataFrame:
    """Self-join one length bucket, returning ``links`` and ``parent`` per tile and linked vector."""
    subspaces = _Subspaces(longest, layout.block_size, min_cosine)
    rotation = subspaces.rotation(layout.seed)

    @arrow_udf("BINARY")
    def rotate_and_quantize(rows: pa.Array) -> pa.Array:
        scaled, norms = _scale_vectors(_pad_vectors(rows, longest)[0])
        grid = np.rint(scaled / norms[:, None] @ rotation * subspaces.steps_per_unit)
        return _pack_rows(grid.clip(-_GRID_STEPS, _GRID_STEPS).astype(np.int8))

    bucket_vectors = originals.filter(size("vector").between(shortest, longest)).drop(
        "fingerprint"
    )
    points = materialize(
        bucket_vectors.select("id", rotate_and_quantize("vector").alias("grid"))
    )
    cell_assignments = _assign_cells(points, count, subspaces, layout)
    tiled = _partition_into_tiles(cell_assignments, layout)
    prefiltered = tiled.groupBy(_TILE_KEYS).applyInArrow(
        lambda tile: _filter_tile_candidates(tile, subspaces), tiled.drop("grid").schema
    )
    candidate_keys = prepare_for_join(prefiltered)
    vectors = bucket_vectors.join(candidate_keys, "id", "left_semi")
    candidates = (
        points.join(candidate_keys, "id").join(vectors, "id").groupBy(_TILE_KEYS)
    )
    return candidates.applyInArrow(
        lambda tile: _verify_tile(tile, subspaces),
        "id BIGINT, parent BIGINT, links BIGINT",
    )


def _partition_into_tiles(cell_assignments: DataFrame, layout: JoinLayout) -> DataFrame:
    """Split skewed cells into a matrix of tiles so that each pair is compared in exactly one tile.

    Points in their home cell are the targets of a tile row, and points replicated from other cells
    are the probes of a tile column. Home points also probe the column with the same index as their
    row, up to the diagonal.
    """
    # Safe to broadcast: the block count and sample size bound the cell count for any input size.
    max_shard_rows = 2 * layout.cell_rows
    shard_counts = cell_assignments.groupBy("block", "cell").agg(
        *aliased_columns(
            downs=f"ceil(count_if(at_home) / {max_shard_rows})",
            acrosses=f"ceil(greatest(count_if(at_home), count_if(NOT at_home)) / {max_shard_rows})",
        )
    )
    sharded = with_columns(
        cell_assignments.join(
            broadcast(shard_counts.filter("downs > 0")), ["block", "cell"]
        ),
        shard="pmod(xxhash64(1, id), if(at_home, downs, acrosses))",
    )
    target_tiles = (
        "if(at_home, sequence(shard * acrosses, (shard + 1) * acrosses - 1), array())"
    )
    probe_tiles = (
        "sequence(shard, if(at_home, shard + 1, downs) * acrosses - 1, acrosses)"
    )
    return with_columns(
        sharded, tile=f"explode(array_union({target_tiles}, {probe_tiles}))"
    ).selectExpr(
        *(*_TILE_KEYS, "id", "grid"),
        "at_home AND tile DIV acrosses = shard AS is_target",
        "tile % acrosses = shard AS is_probe",
    )


@dataclass(frozen=True)
class _Subspaces:
    length: int
    block_size: int
    min_cosine: float

    @property
    def blocks(self) -> int:
        return math.ceil(self.length / self.block_size)

    @property
    def steps_per_unit(self) -> float:
        return _GRID_STEPS / _GRID_DEVIATIONS * math.sqrt(self.blocks * self.block_size)

    @property
    def budget(self) -> int:
        """Per-block squared distance threshold in grid units, with one step of tolerance per axis."""
        radius = self.steps_per_unit * math.sqrt(
            (2 - 2 * self.min_cosine) / self.blocks
        )
        return math.ceil((radius + math.sqrt(self.block_size)) ** 2) + 1

    def rotation(self, seed: int) -> np.ndarray:
        """Return a random distance-preserving map into whole blocks that balances their variance."""
        shape = (self.blocks * self.block_size, self.length)
        return np.linalg.qr(np.random.default_rng(seed).normal(size=shape)).Q.T

    def by_block(self, grid: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack grid coordinates to shape (block, row, axis). Per-block sums are exact in float32."""
        flat = np.frombuffer(_concat_bytes(grid), np.int8).astype(np.float32)
        return flat.reshape(len(grid), self.blocks, self.block_size).swapaxes(0, 1)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array(map(np.ndarray.tobytes, matrix), pa.binary())


def _concat_bytes(rows: pa.Array | pa.ChunkedArray) -> bytes:
    return b"".join(
        flatten_binary_array(chunk)[0]
        for chunk in pa.chunked_array(rows.cast(pa.binary())).chunks
    )


def _assign_cells(
    points: DataFrame, count: int, subspaces: _Subspaces, layout: JoinLayout
) -> DataFrame:
    """For each block, assign each point to its home cell and every higher-numbered cell in range."""
    num_cells = min(count / layout.cell_rows, layout.sample_rows / 4)
    depth = max(0, math.ceil(math.log2(num_cells)))
    sample = (
        points.orderBy(xxhash64("id"))
        .limit(layout.sample_rows)
        .select("grid")
        .toArrow()
    )
    trees = [CellTree.fit(block, depth) for block in subspaces.by_block(sample["grid"])]

    def route_batch(grid: pa.Array) -> pa.Array:
        matches = []
        for block, (tree, coordinates) in enumerate(
            zip(trees, subspaces.by_block(grid))
        ):
            rows, cells = tree.reach(coordinates, subspaces.budget)
            home_offsets = cells - tree.homes(coordinates)[rows]
            matches.append(
                np.stack([rows, np.full_like(rows, block), cells, home_offsets])[
                    :, home_offsets >= 0
                ]
            )
        matches = np.hstack(matches).astype(np.int32)
        rows, blocks, cells, home_offsets = matches.take(
            np.argsort(matches[0], kind="stable"), axis=1
        )
        assignments = records(block=blocks, cell=cells, at_home=home_offsets == 0)
        return to_list_array(assignments, sizes_to_offsets(np.bincount(rows)))

    @arrow_udf("ARRAY<STRUCT<block: INT, cell: INT, at_home: BOOLEAN>>")
    def route(grid: pa.Array) -> pa.Array:
        starts = range(0, len(grid), _ROUTING_BATCH_ROWS)
        return pa.concat_arrays(
            [route_batch(grid.slice(start, _ROUTING_BATCH_ROWS)) for start in starts]
        )

    return points.select("*", inline(route("grid")))


def _pad_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix and the original lengths. Padding preserves cosine similarity."""
    values, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    lengths = np.diff(offsets)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix, lengths


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and prevents overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.sqrt(np.einsum("ij,ij->i", scaled, scaled))


def _filter_tile_candidates(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    """Return the rows of a tile that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for probes, targets, pair_mask in _candidates(tile, subspaces):
        is_candidate[probes] |= pair_mask.any(axis=1)
        is_candidate[targets] |= pair_mask.any(axis=0)
    return tile.drop_columns("grid").filter(is_candidate)


def _verify_tile(tile: pa.Table, subspaces: _Subspaces) -> pa.Table:
    """Link a tile's candidates by double-precision cosine similarity of the original vectors."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors, lengths = _pad_vectors(tile["vector"].combine_chunks(), subspaces.length)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for probes, targets, pair_mask in _candidates(tile, subspaces):
        pair_mask &= lengths[probes, None] == lengths[targets]
        pair_mask &= (
            _cosine_similarities(vectors[probes], vectors[targets])
            >= subspaces.min_cosine
        )
        link_counts[probes] += np.einsum("ij,j->i", pair_mask, copies[targets])
        link_counts[targets] += np.einsum("ij,i->j", pair_mask, copies[probes])
        left, right = _sparse_nonzero(
            pair_mask & (roots[probes, None] != roots[targets])
        )
        union_sets(roots, probes[left], targets[right])
    return pa.table({"id": ids, "parent": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _candidates(tile: pa.Table, subspaces: _Subspaces) -> Iterator[Pairs]:
    """Yield pairs that first match in this tile's block and are within the total distance budget."""
    block = tile["block"][0].as_py()
    blocks = subspaces.by_block(tile["grid"])
    points = blocks.swapaxes(0, 1).reshape(len(tile), -1)
    total_budget = subspaces.budget * subspaces.blocks
    join_sides = np.flatnonzero(tile["is_probe"]), np.flatnonzero(tile["is_target"])
    for probes, targets, pair_mask in _pairs_within_range(
        blocks[block], *join_sides, subspaces.budget
    ):
        # Sparse matches are nearly all false positives, which are cheaper to prune pair by pair.
        if _SPARSITY_FACTOR * np.count_nonzero(pair_mask) < pair_mask.size:
            left, right = _sparse_nonzero(pair_mask)
            deltas = points.take(probes[left], axis=0) - points.take(
                targets[right], axis=0
            )
            candidate_rows = np.unique(
                left[np.einsum("ij,ij->i", deltas, deltas) <= total_budget]
            )
            probes = probes[candidate_rows]
            pair_mask = pair_mask[candidate_rows]
        for prior_block in blocks[:block]:
            if pair_mask.any():
                pair_mask &= (
                    _squared_distances(prior_block[probes], prior_block[targets])
                    > subspaces.budget
                )
        if pair_mask.any():
            pair_mask &= (
                _squared_distances(points[probes], points[targets]) <= total_budget
            )
            yield probes, targets, pair_mask


def _pairs_within_range(
    points: np.ndarray, probes: np.ndarray, targets: np.ndarray, budget: int
) -> Iterator[Pairs]:
    """Yield batches of probe-target pairs whose squared distance is at most ``budget``.

    Targets are partitioned into small bounding boxes, each compared only with the probes in range.
    A probe that is also a target is compared only with earlier targets.
    """
    probe_points = points[probes]
    target_points = points[targets]
    leaves = CellTree.fit(
        target_points, (len(targets) // _LEAF_ROWS).bit_length()
    ).homes(target_points)
    probes_by_axis = probe_points.T.copy()
    order = np.argsort(leaves, kind="stable")
    ranks = np.full(len(points), len(points))
    ranks[targets[order]] = np.arange(len(order))
    probe_ranks = ranks[probes]
    # The tree can't separate identical points, so also split oversized leaves by row count.
    leaf_offsets = np.arange(len(order)) - np.searchsorted(leaves[order], leaves[order])
    for box_indices in np.split(
        order, np.flatnonzero(leaf_offsets % (2 * _LEAF_ROWS) == 0)
    )[1:]:
        box_targets = targets[box_indices]
        box = target_points[box_indices]
        deltas = probes_by_axis - probes_by_axis.clip(
            box.min(axis=0)[:, None], box.max(axis=0)[:, None]
        )
        in_range = np.einsum("ij,ij->j", deltas, deltas) <= budget
        probe_indices = np.flatnonzero(in_range & (probe_ranks > ranks[box_targets[0]]))
        for start in range(0, len(probe_indices), _BATCH_ROWS):
            batch = probe_indices[start : start + _BATCH_ROWS]
            pair_mask = (
                _squared_distances(probe_points.take(batch, axis=0), box) <= budget
            )
            in_box = np.flatnonzero(probe_ranks[batch] <= ranks[box_targets[-1]])
            pair_mask[in_box] &= probe_ranks[batch[in_box], None] > ranks[box_targets]
            yield probes[batch], box_targets, pair_mask


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute |l|^2 + |r|^2 - 2 * dot(l, r) for all pairs with a single matrix product."""
    left_sq, right_sq = (np.einsum("ij,ij->i", side, side) for side in (left, right))
    augmented_left = np.column_stack([left_sq, np.ones_like(left_sq), left])
    return (
        augmented_left
        @ np.column_stack([np.ones_like(right_sq), right_sq, -2 * right]).T
    )


def _sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.nonzero``, but faster on sparse masks because it skips eight entries at a time."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    flat_indices = 8 * byte_indices[bit_indices >> 3] + (bit_indices & 7)
    rows = flat_indices // mask.shape[1]
    return rows, flat_indices - rows * mask.shape[1]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    (left_scaled, left_norms), (right_scaled, right_norms) = _scale_vectors(
        left
    ), _scale_vectors(right)
    return left_scaled @ right_scaled.T / np.outer(left_norms, right_norms)
