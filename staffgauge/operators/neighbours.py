"""Distributed k-nearest-neighbour search without an all-pairs comparison.

1. Hyperplanes partition the space into cells of bounded size. Each oversized cell is split by
   planes fitted to a sample of its own rows, so no task holds the whole tree.
2. Each row is searched within its own cell. The distance to its k-th neighbour there becomes its
   search radius.
3. Each row is routed to the other cells within that radius, and searched in those whose bounding
   box is also in range. An outlier therefore probes few cells, even if its radius spans all planes.

Cells are numbered like the nodes of a binary heap: the children of cell c are 2c and 2c + 1.
Duplicate feature vectors are resolved up front, so large groups of duplicates add no search cost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql.types import StructType

from staffgauge.domain import SEED
from staffgauge.functions.draws import ticket, uniform
from staffgauge.functions.expressions import aliased_columns, with_columns
from staffgauge.operators.geometry import (
    PLANES_SCHEMA,
    fit_planes,
    follow_top_planes,
    search_cell,
    search_own_cell,
    with_parts,
)
from staffgauge.operators.joins import prepare_lookup_join, create_lookup_table
from staffgauge.operators.ranking import top_n_per_group
from staffgauge.storage import materialize

NEIGHBOURS = 5
SAMPLES_PER_FULL_CELL = 128
# Larger cells mean fewer cross-cell probes, but even a small dataset should use several tasks.
MIN_CELLS = 4
MIN_CELL_CAPACITY = 512

_CELL_KEYS = ["cell", "dataset"]
_FINGERPRINT = "xxhash64(dataset, vector)"
_HITS_SCHEMA = "hits ARRAY<STRUCT<neighbour: BIGINT, distance: DOUBLE>>"

# The planes of one tree level. The top level comes from one bounded sample per dataset and is
# shipped in the task closure. Deeper levels grow with the data and stay in a DataFrame.
Level = pa.Table | DataFrame


@dataclass(frozen=True)
class TaskLimits:
    """Per-task row limits for a cell's own points, its sample, and queries from other cells."""

    residents: int = 32_768
    sample: int = 32_768
    visitors: int = 65_536


def nearest_neighbours(
    df: DataFrame,
    k: int = NEIGHBOURS,
    *,
    by: str = "profession",
    asking: DataFrame | None = None,
    reach: float = 1.0,
    seed: int = SEED,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Find each district's ``k`` nearest neighbours in its dataset by Euclidean ``vector`` distance.

    If ``asking`` is given, only its districts are queried, though any district can be a neighbour.
    Ties go to the smaller district code. The result is exact when ``reach`` is 1. A smaller value
    crosses only the planes within that fraction of the search radius: it probes fewer cells and may
    miss a neighbour, but never one closer than that fraction of the largest distance returned.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError("k must be at least 1, and reach above 0 and at most 1")
    points_df = df.selectExpr(
        f"{by} AS dataset", "1L AS cell", "bigint(ilce_kod) AS id", "vector"
    )
    dataset_stats = _compute_dataset_stats(points_df, k)
    needs_dedup = any(stats.most_copies > k + 1 for stats in dataset_stats)
    empty_pairs_df = points_df.limit(0).selectExpr(
        "dataset", "id", "id AS neighbour", "0D"
    )
    candidates_df, duplicate_pairs_df = (
        _resolve_duplicate_points(points_df, k)
        if needs_dedup
        else (points_df, empty_pairs_df)
    )
    partitioned_df, levels = _partition_into_cells(
        candidates_df, dataset_stats, seed, limits
    )
    if asking is None:
        flagged_df = with_columns(partitioned_df, asks="true")
    else:
        query_ids_df = asking.selectExpr(
            f"{by} AS dataset", "ilce_kod AS id", "true AS asks"
        ).distinct()
        flagged_df = partitioned_df.join(query_ids_df, ["dataset", "id"], "left")
        duplicate_pairs_df = duplicate_pairs_df.join(
            query_ids_df, ["dataset", "id"], "left_semi"
        )
    may_need_salting = any(stats["count"] > limits.visitors for stats in dataset_stats)
    pairs_df = _search(
        partitioned_df, flagged_df, levels, k, reach, limits, may_need_salting
    ).union(duplicate_pairs_df)
    return top_n_per_group(
        pairs_df, ["id", "dataset"], "distance, neighbour", k
    ).selectExpr(
        f"dataset AS {by}",
        "id AS ilce_kod",
        "rank_no AS neighbour_rank",
        "neighbour AS neighbour_ilce_kod",
        "distance",
    )


def _compute_dataset_stats(points_df: DataFrame, k: int) -> list[Row]:
    """Collect each dataset's searchable point count, vector width and largest duplicate count."""
    grouped = with_columns(points_df, fingerprint=_FINGERPRINT).groupBy(
        *_CELL_KEYS, "fingerprint"
    )
    distinct_df = grouped.agg(
        *aliased_columns(copies="count(*)", width="max(size(vector))")
    )
    aggregates = aliased_columns(
        count=f"sum(least(copies, {k + 1}))",
        width="max(width)",
        most_copies="max(copies)",
    )
    return distinct_df.groupBy(_CELL_KEYS).agg(*aggregates).collect()


def _resolve_duplicate_points(
    points_df: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points that need a search, and the neighbour pairs of the excess duplicates.

    Among identical points, only the k + 1 with the smallest ids can be neighbours of any point, and
    the first k of those are the neighbours of all remaining duplicates.
    """
    hashed_df = with_columns(points_df, fingerprint=_FINGERPRINT)
    hot_keys_df = prepare_lookup_join(
        hashed_df.groupBy("fingerprint").count().filter(f"count > {k + 1}")
    )
    duplicates_df = hashed_df.join(hot_keys_df, "fingerprint", "left_semi")
    dedup_keys = ["fingerprint", "dataset", "vector"]
    retained_df = top_n_per_group(duplicates_df, dedup_keys, "id", k + 1).drop(
        "rank_no"
    )
    retained_ids_df = retained_df.groupBy(dedup_keys).agg(
        *aliased_columns(ids="sort_array(collect_list(id))")
    )
    excess_df = duplicates_df.join(
        prepare_lookup_join(retained_ids_df), dedup_keys
    ).filter("id > element_at(ids, -1)")
    return (
        hashed_df.join(hot_keys_df, "fingerprint", "left_anti")
        .unionByName(retained_df)
        .drop("fingerprint"),
        excess_df.selectExpr(
            "dataset", "id", f"explode(slice(ids, 1, {k})) AS neighbour", "0D"
        ),
    )


def _partition_into_cells(
    points_df: DataFrame, dataset_stats: list[Row], seed: int, limits: TaskLimits
) -> tuple[DataFrame, list[Level]]:
    """Return the points assigned to leaf cells, and each tree level's planes and bounding boxes."""
    max_count = max((stats["count"] for stats in dataset_stats), default=0)
    capacity = min(limits.residents, max(MIN_CELL_CAPACITY, max_count // MIN_CELLS))
    sample_rate = min(1.0, SAMPLES_PER_FULL_CELL / capacity)

    def fit(sample: pa.Table) -> pa.Table:
        # Target half-full cells to leave room for sampling error.
        return fit_planes(sample, largest_part=int(sample_rate * capacity / 2))

    levels = []
    roots = [stats.asDict() for stats in dataset_stats if stats["count"] > capacity]
    oversized_df = create_lookup_table(
        points_df.sparkSession, roots, "cell BIGINT, dataset STRING, count BIGINT"
    )
    while not oversized_df.isEmpty():
        random_expr = uniform(ticket(seed, "cells", "id"), len(levels))
        sample_filter = (
            f"{random_expr} < least({sample_rate}D, {limits.sample} / count)"
        )
        samples = (
            points_df.join(oversized_df, _CELL_KEYS)
            .filter(sample_filter)
            .groupBy(_CELL_KEYS)
        )
        planes = samples.applyInArrow(fit, PLANES_SCHEMA)
        planes = materialize(planes) if levels else planes.toArrow()
        points_df = materialize(
            _route_one_level(
                points_df, planes, _compute_salt_counts(oversized_df, limits)
            )
        )
        cells_df = prepare_lookup_join(
            _compute_cell_stats(points_df, max(stats.width for stats in dataset_stats))
        )
        levels.append(_with_bounding_boxes(planes, cells_df))
        oversized_df = cells_df.filter(f"count > {capacity}").select(
            *_CELL_KEYS, "count"
        )
    return points_df, levels


def _compute_cell_stats(points_df: DataFrame, width: int) -> DataFrame:
    """Compute each cell's ``count`` and the ``low`` and ``high`` corners of its bounding box."""

    def build_corner_expr(agg_func: str) -> str:
        axes = ", ".join(f"{agg_func}(get(vector, {axis}))" for axis in range(width))
        return f"slice(array({axes}), 1, max(size(vector)))"

    aggregates = aliased_columns(
        count="count(*)", low=build_corner_expr("min"), high=build_corner_expr("max")
    )
    return points_df.groupBy(_CELL_KEYS).agg(*aggregates)


def _with_bounding_boxes(planes: Level, cells_df: DataFrame) -> Level:
    """Append a bounding box row for every cell created by these planes."""
    boxes_df = cells_df.filter("cell > 1").selectExpr(
        "dataset", "cell AS node", "low", "high"
    )
    if isinstance(planes, pa.Table):
        return pa.concat_tables([planes, boxes_df.toArrow()], promote_options="default")
    parents_df = planes.selectExpr("dataset", "cell", "node AS parent")
    child_boxes_df = with_columns(boxes_df, parent="node DIV 2").join(
        parents_df, ["dataset", "parent"]
    )
    return planes.unionByName(child_boxes_df.drop("parent"), allowMissingColumns=True)


def _search(
    partitioned_df: DataFrame,
    flagged_df: DataFrame,
    levels: list[Level],
    k: int,
    reach: float,
    limits: TaskLimits,
    may_need_salting: bool,
) -> DataFrame:
    """Return candidate (``id``, ``neighbour``, ``distance``) rows that include the k nearest."""
    in_cell_df = flagged_df.groupBy(_CELL_KEYS).applyInArrow(
        lambda cell_rows: search_own_cell(cell_rows, k, reach),
        StructType([*flagged_df.schema, *StructType.fromDDL(_HITS_SCHEMA)]),
    )
    if not levels:
        return in_cell_df.selectExpr("dataset", "id", "inline(hits)")
    in_cell_df = materialize(in_cell_df)
    radius_expr = f"nvl(get(hits, {k - 1}).distance, double('Infinity'))"
    probes_df = in_cell_df.selectExpr(
        "dataset",
        "1L AS cell",
        "id",
        "vector",
        "cell AS home",
        f"{radius_expr} AS radius",
    )
    # Probes fan out at each level. Route a small sample to estimate which cells will be hot,
    # rather than materializing and counting every probe.
    stride = max(1, limits.visitors // SAMPLES_PER_FULL_CELL)
    sample_df = probes_df.filter(f"pmod(xxhash64(id, dataset), {stride}) = 0")
    salt_counts_df = None
    for planes in levels:
        probes_df = _route_one_level(probes_df, planes, salt_counts_df, reach).filter(
            "cell != home"
        )
        if may_need_salting:
            sample_df = _route_one_level(
                sample_df, planes, salt_counts_df, reach
            ).filter("cell != home")
            salt_counts_df = _compute_salt_counts(
                _find_oversized_cells(sample_df, limits.visitors, stride), limits
            )
    search = partial(search_cell, k=k, reach=reach)
    cross_cell_df = _cogroup_with_salt(
        probes_df,
        partitioned_df,
        salt_counts_df,
        search,
        f"dataset STRING, id BIGINT, {_HITS_SCHEMA}",
    )
    return (
        in_cell_df.select(cross_cell_df.columns)
        .union(cross_cell_df)
        .selectExpr("dataset", "id", "inline(hits)")
    )


def _route_one_level(
    points_df: DataFrame,
    planes: Level,
    salt_counts_df: DataFrame | None,
    reach: float | None = None,
) -> DataFrame:
    """Route points down one tree level, to their own cells or to all cells within ``reach``."""
    schema = StructType([*points_df.schema, *StructType.fromDDL("parts ARRAY<BIGINT>")])
    if isinstance(planes, pa.Table):
        routed_df = points_df.mapInArrow(
            partial(follow_top_planes, planes, reach), schema
        )
    else:
        routed_df = _cogroup_with_salt(
            points_df, planes, salt_counts_df, partial(with_parts, reach=reach), schema
        )
    # Explode in Spark, which streams the rows; a Python worker would buffer them for a whole batch.
    return with_columns(routed_df, cell="explode(parts)").drop("parts")


def _cogroup_with_salt(
    left_df: DataFrame,
    right_df: DataFrame,
    salt_counts_df: DataFrame | None,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both DataFrames by cell and apply ``func`` to each group.

    For cells in ``salt_counts_df``, left rows are salted and right rows are replicated per salt.
    """
    if salt_counts_df is None:
        cogrouped = left_df.groupBy(_CELL_KEYS).cogroup(right_df.groupBy(_CELL_KEYS))
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    def group_by_salted_key(df: DataFrame, salt_expr: str) -> GroupedData:
        salted_df = with_columns(
            df.join(salt_counts_df, _CELL_KEYS, "left"), shift=salt_expr
        )
        return salted_df.select(*df.columns, "shift").groupBy(*_CELL_KEYS, "shift")

    left_groups = group_by_salted_key(left_df, "pmod(xxhash64(id), nvl(shifts, 1L))")
    right_groups = group_by_salted_key(
        right_df, "explode(sequence(0L, nvl(shifts, 1L) - 1))"
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda left, right: func(left.drop_columns("shift"), right), schema
    )


def _find_oversized_cells(
    points_df: DataFrame, max_rows: int, weight: int
) -> DataFrame:
    """Return the cells whose estimated ``count``, at ``weight`` per point, exceeds ``max_rows``."""
    counts_df = points_df.groupBy(_CELL_KEYS).agg(
        *aliased_columns(count=f"{weight} * count(*)")
    )
    return prepare_lookup_join(counts_df.filter(f"count > {max_rows}"))


def _compute_salt_counts(oversized_df: DataFrame, limits: TaskLimits) -> DataFrame:
    return oversized_df.select(
        *_CELL_KEYS, *aliased_columns(shifts=f"ceil(count / {limits.visitors})")
    )
