"""Tests for the nearest-neighbour search against a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from staffgauge.domain import PROFESSIONS
from staffgauge.operators.geometry import (
    fit_planes,
    route_to_cells,
    follow_top_planes,
    search_cell,
    search_own_cell,
)
from staffgauge.operators.neighbours import TaskLimits, nearest_neighbours
from staffgauge.plans import augmentation
from staffgauge.plans.preparation_sql import CLEAN_FEATURES
from tests.support import assert_same_rows, duck, frame

# Small enough that a thousand points require several levels of cells and salting of query points.
SMALL_TASK_LIMITS = TaskLimits(residents=32, sample=100, visitors=60)


def brute_force_neighbours(point_sets, k=5, only=None):
    rows = []
    for name, (ids, vectors) in point_sets.items():
        for query_id, vector in zip(ids, vectors):
            if only and query_id not in only:
                continue
            distances = np.sqrt(np.square(vectors - vector).sum(axis=1))
            nearest = [
                i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
            ][:k]
            rows += [
                (name, query_id, rank, ids[i], distances[i])
                for rank, i in enumerate(nearest, 1)
            ]
    columns = [
        "profession",
        "ilce_kod",
        "neighbour_rank",
        "neighbour_ilce_kod",
        "distance",
    ]
    return pa.table(list(map(list, zip(*rows))), columns)


def with_ids(**datasets):
    rng = np.random.default_rng(0)
    return {
        name: (rng.permutation(len(vectors)) + 2**33, vectors * 1.0)
        for name, vectors in datasets.items()
    }


def make_points_df(spark, point_sets):
    rows = (
        (name, *point)
        for name, point_set in point_sets.items()
        for point in zip(*point_set)
    )
    return frame(
        spark, "profession STRING, ilce_kod BIGINT, vector ARRAY<DOUBLE>", rows
    )


def recall(actual, exact):
    kth_distance = (
        exact.to_pandas()
        .groupby(["profession", "ilce_kod"])["distance"]
        .max()
        .rename("kth")
    )
    joined = actual.to_pandas().join(kth_distance, on=["profession", "ilce_kod"])
    return (
        (joined["distance"] <= joined["kth"] * (1 + 1e-9))
        .groupby(joined["profession"])
        .mean()
    )


def test_search_is_exact_with_skew_duplicates_ties_and_outliers(spark):
    rng = np.random.default_rng(3)
    points = rng.lognormal(sigma=1.5, size=(600, 4)) * [1e6, 1e3, 10, 1]
    point_sets = with_ids(
        skewed=np.vstack(
            [points, np.tile(points[0], (300, 1)), points[1:4], points[1:2] * 1e9]
        ),
        lattice=np.indices((20, 20)).reshape(2, -1).T,
        far_away=1e9 + rng.normal(scale=1e-3, size=(200, 3)),
        all_equal=np.zeros((50, 2)),
        few=rng.normal(size=(3, 5)),
        alone=np.ones((1, 1)),
    )
    actual_df = nearest_neighbours(
        make_points_df(spark, point_sets), limits=SMALL_TASK_LIMITS
    )
    assert_same_rows(actual_df, brute_force_neighbours(point_sets))


def test_outlier_routing_prunes_cells_by_bounding_box():
    def make_point(point_id, vector, **extra_fields):
        return {
            "dataset": "a",
            "cell": 1,
            "id": point_id,
            "vector": vector,
            **extra_fields,
        }

    line = pa.Table.from_pylist([make_point(x, [float(x), 0.0]) for x in range(640)])
    planes = fit_planes(line, largest_part=10)
    cells = (
        route_to_cells(line, planes)
        .group_by("cell")
        .aggregate([("id", "min"), ("id", "max")])
    )
    bounds = {row["cell"]: (row["id_min"], row["id_max"]) for row in cells.to_pylist()}
    boxes = [
        {"node": n, "low": [low, 0.0], "high": [high, 0.0]}
        for n, (low, high) in bounds.items()
    ]
    level = pa.concat_tables(
        [planes, pa.Table.from_pylist(boxes)], promote_options="default"
    )
    outlier = pa.Table.from_pylist(
        [make_point(-1, [319.0, 1e4], radius=np.hypot(2, 1e4))]
    )
    routed_cells = route_to_cells(outlier, level, reach=1.0)["cell"].to_pylist()
    assert len(bounds) == 64 and sorted(bounds[cell] for cell in routed_cells) == [
        (310, 319),
        (320, 329),
    ]


def test_search_is_exact_when_k_exceeds_cell_size(spark):
    point_sets = with_ids(cloud=np.random.default_rng(4).normal(size=(90, 3)))
    actual_df = nearest_neighbours(
        make_points_df(spark, point_sets), k=40, limits=SMALL_TASK_LIMITS
    )
    assert_same_rows(actual_df, brute_force_neighbours(point_sets, k=40))


def test_search_supports_non_nullable_columns(spark):
    columns = "'a' AS profession", "int(id) AS ilce_kod", "array(double(id)) AS vector"
    points_df = spark.range(300).selectExpr(*columns)
    expected = brute_force_neighbours(
        {"a": (np.arange(300), np.arange(300.0)[:, None])}, k=1
    )
    assert_same_rows(
        nearest_neighbours(points_df, k=1, limits=SMALL_TASK_LIMITS), expected
    )


def test_search_is_exact_when_tasks_split_cells_into_blocks(spark):
    rng = np.random.default_rng(11)
    [(ids, vectors)] = with_ids(cloud=rng.lognormal(size=(40_000, 3)).round(2)).values()
    actual = nearest_neighbours(
        make_points_df(spark, {"cloud": (ids, vectors)})
    ).toArrow()
    query_ids = [*ids[:300], *ids[vectors.argmax(axis=0)]]
    assert actual.num_rows == 5 * len(ids)
    expected = brute_force_neighbours({"cloud": (ids, vectors)}, only=set(query_ids))
    assert_same_rows(actual.filter(pc.field("ilce_kod").isin(query_ids)), expected)


def test_approximate_search_has_high_recall_and_is_independent_of_partitioning(spark):
    point_sets = with_ids(cloud=np.random.default_rng(5).lognormal(size=(5000, 5)))
    points_df = make_points_df(spark, point_sets)
    reach = augmentation.APPROXIMATE_REACH
    actual = nearest_neighbours(points_df, reach=reach).toArrow()
    assert actual.num_rows == 5 * 5000
    assert 0.9 <= recall(actual, brute_force_neighbours(point_sets)).min() < 1
    assert_same_rows(
        nearest_neighbours(points_df.repartition(3), reach=reach), actual, tolerance=0
    )


@pytest.fixture(scope="module")
def exact_districts(data_dir):
    cleaned = duck(data_dir, CLEAN_FEATURES).to_pandas()
    return brute_force_neighbours(
        {
            name: (
                group["ilce_kod"].to_numpy(),
                group[list(PROFESSIONS[name].features)].to_numpy(),
            )
            for name, group in cleaned.groupby("profession")
        }
    )


def test_nearest_districts(spark, data_dir, exact_districts):
    assert_same_rows(augmentation.nearest_districts(spark, data_dir), exact_districts)


def test_nearest_districts_approx_has_high_recall(spark, data_dir, exact_districts):
    actual = augmentation.nearest_districts_approx(spark, data_dir).toArrow()
    assert actual.num_rows == exact_districts.num_rows
    assert recall(actual, exact_districts).min() >= 0.9


def make_cell_table(vectors, first_id=0, **columns):
    ids = first_id + np.arange(len(vectors))
    list_array = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1])
    return pa.table(
        {
            "dataset": pa.repeat("a", len(ids)),
            "id": ids,
            "vector": list_array,
            **columns,
        }
    )


def measure_peak_memory(search_fn, *args):
    tracemalloc.start()
    try:
        return search_fn(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hot_cell_search_uses_less_memory_than_query_vectors():
    rng = np.random.default_rng(0)
    indexed_vectors = rng.normal(size=(1000, 28))
    query_vectors = rng.normal(size=(100_000, 28))
    queries = make_cell_table(
        query_vectors, len(indexed_vectors), radius=np.full(len(query_vectors), np.inf)
    )
    actual, peak_bytes = measure_peak_memory(
        search_cell, queries, make_cell_table(indexed_vectors), 5, 1.0
    )
    assert peak_bytes < query_vectors.nbytes
    for i in range(0, len(query_vectors), 997):
        nearest = np.argsort(
            np.linalg.norm(indexed_vectors - query_vectors[i], axis=1)
        )[:5].tolist()
        assert [hit["neighbour"] for hit in actual["hits"][i].as_py()] == nearest


def test_search_among_near_duplicates_uses_bounded_memory():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(30, 28)), 200, axis=0) + rng.normal(
        0, 1e-9, (6000, 28)
    )
    points = make_cell_table(vectors, asks=np.arange(len(vectors)) % 3 > 0)
    actual, peak_bytes = measure_peak_memory(search_own_cell, points, 5, 1.0)
    assert actual.num_rows == 4000 and peak_bytes < 16 << 20
    for row in actual.to_pylist()[::97]:
        distances = np.linalg.norm(vectors - vectors[row["id"]], axis=1)
        assert [hit["neighbour"] for hit in row["hits"]] == np.argsort(distances)[
            1:6
        ].tolist()


def test_query_routed_to_many_cells_is_not_duplicated():
    rng = np.random.default_rng(0)
    indexed_vectors = rng.normal(size=(2560, 28))
    query_vectors = rng.normal(size=(1000, 28))
    indexed_points = make_cell_table(
        indexed_vectors, cell=np.ones(len(indexed_vectors), np.int64)
    )
    planes = fit_planes(indexed_points, largest_part=10)
    cells = route_to_cells(indexed_points, planes)["cell"].unique().to_pylist()
    box = {"dataset": "a", "low": [-9.0] * 28, "high": [9.0] * 28}
    boxes = pa.Table.from_pylist([{"node": cell, **box} for cell in cells])
    level = pa.concat_tables([planes, boxes], promote_options="default")
    queries = make_cell_table(
        query_vectors,
        cell=np.ones(len(query_vectors), np.int64),
        radius=np.full(len(query_vectors), 99.0),
    )
    routed = pa.Table.from_batches(follow_top_planes(level, 1.0, queries.to_batches()))
    assert len(cells) == 256 and routed.nbytes < queries.nbytes + 9 * len(cells) * len(
        query_vectors
    )
    assert routed.drop_columns("parts") == queries
    assert all(
        sorted(target_cells) == sorted(cells)
        for target_cells in routed["parts"].to_pylist()
    )
