"""Tests comparing k-means using Orchard's algorithm with brute-force nearest-centroid search."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest

from staffgauge.llm.clustering import KMeans, cluster_vectors
from staffgauge.llm.orchard import OrchardIndex
from tests.support import INF, NAN, frame, tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_nearest_centroids(points, centroids):
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_k_means(rows, settings):
    def seeded_sort_key(row):
        return hashlib.sha256(f"{settings.seed}:{row[0]}".encode()).hexdigest(), row[1]

    ids, vectors = zip(*sorted(rows, key=seeded_sort_key))
    points = np.floor(settings.scale * np.array(vectors)).astype(np.int64)
    centroids = points[: settings.clusters].copy()
    for _ in range(settings.rounds):
        nearest, _ = brute_force_nearest_centroids(points, centroids)
        for cluster_id in set(nearest):
            centroids[cluster_id] = points[nearest == cluster_id].sum(axis=0) // np.sum(
                nearest == cluster_id
            )
    nearest, distances = brute_force_nearest_centroids(points, centroids)
    clusters = [
        (
            cluster_id,
            centroid,
            np.sum(nearest == cluster_id),
            distances[nearest == cluster_id].sum(),
        )
        for cluster_id, centroid in enumerate(centroids.tolist())
    ]
    return sorted(zip(ids, nearest, distances)), clusters


@pytest.mark.parametrize(
    ("span", "dimensions"), [(3, 1), (4, 2), (100, 16), (2**28, 4)]
)
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(span, dimensions):
    rng = np.random.default_rng(span)
    points, centroids = (
        rng.integers(-span, span, (size, dimensions)) for size in (5000, 30)
    )
    np.testing.assert_equal(
        OrchardIndex(centroids).nearest(points),
        brute_force_nearest_centroids(points, centroids),
    )


def test_centroid_at_exactly_twice_the_distance_is_not_pruned():
    for centroids in ([[0], [10]], [[10], [0]]):
        assert OrchardIndex(np.array(centroids)).nearest(np.array([[5]])) == ([0], [25])


def test_search_prunes_most_centroids_and_never_recomputes_distances():
    rng = np.random.default_rng(0)
    for dimensions, max_distances_per_point in ((3, 20), (200, 100)):
        index = OrchardIndex(rng.integers(0, 1000, (100, dimensions)))
        index.nearest(rng.integers(0, 1000, (500, dimensions)))
        assert index.distances_computed <= 500 * max_distances_per_point


def test_clusters_match_reference_k_means_with_many_duplicates(spark, as_if_large):
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -50))
    settings = KMeans(clusters=12, dimensions=5, rounds=3, scale=4, seed=7)
    actual = cluster_vectors(frame(spark, VECTOR_SCHEMA, rows).repartition(5), settings)
    members, clusters = reference_k_means(rows, settings)
    assert tuples(actual.members) == members and tuples(actual.clusters) == clusters
    assert any(size == 0 for _, _, size, _ in clusters)


def test_drops_invalid_rows_and_keeps_duplicates(spark):
    valid_rows = [
        (1, [0.0, 0.0]),
        (2, [-0.001, 1.0]),
        (2, [-0.001, 1.0]),
        (2, [3.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        [None, 1.0],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    df = frame(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
    )
    df = df.selectExpr(
        "*", "'x' AS vector", "1 AS cluster", "2 AS distance", "3 AS length"
    )
    settings = KMeans(clusters=9, dimensions=2)
    assert tuple(map(tuples, cluster_vectors(df, settings))) == reference_k_means(
        valid_rows, settings
    )


def test_saved_clusters_support_warm_start_and_assigning_new_vectors(spark, tmp_path):
    old_vectors, new_vectors = np.random.default_rng(2).normal(size=(2, 300, 3))
    rows = list(enumerate(old_vectors.tolist()))
    settings = KMeans(clusters=7, dimensions=3, rounds=1)
    df = frame(spark, VECTOR_SCHEMA, rows)
    cluster_vectors(df, settings).clusters.write.parquet(str(tmp_path / "clusters"))
    saved_df = spark.read.parquet(str(tmp_path / "clusters"))
    resumed = cluster_vectors(df, replace(settings, rounds=2), start=saved_df)
    assert tuple(map(tuples, resumed)) == reference_k_means(
        rows, replace(settings, rounds=3)
    )

    new_df = frame(spark, VECTOR_SCHEMA, enumerate(new_vectors.tolist()))
    assigned = cluster_vectors(new_df, replace(settings, rounds=0), start=saved_df)
    centroids = np.array([centroid for _, centroid, _, _ in tuples(saved_df)])
    nearest = brute_force_nearest_centroids(
        np.floor(settings.scale * new_vectors), centroids
    )
    assert tuples(assigned.members) == list(zip(range(300), *nearest))
    for invalid_df in (
        saved_df.filter("cluster != 3"),
        saved_df.union(saved_df),
        saved_df.limit(0),
    ):
        with pytest.raises(ValueError, match="7 centroids of 3 dimensions"):
            cluster_vectors(df, settings, start=invalid_df)


def test_empty_table(spark):
    actual = cluster_vectors(frame(spark, VECTOR_SCHEMA, []), KMeans(3, 2))
    assert actual.members.collect() == actual.clusters.collect() == []


def test_rejects_vectors_whose_distances_would_overflow(spark):
    with pytest.raises(Exception, match="Vector 4 is too long"):
        cluster_vectors(frame(spark, VECTOR_SCHEMA, [(4, [1e30, 0.0])]), KMeans(1, 2))
