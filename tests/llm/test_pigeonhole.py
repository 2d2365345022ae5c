"""Tests for the subspace pigeonhole join against a brute-force all-pairs comparison."""

from unittest.mock import Mock

import numpy as np
import pytest

from staffgauge.llm import pigeonhole
from staffgauge.llm.cells import CellTree
from staffgauge.llm.pigeonhole import JoinLayout, _Subspaces, link_similar_vectors
from tests.llm.corpus import reference_connected_components
from tests.support import INF, NAN, frame, tuples

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize(("length", "min_cosine"), [(64, 0.9), (13, 0.75)])
def test_links_match_brute_force(spark, as_if_large, length, min_cosine):
    rng = np.random.default_rng(length)
    centres = rng.normal(size=(40, length))
    near_threshold = centres.repeat(10, axis=0) + rng.normal(0, 0.33, (400, length))
    dense_cluster = centres[0] + rng.normal(0, 0.01, (250, length))
    duplicates = [5 * dense_cluster[:3], *[centres[1]] * 20]
    vectors = rng.permutation(np.vstack([near_threshold, dense_cluster, *duplicates]))

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= min_cosine
    roots = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    df = frame(spark, SCHEMA, enumerate(vectors.tolist()))
    result = link_similar_vectors(
        df, min_cosine, JoinLayout(cell_rows=30, sample_rows=200)
    )
    degrees = adjacency.sum(axis=1) - 1
    assert tuples(result) == [
        (i, n, roots[i], roots[i] == i) for i, n in enumerate(degrees)
    ]


def test_counts_all_links_in_dense_cluster(spark):
    cluster = 1 + np.random.default_rng(0).normal(0, 1e-6, (1500, 16))
    result = link_similar_vectors(frame(spark, SCHEMA, enumerate(cluster.tolist())))
    assert tuples(result) == [(vec_id, 1499, 0, vec_id == 0) for vec_id in range(1500)]


def test_threshold_is_exact_even_with_clipped_coordinates(spark):
    # The rotation maps these directions onto single axes, where their coordinates are clipped.
    axes = _Subspaces(64, JoinLayout.block_size, 0.9).rotation(JoinLayout.seed).T
    random_basis = np.linalg.qr(np.random.default_rng(1).normal(size=(64, 64))).Q
    left, orthogonal = np.vstack([axes, random_basis]).reshape(64, 2, 64).swapaxes(0, 1)
    cosines = 0.9 + np.resize([1e-12, -1e-12], (64, 1))
    right = cosines * left + np.sqrt(1 - cosines**2) * orthogonal
    df = frame(spark, SCHEMA, enumerate(np.vstack([left, right]).tolist()))
    assert [links for _, links, _, _ in tuples(link_similar_vectors(df))] == [1, 0] * 64


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    valid = [
        [1.0, 1.0],
        [1e-300, 1e-300],
        [1e300, 1.1e300],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [*enumerate(valid + invalid), (0, valid[0]), (None, valid[0])]
    df = frame(spark, SCHEMA, rows).selectExpr(
        "*", "'x' AS id", "1 AS vector", "2 AS kept"
    )
    singletons = [(i, 0, i, True) for i in range(3, 17)]
    expected = [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False), *singletons]
    assert tuples(link_similar_vectors(df)) == expected


def test_different_dimensions_share_joins_but_never_link(spark, monkeypatch):
    # All of these vectors would match if the shorter ones were simply zero-padded.
    pairs = [
        [1.0, *[tail] * (length - 1)]
        for length in range(17, 65)
        for tail in (0.0, 0.01)
    ]
    monkeypatch.setattr(
        pigeonhole, "_range_join", join_spy := Mock(wraps=pigeonhole._range_join)
    )
    result = link_similar_vectors(frame(spark, SCHEMA, enumerate(pairs)))
    assert tuples(result) == [(n, 1, n - n % 2, n % 2 == 0) for n in range(len(pairs))]
    assert join_spy.call_count == 2


def test_empty_table(spark):
    assert link_similar_vectors(frame(spark, SCHEMA, [])).count() == 0


def test_radius_query_covers_all_neighbours_with_few_cells():
    points = np.random.default_rng(0).integers(-500, 500, (600, 3))
    tree = CellTree.fit(points[:300], 6)
    probed_cells = set(zip(*tree.reach(points, 90**2)))
    cell_ids = tree.homes(points)
    neighbour_pairs = np.argwhere(
        np.square(points[:, None] - points).sum(axis=2) <= 90**2
    )
    assert {
        (row, cell_ids[neighbour]) for row, neighbour in neighbour_pairs
    } <= probed_cells
    assert len(probed_cells) < 6 * len(points)
