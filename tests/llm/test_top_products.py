"""Tests for norm-bucketed top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from staffgauge.llm.norm_buckets import NO_LOWER_BOUND, TileSearch, Vectors
from staffgauge.llm.top_products import TilingConfig, top_inner_products
from tests.support import INF, NAN, executed_plan, frame, tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(queries, candidates, k, scale=1, exclude_self=True):
    def dot_product(left, right):
        return sum(
            math.floor(scale * x) * math.floor(scale * y) for x, y in zip(left, right)
        )

    results = []
    for query_id, query in queries:
        eligible = (row for row in candidates if row[0] != query_id or not exclude_self)
        ranked = sorted(
            (-dot_product(query, vector), vec_id) for vec_id, vector in eligible
        )[:k]
        results += [
            (query_id, n, vec_id, -score) for n, (score, vec_id) in enumerate(ranked, 1)
        ]
    return sorted(results)


def generate_vectors(kind):
    rng = np.random.default_rng(len(kind))
    normal = rng.normal(size=(600, 3))
    return {
        "of many lengths": normal * rng.lognormal(4, 1.5, (600, 1)),
        "of one length": 1000 * normal / np.linalg.norm(normal, axis=1, keepdims=True),
        "full of ties and zeros": normal * 0.7,
        "opposed to the queries": np.abs(normal)
        * np.where(np.arange(600) % 10, 50, -50)[:, None],
        "too long for floats": 2**29 + normal * 3,
    }[kind].astype(np.int32)


@pytest.mark.parametrize(
    ("kind", "expected_choices"),
    [
        ("of many lengths", {"skip", "length"}),
        ("of one length", {"coordinates", "length"}),
        ("full of ties and zeros", {"length"}),
        ("opposed to the queries", {"length"}),
        ("too long for floats", {"length"}),
    ],
)
def test_pruning_strategies_match_brute_force(kind, expected_choices):
    matrix = generate_vectors(kind)
    is_query = np.arange(600) % 10 == 0
    vectors = Vectors(np.arange(600), matrix, np.linalg.norm(matrix, axis=1))
    is_candidate = ~is_query if kind.startswith("opposed") else slice(None)
    sides = [
        Vectors(*(column[mask] for column in vectors))
        for mask in (is_query, is_candidate)
    ]
    search = TileSearch(sides[0], np.full(60, NO_LOWER_BOUND), sides[1], 2, True).run(
        bucket_rows=64
    )
    reference_inputs = (
        list(zip(side.ids.tolist(), side.matrix.tolist())) for side in sides
    )
    expected = [
        (query, *rest) for query, _, *rest in brute_force_top_k(*reference_inputs, k=2)
    ]
    assert list(zip(*search.results().values())) == expected
    assert (+search.choices).keys() >= expected_choices


@pytest.mark.parametrize("skip_own", [True, False])
def test_multi_tile_search_with_many_duplicate_vectors(spark, as_if_large, skip_own):
    vectors = generate_vectors("of many lengths") / 100
    vectors[::3] = vectors[np.linalg.norm(vectors, axis=1).argmax()]
    rows = list(enumerate(vectors.tolist(), -7))
    df = frame(spark, VECTOR_SCHEMA, rows).repartition(3)
    tiling = TilingConfig(tile_rows=40, bucket_rows=16)
    result = top_inner_products(
        frame(spark, VECTOR_SCHEMA, rows[::5]), df, 4, 16, skip_own, tiling
    )
    assert tuples(result) == brute_force_top_k(rows[::5], rows, 4, 16, skip_own)
    assert not any(
        join in executed_plan(result) for join in ("Cartesian", "NestedLoop")
    )


def test_handles_invalid_rows_and_fewer_than_k_candidates(spark):
    valid = [
        (1, [0.0, 0.0]),
        (2, [-0.001, 1.0]),
        (3, []),
        (4, [2.0]),
        (5, [-1.0] * 5000),
    ]
    invalid = [
        (6, None),
        (7, [None, 1.0]),
        (8, [NAN]),
        (9, [INF]),
        (4, [-INF]),
        (None, [1.0]),
    ]
    df = frame(spark, VECTOR_SCHEMA, [*valid, valid[1], (4, [1.0]), *invalid])
    df = df.selectExpr("*", "'x' AS vector", "1 AS band", "2 AS score", "3 AS length")
    assert tuples(top_inner_products(df, df, 9)) == brute_force_top_k(
        valid, valid, 9, scale=256
    )


def test_empty_tables(spark):
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    one_row_df = frame(spark, VECTOR_SCHEMA, [(1, [1.0])])
    for queries, candidates in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert top_inner_products(queries, candidates, 5).collect() == []
