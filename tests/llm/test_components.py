"""Tests for connected components across partitions."""

import random
from itertools import pairwise

from staffgauge.llm import components
from staffgauge.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpus import reference_connected_components
from tests.support import configured, frame


def test_long_chains_and_stars_converge_to_minimum_node_id(spark, as_if_large):
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 800)),
        (7, 7),
        (999, 999),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        frame(spark, EDGE_SCHEMA, edges + edges[:9])
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_matches_reference_with_small_per_task_edge_buffer(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_HELD_LINKS", 10)
    edges = [
        *pairwise(random.Random(2).sample(range(60), 60)),
        *((999, n) for n in range(70, 130)),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = connected_components(frame(spark, EDGE_SCHEMA, edges)).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(frame(spark, EDGE_SCHEMA, [])).count() == 0
