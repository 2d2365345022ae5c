"""Fixtures for simulating large-table query plans and locating the largest sample dataset."""

from pathlib import Path

import pytest

from staffgauge.llm import frames
from tests.support import configured


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable size-based broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(scope="session")
def large_dir(tiny_dir):
    """Return the path to the sample dataset with 10,000 documents."""
    return str(Path(tiny_dir).with_name("sf0.1"))
