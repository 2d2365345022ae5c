"""Shared fixtures for the local Spark session and the sample tables."""

import os

import pytest

from staffgauge.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the path to the sample dataset with 100 districts."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the sample dataset with 1,000 districts."""
    return get_sample_dir("sf0.01")
