"""Tests that training with a fixed seed is deterministic across core counts and row orders.

The core count is fixed per process, so this file also runs as a subprocess script that trains
with a different core count.
"""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from staffgauge.models.fitting import TrainSettings
from staffgauge.plans import training
from staffgauge.session import start_session
from staffgauge.sources.tables import ALL_SOURCES
from tests.support import assert_same_rows, read_sample_table, write_tables


def trained(spark, data_dir):
    settings = TrainSettings(rounds=3)
    families = ["splines", "forest", "mlp"]
    return {
        "networks": training.train_neural_networks(
            spark, data_dir, settings=settings
        ).toArrow(),
        "grid": training.train_model_grid(
            spark, data_dir, None, families, settings
        ).toArrow(),
    }


def test_training_is_independent_of_core_count_and_row_order(spark, data_dir, tmp_path):
    reversed_tables = {
        name: read_sample_table(data_dir, name)[::-1] for name in ALL_SOURCES
    }
    command = [
        sys.executable,
        "-m",
        __name__,
        write_tables(tmp_path, **reversed_tables),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    for name, baseline in trained(spark, data_dir).items():
        assert_same_rows(baseline, pq.read_table(tmp_path / name))


if __name__ == "__main__":
    session = start_session(
        {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "3"}
    )
    for result, table in trained(session, sys.argv[1]).items():
        pq.write_table(table, Path(sys.argv[1], result))
