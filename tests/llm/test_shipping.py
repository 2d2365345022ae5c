"""Test that jobs run when the package is only available on the driver.

Workers inherit their working directory and import path from the session, so this file also serves
as the driver script and is run in a subprocess.
"""

import os
import subprocess
import sys
from pathlib import Path


def test_jobs_run_without_package_on_workers(tiny_dir, tmp_path):
    command = [sys.executable, __file__, tiny_dir]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)


def run_all_jobs(data_dir):
    # This stub shadows any installed copy of the package on the workers.
    Path("staffgauge.py").write_text("raise ImportError('not installed here')")
    sys.path.insert(0, str(Path(__file__).parents[2]))
    import corpus_pipeline
    from staffgauge import cli
    from staffgauge.llm import jobs
    from staffgauge.session import start_session

    def can_import(_):
        try:
            __import__("staffgauge")
        except ImportError:
            return False
        return True

    spark = start_session(
        {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}
    )
    assert spark.sparkContext.parallelize([0], 1).map(can_import).collect() == [False]
    for job in (*cli.discover_jobs([jobs]).values(), corpus_pipeline.run):
        assert job(spark, data_dir).toArrow().num_rows > 0


if __name__ == "__main__":
    run_all_jobs(sys.argv[1])
