"""Tests that an incremental refresh of workload totals reads only files not yet merged."""

import os
from datetime import datetime

import pyarrow.parquet as pq

from staffgauge.plans import intake
from tests.support import make_raw_table, tuples


def write_bookings(path, *bookings):
    keys = {"il_kod": 1, "ilce_kod": 2, "profession": "gida"}
    rows = (
        dict(keys, islem_adeti=n, received_at=datetime(2024, *month_day))
        for n, *month_day in bookings
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_raw_table("workload", rows), path)


def corrupt_file(path):
    """Zero out a file, preserving its size and mtime so only a read detects the corruption."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def run_refresh(spark, data_dir):
    totals_df = intake.refresh_workload_totals(
        spark, str(data_dir), str(data_dir / "out")
    )
    [row] = tuples(totals_df.select("work_count", "previous_count"))
    return row


def test_merged_files_are_not_reread_for_late_arriving_bookings(spark, tmp_path):
    first_path, second_path = (
        tmp_path / f"workload.parquet/day={n}/a [{n}].parquet" for n in (1, 2)
    )
    write_bookings(first_path, (1, 3, 1), (10, 12, 5))
    assert run_refresh(spark, tmp_path) == (11, 1)
    corrupt_file(first_path)
    write_bookings(second_path, (100, 1, 1), (1000, 12, 5), (10_000, 12, 9))
    write_bookings(second_path.with_name("empty.parquet"))
    assert run_refresh(spark, tmp_path) == (11_111, 11)
    corrupt_file(second_path)
    assert run_refresh(spark, tmp_path) == (11_111, 11)


def test_compacted_file_is_read_once_without_double_counting(spark, tmp_path):
    first_path, second_path = (
        tmp_path / f"workload.parquet/{name}.parquet" for name in "ab"
    )
    write_bookings(first_path, (1, 3, 1))
    write_bookings(second_path, (10, 12, 5))
    assert run_refresh(spark, tmp_path) == (11, 1)
    write_bookings(first_path, (1, 3, 1), (10, 12, 5))
    write_bookings(second_path)
    assert run_refresh(spark, tmp_path) == (11, 1)
    corrupt_file(first_path)
    write_bookings(second_path, (100, 2, 2))
    assert run_refresh(spark, tmp_path) == (111, 11)
