"""Streaming results match batch results regardless of arrival order, batch size or restarts."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staffgauge.plans import features_sql, intake, training
from staffgauge.sources.deliveries import intake_log, parse_deliveries
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import read_table, stream_table
from staffgauge.streaming import (
    answers,
    arrivals,
    monitoring,
    monitoring_sql,
    totals,
    totals_sql,
)
from staffgauge.streaming.runner import TriggerSettings, deduplicate_stream
from tests.support import (
    assert_same_rows,
    duck,
    make_raw_table,
    read_sample_table,
    tuples,
    write_tables,
)


class Inbox:
    """Streaming test harness that feeds one source table file by file and reads the job's output."""

    def __init__(self, spark, folder, like, table):
        self.spark = spark
        self.data_dir = write_tables(folder / "raw", like, **{table: None})
        self.files = folder / "raw" / f"{table}.parquet"
        self.output = folder / "out"

    def receive(self, rows):
        pq.write_table(rows, self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def run(self, job):
        return job(
            self.spark,
            self.data_dir,
            str(self.output),
            TriggerSettings(files_per_batch=1),
        )

    def stored(self, table):
        return StoredTable(self.spark, str(self.output / table)).read()

    def forget_last_commit(self):
        """Simulate a crash after the last micro-batch is written but before its checkpoint commit."""
        for commits_dir in self.output.glob("*_progress/commits"):
            last_commit = max(commits_dir.glob("[0-9]*"))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()

    def run_in_parts(self, job, rows):
        """Stream the rows in random order as three files, simulating a crash after the second."""
        permutation = np.random.default_rng(10).permutation(len(rows))
        *initial_batches, final_batch = (
            rows.take(indices) for indices in np.array_split(permutation, 3)
        )
        for batch in initial_batches:
            self.receive(batch)
        self.run(job)
        self.forget_last_commit()
        self.receive(final_batch)
        return self.run(job)


@pytest.fixture
def inbox(spark, tiny_dir, tmp_path):
    return lambda table: Inbox(spark, tmp_path, tiny_dir, table)


@pytest.mark.parametrize(
    ("job", "table", "copies", "sql"),
    [
        (
            totals.stream_workload_totals,
            "workload",
            1,
            totals_sql.CURRENT_WORKLOAD_TOTALS,
        ),
        (totals.stream_monthly_workload, "workload", 1, totals_sql.MONTHLY_WORKLOAD),
        (
            totals.stream_latest_population,
            "population",
            2,
            features_sql.LATEST_ADULT_POPULATION,
        ),
        (monitoring.stream_status_board, "estimates", 2, monitoring_sql.STATUS_BOARD),
        (monitoring.stream_model_metrics, "estimates", 2, monitoring_sql.MODEL_METRICS),
        (monitoring.stream_best_models, "run_files", 1, monitoring_sql.BEST_MODELS),
    ],
    ids=["workload", "months", "population", "statuses", "metrics", "best models"],
)
def test_stream_matches_reference_sql(inbox, tiny_dir, job, table, copies, sql):
    rows = pa.concat_tables([read_sample_table(tiny_dir, table)] * copies)
    assert_same_rows(inbox(table).run_in_parts(job, rows), duck(tiny_dir, sql))


def test_invalid_workload_records_are_quarantined(spark, tiny_dir, tmp_path):
    total_df = (
        totals.stream_workload_totals(spark, tiny_dir, str(tmp_path))
        .groupBy()
        .sum("entries")
    )
    quarantined_df = StoredTable(spark, str(tmp_path / "uncounted_work")).read()
    assert (
        quarantined_df.count()
        == len(read_sample_table(tiny_dir, "workload")) - total_df.first()[0]
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "unknown profession",
        "no valid key",
    }


def test_stream_without_input_files_returns_empty_table(inbox):
    assert inbox("population").run(totals.stream_latest_population).count() == 0


def test_overwritten_result_file_retracts_best_model(inbox):
    harness = inbox("run_files")

    def ingest_and_get_best_models(*files):
        """Ingest synthetic result files and return the best models. A lone brace simulates truncation."""
        records = (
            {
                "file_id": day,
                "study_id": 1,
                "file_name": f"gida_{model}_test_results.json",
                "written_at": datetime(2024, 1, day),
                "json_text": text,
            }
            for model, day, text in files
        )
        harness.receive(make_raw_table("run_files", records))
        assert_same_rows(
            harness.run(monitoring.stream_best_models), harness.stored("best_models")
        )
        return tuples(harness.stored("best_models").select("model_name", "file_id"))

    assert ingest_and_get_best_models(
        ("resnet", 2, '{"r2": -1}'), ("mlp", 3, '{"r2": -1}')
    ) == [("mlp", 3)]
    assert ingest_and_get_best_models(
        ("mlp", 4, "{"), ("resnet", 1, '{"r2": 0.9}')
    ) == [("resnet", 2)]
    assert ingest_and_get_best_models(("resnet", 5, '{"r2": NaN}')) == []


def make_estimate(estimate_id, district, observed, predicted, day=1):
    model = {"profession": "gida", "model_name": "mlp", "model_version": 1}
    values = {
        "observed": observed,
        "predicted": predicted,
        "scored_at": datetime(2024, 1, day),
    }
    return {
        "estimate_id": estimate_id,
        "il_kod": 1,
        "ilce_kod": district,
        **model,
        **values,
    }


def test_persisted_status_board_is_updated_after_each_batch(spark, tmp_path):
    staff = [{"il_kod": 1, "ilce_kod": code, "gida_muhendisi": "5"} for code in (1, 2)]
    staff_dir = write_tables(
        tmp_path / "register", staff=make_raw_table("staff", staff)
    )
    harness = Inbox(spark, tmp_path, staff_dir, "estimates")

    def ingest_and_read_state(*estimates):
        harness.receive(make_raw_table("estimates", estimates))
        harness.run(monitoring.stream_status_board)
        statuses_df = harness.stored("district_statuses").filter("profession = 'gida'")
        [board_row] = (
            harness.stored("status_board").filter("profession = 'gida'").collect()
        )
        return [row[-1] for row in tuples(statuses_df)], board_row[2:]

    assert ingest_and_read_state(make_estimate(1, 1, 0, 9, 5)) == (
        ["norm_eksigi", "belirsiz"],
        (0, 1, 0, 1, -4),
    )
    # The staff table is only needed for the first run.
    (tmp_path / "raw/staff.parquet").unlink()
    next_batch = (
        make_estimate(2, 1, 0, 2, 6),
        make_estimate(3, 1, 0, 5, 4),
        make_estimate(4, 3, 0, 5),
    )
    assert ingest_and_read_state(*next_batch) == (
        ["norm_fazlasi", "belirsiz"],
        (0, 0, 1, 1, 3),
    )


def test_estimates_are_weighted_equally_and_deduplicated_once(spark, inbox):
    harness = inbox("estimates")
    duplicate = make_estimate(1, 1, 1, 4)
    harness.receive(make_raw_table("estimates", [duplicate] * 3))
    next_batch = [
        duplicate,
        make_estimate(2, 1, 4, 4),
        make_estimate(3, 1, 7, 7),
        make_estimate(4, 1, None, 1),
    ]
    harness.receive(make_raw_table("estimates", next_batch))
    [metrics] = harness.run(monitoring.stream_model_metrics).collect()
    assert metrics[3:] == pytest.approx((3, 1, 3**0.5, 0.5))
    deduplicated_df = deduplicate_stream(
        stream_table(spark, harness.data_dir, "estimates"), "estimate_id"
    )
    assert (
        deduplicated_df._jdf.queryExecution().analyzed().toString().count("Deduplicate")
        == 1
    )


def test_late_record_updates_its_event_time_month(inbox):
    harness = inbox("workload")
    end_of_march = datetime(2024, 3, 31, 23, 59)
    record = {"il_kod": 1, "ilce_kod": 1, "profession": "gida", "islem_adeti": 2}
    on_time = {**record, "worked_at": end_of_march, "received_at": end_of_march}
    harness.receive(
        make_raw_table("workload", [on_time, on_time, {**on_time, "ilce_kod": None}])
    )
    late = {**on_time, "ilce_kod": 2, "received_at": datetime(2025, 1, 1)}
    harness.receive(make_raw_table("workload", [late, {**late, "worked_at": None}]))
    march = datetime(2024, 3, 1).date()
    assert tuples(harness.run(totals.stream_monthly_workload)) == [
        ("gida", 1, march, 6, 0, 3, 1)
    ]


def test_each_delivery_is_ingested_exactly_once(spark, inbox, data_dir):
    harness = inbox("deliveries")
    log_df = harness.run_in_parts(
        arrivals.stream_file_intake, read_sample_table(data_dir, "deliveries")
    )
    assert_same_rows(
        log_df, intake_log(parse_deliveries(read_table(spark, data_dir, "deliveries")))
    )
    staff_table = StoredTable(spark, str(harness.output / "staff_records"))
    rejections_table = StoredTable(spark, str(harness.output / "rejections"))
    assert_same_rows(staff_table.read(), intake.read_staff_files(spark, data_dir))
    assert_same_rows(
        rejections_table.read().drop("cells"),
        intake.delivery_rejections(spark, data_dir),
    )


def test_each_request_is_processed_exactly_once(spark, inbox, tiny_dir):
    harness = inbox("norm_requests")
    requests = read_sample_table(tiny_dir, "norm_requests")
    responses_df = harness.run_in_parts(
        answers.stream_requested_norms, pa.concat_tables([requests] * 2)
    )
    assert responses_df.count() == len(requests["request_id"].unique())
    batch_df = training.predict_requested_norms(
        spark, tiny_dir, model_dir=f"{harness.output}/models"
    )
    scored_df = responses_df.filter("outcome = 'scored'").drop(
        "requested_at", "outcome"
    )
    assert_same_rows(scored_df, batch_df.drop("features_given"))
