"""Streaming workload and population aggregations that tolerate out-of-order records."""

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import DISTRICT_KEYS
from staffgauge.functions.expressions import with_columns
from staffgauge.operators.totals import (
    HAS_KEYS,
    IS_VALID_WORKLOAD,
    get_latest_adult_population,
    work_totals,
)
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import stream_table
from staffgauge.storage import resolve_output_folder
from staffgauge.streaming.runner import (
    TriggerSettings,
    build_table_writer,
    run_stream_to_table,
)


def stream_workload_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Aggregate workload per district. Invalid records are quarantined in ``uncounted_work``."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    table = StoredTable(spark, f"{folder}/work_totals", ["profession", *DISTRICT_KEYS])
    quarantine_table = StoredTable(spark, f"{folder}/uncounted_work")
    workload_df = stream_table(spark, data_dir, "workload", pace.files_per_batch)
    totals_df = work_totals(
        workload_df, entries="count(*)", last_received_at="max(received_at)"
    )
    invalid_df = with_columns(
        workload_df.filter(f"NOT nvl({IS_VALID_WORKLOAD}, false)"),
        reason=f"if({HAS_KEYS}, 'unknown profession', 'no valid key')",
    )
    return run_stream_to_table(
        totals_df, table, pace, build_table_writer(invalid_df, quarantine_table)
    )


def stream_monthly_workload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Aggregate workload by province and event-time month. Late records update the month worked."""
    group_keys = ["il_kod", "month_start"]
    folder = resolve_output_folder(spark, output_dir, "stream")
    table = StoredTable(spark, f"{folder}/monthly_work", ["profession", *group_keys])
    workload_df = stream_table(spark, data_dir, "workload", pace.files_per_batch)
    dated_df = with_columns(
        workload_df.filter("worked_at IS NOT NULL"),
        month_start="trunc(date(worked_at), 'MONTH')",
    )
    late_count_expr = "count_if(trunc(date(received_at), 'MONTH') > month_start)"
    return run_stream_to_table(
        work_totals(
            dated_df, group_keys, entries="count(*)", late_entries=late_count_expr
        ),
        table,
        pace,
    )


def stream_latest_population(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Upsert each district's latest adult population. An older year never replaces a newer one."""
    folder = resolve_output_folder(spark, output_dir, "stream")
    table = StoredTable(spark, f"{folder}/latest_population", DISTRICT_KEYS)
    population_df = stream_table(spark, data_dir, "population", pace.files_per_batch)
    return run_stream_to_table(get_latest_adult_population(population_df), table, pace)
