"""Ingest file deliveries from provincial offices and merge them into the stored tables.

Deliveries are read from the ``deliveries`` table, or from the files in ``folder`` if given.
Rejected records and unreadable files never fail a job; they go to ``quarantine`` with a reason.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staffgauge.operators import merges
from staffgauge.operators.totals import aggregate_delivered_yearly_totals
from staffgauge.session import run_concurrently
from staffgauge.sources.datasets import write_parquet
from staffgauge.sources.deliveries import (
    select_accepted_records,
    read_deliveries,
    parse_deliveries,
    rejections,
    repartition_deliveries,
)
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import read_table, spread
from staffgauge.storage import materialize, resolve_output_folder

FIRST_LOAD_UNTIL = "2024-12-01T00:00:00"


def read_staff_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse delivered staff files with mixed encodings and layouts into one typed table."""
    return select_accepted_records(
        load_topic_deliveries(spark, "staff", data_dir, output_dir, folder), "staff"
    )


def read_population_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Parse the first sheet of every delivered population workbook into one typed table."""
    parsed_df = load_topic_deliveries(spark, "population", data_dir, output_dir, folder)
    return select_accepted_records(parsed_df, "population").withColumnRenamed(
        "record_no", "sheet_row"
    )


def read_farmland_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Aggregate farmland by delivery and district over the years present in each file."""
    parsed_df = load_topic_deliveries(spark, "farmland", data_dir, output_dir, folder)
    return aggregate_delivered_yearly_totals(
        select_accepted_records(parsed_df, "farmland", "header")
    )


def delivery_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record or file that was not loaded, with the reason to report to its sender."""
    files_df = repartition_deliveries(read_table(spark, data_dir, "deliveries"))
    return rejections(parse_deliveries(files_df)).drop("cells")


def merge_staff_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert delivered staff corrections into the stored register, creating it on the first run."""
    output_dir = resolve_output_folder(spark, output_dir, "register")
    register = StoredTable(spark, f"{output_dir}/register", merges.ROW_KEYS)

    def initialize_register() -> None:
        register.write(
            merges.build_initial_register(read_table(spark, data_dir, "staff")),
            number=0,
        )

    _, parsed_df = run_concurrently(
        spark,
        [
            initialize_register,
            lambda: load_topic_deliveries(spark, "staff", data_dir, output_dir, folder),
        ],
    )
    records_df = select_accepted_records(parsed_df, "staff", "received_at", "header")
    register.write(merges.compute_staff_upserts(register.read(), records_df))
    return register.read().drop("received_at", "record_no")


def refresh_workload_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_until: str = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Incrementally merge new bookings into the stored totals without reaggregating the history.

    The first run does an initial load of bookings received before ``first_load_until``, then merges
    the rest. Later runs read only new files. ``previous_count`` and ``outcome`` show how the last
    merge affected each row.
    """
    folder = resolve_output_folder(spark, output_dir, "workload")
    table = StoredTable(spark, f"{folder}/workload_totals", merges.ROW_KEYS)
    if table.manifest() is None:
        merges.merge_workload(
            table, data_dir, until=datetime.fromisoformat(first_load_until)
        )
    merges.merge_workload(table, data_dir)
    return merges.read_merged_workload(table)


def load_topic_deliveries(
    spark: SparkSession,
    topic: str,
    data_dir: str,
    output_dir: str | None,
    folder: str | None = None,
) -> DataFrame:
    """Parse the topic's files once, materialize the result and quarantine any rejections."""
    if folder:
        files_df = spread(read_deliveries(spark, folder, topic))
    else:
        files_df = repartition_deliveries(
            read_table(spark, data_dir, "deliveries").filter(f"topic = '{topic}'")
        )
    parsed_df = materialize(parse_deliveries(files_df))
    quarantine_path = (
        f"{resolve_output_folder(spark, output_dir, 'intake')}/quarantine/{topic}"
    )
    write_parquet(rejections(parsed_df), quarantine_path)
    return parsed_df
