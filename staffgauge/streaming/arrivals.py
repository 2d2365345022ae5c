"""Streaming ingestion of delivered files."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from staffgauge.session import run_concurrently
from staffgauge.sources.deliveries import (
    TOPICS,
    select_accepted_records,
    intake_log,
    parse_deliveries,
    rejections,
    repartition_deliveries,
)
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import stream_table
from staffgauge.storage import resolve_output_folder
from staffgauge.streaming.runner import TriggerSettings, for_each_batch, run


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Ingest each delivery exactly once and return the log of delivery outcomes.

    Accepted records are appended to ``<topic>_records`` and all rejections to ``rejections``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream")

    @cache
    def get_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{folder}/{name}")

    log_table = get_table("intake_log")

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        parsed = parse_deliveries(repartition_deliveries(deliveries)).persist()
        outputs = {
            f"{topic}_records": select_accepted_records(parsed, topic)
            for topic in TOPICS
        }
        writes = (
            partial(get_table(name).write, rows, batch_id)
            for name, rows in outputs.items()
        )
        # The first write populates the cache. Write the log last so it is never ahead of the data.
        # On restart the batch is replayed, and tables that already committed it skip the write.
        try:
            get_table("rejections").write(rejections(parsed), batch_id)
            run_concurrently(spark, writes)
            log_table.write(intake_log(parsed), batch_id)
        finally:
            parsed.unpersist()

    delivery_stream = stream_table(spark, data_dir, "deliveries", pace.files_per_batch)
    run(pace, for_each_batch(delivery_stream, process_batch, log_table.path))
    return log_table.read(
        if_missing=intake_log(parse_deliveries(delivery_stream)).schema
    )
