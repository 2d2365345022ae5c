"""Helpers for writing streams to stored tables and awaiting query termination."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staffgauge.sources.stored_table import StoredTable


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch size and trigger interval for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, a job processes all available data and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def build_table_writer(stream_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Build a writer that upserts changed rows if the table has keys and appends otherwise."""
    mode = "update" if table.keys else "append"
    return for_each_batch(stream_df, partial(store_batch, table), table.path, mode)


def store_batch(table: StoredTable, batch: DataFrame, number: int) -> None:
    """Write a micro-batch idempotently, since it may be replayed after a restart."""
    if not table.write(batch, number):
        # A skipped batch must still be executed for the streaming state to advance.
        batch.write.format("noop").mode("overwrite").save()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    path: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` per micro-batch and checkpoints next to ``path``."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(handler)
    return writer.option("checkpointLocation", f"{path}_progress")


def run(settings: TriggerSettings, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_stream_to_table(
    stream_df: DataFrame,
    table: StoredTable,
    settings: TriggerSettings,
    *extra_writers: DataStreamWriter,
) -> DataFrame:
    """Run a stream into a table and return its contents, which are empty until the first batch."""
    run(settings, build_table_writer(stream_df, table), *extra_writers)
    return table.read(if_missing=stream_df.schema)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late a duplicate arrives.

    Streaming deduplication happens only after the shuffle, so a hot key would overload one task.
    To limit this skew, rows are first deduplicated within each Arrow batch, which needs no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
