"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from operator import call
from queue import SimpleQueue
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join for district totals if all partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs run the same query shapes repeatedly, so cache the generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of keys, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Remove unreferenced checkpoints from the shared checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. Every job also runs on any other session."""
    builder = SparkSession.builder.appName("staffgauge")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str | None = None
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per model) embedded in the plan as a local relation.

    If ``schema`` is given, only its columns are kept and missing fields become null.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema)) if schema else None
    return spark.createDataFrame(pa.Table.from_pylist(list(records), arrow_schema))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently to use idle cores, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def iter_completed(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> Iterator[Result]:
    """Yield results of concurrent jobs as they complete. Raise any failure once all have finished."""
    return interleave_results(spark, (map(call, [job]) for job in jobs))


def interleave_results(
    spark: SparkSession, sources: Iterable[Iterator[Result]]
) -> Iterator[Result]:
    """Like :func:`iter_completed`, but for jobs that each yield multiple results over time."""
    result_queue, sentinel = SimpleQueue(), object()

    def enqueue_results(source: Iterator[Result]) -> None:
        for result in source:
            result_queue.put(result)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(enqueue_results), source)
            for source in sources
        ]
        for future in futures:
            future.add_done_callback(lambda _: result_queue.put(sentinel))
        for _ in futures:
            yield from iter(result_queue.get, sentinel)
    for future in futures:
        future.result()
