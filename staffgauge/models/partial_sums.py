"""Tree aggregation of fixed-size arrays computed per partition."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staffgauge.functions.expressions import with_columns

# Maximum number of partial sums per array that any task or the driver has to merge.
FAN_IN = 32

_SCHEMA = "name STRING, source BIGINT, kind STRING, content BINARY"

Summands = Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[str, np.ndarray]]]
ShardSummands = Callable[[int, pa.Table], Iterable[tuple[str, np.ndarray]]]


def sum_by_name(
    rows: DataFrame, summands: Summands, fan_in: int = FAN_IN
) -> dict[str, np.ndarray]:
    """Flatten the arrays that ``summands`` yields for each partition and sum them by name.

    Partial sums are merged by tree reduction, so the amount collected on the driver stays bounded.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_arrow_table(
            _sum_arrays(summands(batches)), TaskContext.get().partitionId()
        ).to_batches()

    partial_sums_df = rows.mapInArrow(sum_partition, _SCHEMA)
    return _tree_reduce(
        partial_sums_df, rows.rdd.getNumPartitions(), fan_in, collected=fan_in
    )


def sum_over_shards(
    rows: DataFrame,
    summands: Sequence[ShardSummands],
    shards: int,
    fan_in: int = FAN_IN,
    collected: int = FAN_IN,
) -> dict[str, np.ndarray]:
    """Like :func:`sum_by_name`, for bounded-size partitions where no ``shard`` spans partitions.

    Each function in ``summands`` runs in its own tasks, scheduled in the order given. It receives
    the shard ID (less than ``shards``) and all of the shard's rows at once. The reduction tree is
    keyed by shard ID, so batching and partitioning don't affect floating-point rounding. Executors
    merge each array's partial sums until at most ``collected`` remain.
    """
    partial_sums_df = reduce(
        DataFrame.union, (_compute_shard_sums(rows, fn) for fn in summands)
    )
    return _tree_reduce(partial_sums_df, shards, fan_in, min(collected, fan_in))


def _compute_shard_sums(rows: DataFrame, summands: ShardSummands) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            partition_table = pa.Table.from_batches(batches)
            for shard in partition_table["shard"].unique().to_pylist():
                shard_table = partition_table.filter(
                    pc.equal(partition_table["shard"], shard)
                )
                yield from _to_arrow_table(
                    _sum_arrays(summands(shard, shard_table)), shard
                ).to_batches()

    return rows.mapInArrow(sum_partition, _SCHEMA)


def _tree_reduce(
    partial_sums_df: DataFrame, num_sources: int, fan_in: int, collected: int
) -> dict[str, np.ndarray]:
    def merge_branch(branch: pa.Table) -> pa.Table:
        return _to_arrow_table(_merge_partial_sums(branch), branch["branch"][0].as_py())

    while num_sources > collected:
        num_sources = math.ceil(num_sources / fan_in)
        grouped = with_columns(partial_sums_df, branch=f"source DIV {fan_in}").groupBy(
            "name", "branch"
        )
        partial_sums_df = grouped.applyInArrow(merge_branch, _SCHEMA)
    return _merge_partial_sums(partial_sums_df.toArrow())


def _merge_partial_sums(partial_sums: pa.Table) -> dict[str, np.ndarray]:
    """Merge partial sums in ``source`` order to keep floating-point rounding deterministic."""
    rows = sorted(partial_sums.to_pylist(), key=itemgetter("source"))
    return _sum_arrays(
        (row["name"], np.frombuffer(row["content"], row["kind"])) for row in rows
    )


def _sum_arrays(arrays: Iterable[tuple[str, np.ndarray]]) -> dict[str, np.ndarray]:
    sums = {}
    for name, array in arrays:
        sums[name] = sums.get(name, 0.0) + np.ravel(array)
    return sums


def _to_arrow_table(sums: dict[str, np.ndarray], source_id: int) -> pa.Table:
    rows = [
        {
            "name": name,
            "source": source_id,
            "kind": array.dtype.str,
            "content": array.tobytes(),
        }
        for name, array in sums.items()
    ]
    return pa.Table.from_pylist(rows)
