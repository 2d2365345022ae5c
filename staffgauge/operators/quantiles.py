"""Exact order statistics for many series at once, without sorting or collecting their values.

Spark's exact ``percentile`` holds all distinct values of a group in one task. Here, each pass builds
a histogram with a bounded number of cells (bins) using map-side aggregation. Only the cells that
contain a target rank are collected, and the next pass subdivides them. Each pass narrows the search
about a thousandfold, so thousands of values take two passes and a trillion take four or five.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from staffgauge.functions.expressions import constant, aliased_columns, with_columns
from staffgauge.operators.joins import create_lookup_table

# The first pass needs no value range: it uses a fixed number of log-scale cells per power of two.
CELLS_PER_OCTAVE = 32
CELLS_PER_BRACKET = 1024
# A cell with at most this many values is split by distinct value, which resolves its ranks.
MAX_COLLECTED_VALUES = 16_384

# Shifts log2 of the smallest positive double above 0, so values of opposite sign never share a cell.
_OCTAVE_OFFSET = 1075

_CELL_AGGREGATES = {"size": "count(value)", "low": "min(value)", "high": "max(value)"}


class OrderStatistics(NamedTuple):
    """The non-null and null counts of a series, and its value at each requested rank."""

    count: int
    missing: int
    values: list[float | None]


def compute_order_statistics(
    df: DataFrame,
    rank_exprs: Sequence[str],
    max_collected: int = MAX_COLLECTED_VALUES,
    slack: float = 0.0,
) -> dict[int, OrderStatistics]:
    """Compute order statistics from rows with an integer ``series`` and a finite or null ``value``.

    Each rank is a zero-based SQL expression over ``series`` and that series' ``count`` and
    ``missing``; a null or out-of-range rank gives null. With ``slack``, a result's rank may be too
    low by less than that fraction of the series, which takes about two passes at any size.
    """
    cells = _find_initial_cells(df, rank_exprs)
    series_stats = {cell.series: cell for cell in cells}
    resolved = {}
    while True:
        brackets = []
        for cell in cells:
            within_tolerance = cell.size <= slack * series_stats[cell.series]["count"]
            endpoints = {cell.below: cell.low, cell.below + cell.size - 1: cell.high}
            if (
                within_tolerance
                or cell.low == cell.high
                or endpoints.keys() >= set(cell.inside)
            ):
                resolved |= {
                    (cell.series, rank): endpoints.get(rank, cell.low)
                    for rank in cell.inside
                }
            else:
                brackets.append(cell)
        if not brackets:
            break
        cells = _refine_cells(df, brackets, max_collected)
    return {
        series: OrderStatistics(
            stats["count"],
            stats.missing,
            [resolved.get((series, rank)) for rank in stats.ranks],
        )
        for series, stats in series_stats.items()
    }


def quantile_ranks(count_expr: str, quantile: float) -> list[str]:
    """Return SQL expressions for the floor and ceiling of ``quantile * (count_expr - 1)``."""
    return [
        f"{round_func}({quantile}D * ({count_expr} - 1))"
        for round_func in ("floor", "ceil")
    ]


def interpolate(lower: float, upper: float, count: int, quantile: float) -> float:
    """Linearly interpolate a quantile between the values at its :func:`quantile_ranks`."""
    return lower + (quantile * (count - 1)) % 1 * (upper - lower)


def _find_initial_cells(df: DataFrame, rank_exprs: Sequence[str]) -> list[Row]:
    """Collect the cells containing a target rank, plus each series' lowest so no series is lost."""
    log_expr = f"nvl(log2(abs(double(value))) + {_OCTAVE_OFFSET}, 0)"
    cell_columns = aliased_columns(
        cell=f"floor(signum(value) * {log_expr} * {CELLS_PER_OCTAVE})"
    )
    cells_df = df.groupBy("series", *cell_columns).agg(
        *aliased_columns(**_CELL_AGGREGATES, rows="count(*)")
    )
    cumulative_df = with_columns(
        cells_df,
        below=_count_below_expr("series"),
        count="sum(size) OVER (PARTITION BY series)",
        missing="sum(rows - size) OVER (PARTITION BY series)",
    )
    targets_df = with_columns(
        cumulative_df, ranks=f"cast(array({', '.join(rank_exprs)}) AS ARRAY<BIGINT>)"
    )
    return (
        _with_ranks_inside(targets_df).filter("size(inside) > 0 OR below = 0").collect()
    )


def _refine_cells(
    df: DataFrame, brackets: Sequence[Row], max_collected: int
) -> list[Row]:
    """Subdivide the given cells and collect the subcells that contain a target rank."""
    ranges = [
        {
            "series": cell.series,
            "bracket": index,
            "many": cell.size,
            "lo": cell.low,
            "hi": cell.high,
        }
        for index, cell in enumerate(brackets)
    ]
    joined_df = df.join(create_lookup_table(df.sparkSession, ranges), "series")
    # Halve before subtracting to avoid overflow on extreme values.
    half_width = "(hi / 2 - lo / 2)"
    split_by_value = f"many <= {max_collected} OR {half_width} = 0"
    cell_columns = aliased_columns(
        part=f"if({split_by_value}, 0, floor((value / 2 - lo / 2) / {half_width} * {CELLS_PER_BRACKET}))",
        single=f"if({split_by_value}, value, 0)",
    )
    grouped = joined_df.filter("value >= lo AND value <= hi").groupBy(
        "series", "bracket", *cell_columns
    )
    rank_offsets = constant([cell.below for cell in brackets], "ARRAY<BIGINT>")
    target_ranks = constant([cell.inside for cell in brackets], "ARRAY<ARRAY<BIGINT>>")
    cumulative_df = with_columns(
        grouped.agg(*aliased_columns(**_CELL_AGGREGATES)),
        below=f"{rank_offsets}[bracket] + {_count_below_expr('bracket')}",
        ranks=f"{target_ranks}[bracket]",
    )
    return _with_ranks_inside(cumulative_df).filter("size(inside) > 0").collect()


def _count_below_expr(partition_column: str) -> str:
    return f"sum(size) OVER (PARTITION BY {partition_column} ORDER BY low) - size"


def _with_ranks_inside(cells_df: DataFrame) -> DataFrame:
    return with_columns(
        cells_df, inside="filter(ranks, at -> at >= below AND at < below + size)"
    )
