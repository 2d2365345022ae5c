"""Top-N, pagination and row numbering without sorting a whole table or group in one task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from staffgauge.operators.joins import create_lookup_table
from staffgauge.session import run_concurrently
from staffgauge.storage import materialize

# Spark evaluates OFFSET and LIMIT by passing every row up to the end of the page through one task.
MAX_ROWS_TO_SKIP = 100_000

# ``monotonically_increasing_id`` stores a row's position within its partition in the low bits.
_POSITION_BITS = 33


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_no``.

    For limits up to 1000, Spark applies the group limit on the map side before the shuffle.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{rank_expr} AS rank_no").filter(f"rank_no <= {limit}")


def mark_best(rows: DataFrame, group_by: Sequence[str], order_by: str) -> DataFrame:
    """Add ``is_best``, true for the first row of each group. Meant for tables of models or runs."""
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_by)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{rank_expr} = 1 AS is_best")


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str | Column], within: str | None = None
) -> tuple[DataFrame, Counter]:
    """Return the rows with a one-based ``row_no``, and their counts. ``order_by`` must have no ties.

    Rows are range-partitioned and sorted, then offset by the sizes of the preceding partitions.
    ``within`` names a low-cardinality column, such as profession, and numbering restarts for each
    of its values. The counts are keyed by those values, or by ``""`` if it is omitted.
    """
    order_by = [within, *order_by] if within else list(order_by)
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    keyed_df = materialized_df.selectExpr(
        "*",
        f"shiftright(_id, {_POSITION_BITS}) AS _range",
        f"{within or repr('')} AS _series",
    )
    partition_stats = (
        keyed_df.groupBy("_range", "_series").agg(F.min("_id"), count("*")).collect()
    )
    counts, offsets = Counter(), []
    for partition_id, series, first_id, size in sorted(partition_stats):
        offsets.append(
            {
                "_range": partition_id,
                "_series": series,
                "_shift": counts[series] + 1 - first_id,
            }
        )
        counts[series] += size
    schema = "_range BIGINT, _series STRING, _shift BIGINT"
    numbered_df = keyed_df.join(
        create_lookup_table(rows.sparkSession, offsets, schema), ["_range", "_series"]
    )
    return numbered_df.selectExpr(*rows.columns, "_id + _shift AS row_no"), counts


def paginate(
    rows: DataFrame, keys: Sequence[str], limit: int, offset: int, total: str
) -> DataFrame:
    """Return one page of rows, ordered by the integer ``keys``.

    ``row_no`` is prepended, and the overall row count is appended in the column named by ``total``.
    The page's keys are fetched first, which lets Spark prune joins that only add columns. The full
    rows are then computed for those keys only.
    """
    spark = rows.sparkSession
    keys_df = rows.select(*keys)

    def collect_page_keys() -> list[Row]:
        if offset <= MAX_ROWS_TO_SKIP:
            return keys_df.orderBy(*keys).offset(offset).limit(limit).collect()
        numbered_df, _ = add_row_numbers(keys_df, keys)
        page_keys_df = numbered_df.filter(
            f"row_no BETWEEN {offset + 1} AND {offset + limit}"
        )
        return sorted(page_keys_df.drop("row_no").collect())

    page_keys, total_count = run_concurrently(spark, [collect_page_keys, keys_df.count])
    numbered_keys = [
        {**row.asDict(), "row_no": row_no}
        for row_no, row in enumerate(page_keys, offset + 1)
    ]
    schema = ", ".join(f"{column} BIGINT" for column in (*keys, "row_no"))
    key_filters = (
        f"{key} IN ({', '.join(str(row[key]) for row in page_keys) or 'NULL'})"
        for key in keys
    )
    page_df = rows.filter(" AND ".join(key_filters)).join(
        create_lookup_table(spark, numbered_keys, schema), list(keys)
    )
    result_df = page_df.selectExpr(
        "row_no", *rows.columns, f"{total_count}L AS {total}"
    )
    return result_df.orderBy("row_no").limit(limit)
