"""Helpers for adding columns without name collisions and joining narrow tables to the corpus."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from staffgauge.storage import materialize

# Assumes a few numeric columns per row, giving a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any with the same name."""
    temp_col = temp_column_name()
    struct_df = rows.withColumn(temp_col, struct_col)
    fields = {
        field: struct_df[temp_col][field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``count`` is small. Otherwise joins shuffle."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def prepare_for_join(rows: DataFrame) -> DataFrame:
    """Materialize and count a narrow table before joining it to a larger one.

    A small table is broadcast to avoid shuffling the larger one. Otherwise, materializing still
    lets adaptive query execution split skewed keys, which it cannot do when joining an aggregate.
    """
    materialized_df = materialize(rows)
    return broadcast_if_small(materialized_df, materialized_df.count())
