"""Helpers for joining a table with unique keys to a table with heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from staffgauge.functions.expressions import aliased_columns
from staffgauge.session import create_local_dataframe
from staffgauge.storage import materialize

MAX_BROADCAST_ROWS = 100_000
HOT_KEY_ROW_THRESHOLD = 1000


def create_lookup_table(
    spark: SparkSession, records: Sequence[Mapping], schema: str | None = None
) -> DataFrame:
    """Create a broadcast lookup table from a few records, such as one per feature or partition."""
    return broadcast(create_local_dataframe(spark, records, schema))


def prepare_lookup_join(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow aggregate for joining back to its skewed source.

    Up to ``max_rows`` it is broadcast to avoid shuffling the source. Above that, materializing it
    lets adaptive query execution (AQE) split hot keys, which it cannot do against an aggregate.
    """
    observation = Observation()
    materialized_df = materialize(
        lookup_df.observe(observation, *aliased_columns(rows="count(*)"))
    )
    if observation.get["rows"] > max_rows:
        return materialized_df
    # limit(0) tells the optimizer that the table is empty, so it can prune it and its joins.
    return (
        broadcast(materialized_df)
        if observation.get["rows"]
        else materialized_df.limit(0)
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any join key has enough rows to need skew handling."""
    return (
        not df.groupBy(*keys)
        .count()
        .filter(f"count > {HOT_KEY_ROW_THRESHOLD}")
        .isEmpty()
    )


def left_join_skewed(
    unique_df: DataFrame, skewed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``skewed_df``, in which most keys have one row but any key may be hot.

    AQE cannot split a hot key on the right side of a left join, so single-row keys are joined as
    an aggregate, and the remaining keys go through an inner join, which AQE can split.
    """
    value_columns = ", ".join(
        column for column in skewed_df.columns if column not in keys
    )
    summary_df = skewed_df.groupBy(*keys).agg(
        *aliased_columns(_rows="count(*)", _one=f"max(struct({value_columns}))")
    )
    joined_df = materialize(unique_df.join(summary_df, list(keys), "left"))
    single_row_df = joined_df.filter("nvl(_rows, 0) <= 1").selectExpr(
        *unique_df.columns, "_one.*"
    )
    multi_row_df = (
        joined_df.filter("_rows > 1").drop("_rows", "_one").join(skewed_df, list(keys))
    )
    return single_row_df.unionByName(multi_row_df)
