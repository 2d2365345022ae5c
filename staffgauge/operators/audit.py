"""Referential integrity checks of the raw tables' join keys against the district register."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from staffgauge.domain import DISTRICT_KEYS
from staffgauge.functions.expressions import aliased_columns, string_array, with_columns
from staffgauge.operators.totals import HAS_KEYS


def audit_join_keys(staff_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with row counts by match status and district coverage metrics."""
    key_dfs = (
        df.selectExpr(f"'{name}' AS table_name", *DISTRICT_KEYS)
        for name, df in tables.items()
    )
    # Pre-aggregate to avoid join skew: a hot district key or the null key becomes a single row.
    key_counts_df = (
        reduce(DataFrame.union, key_dfs).groupBy("table_name", *DISTRICT_KEYS).count()
    )
    register_df = staff_df.selectExpr("ilce_kod", "il_kod AS listed_under")
    match_flags_df = with_columns(
        key_counts_df.join(register_df, "ilce_kod", "left"),
        has_keys=HAS_KEYS,
        matched="coalesce(il_kod = listed_under, false)",
    )
    metric_exprs = {
        "row_count": "sum(count)",
        "null_key_rows": "sum(count) FILTER (WHERE NOT has_keys)",
        "unknown_rows": "sum(count) FILTER (WHERE has_keys AND NOT matched)",
        "wrong_province_rows": "sum(count) FILTER (WHERE il_kod != listed_under)",
        "matched_rows": "sum(count) FILTER (WHERE matched)",
        "districts_covered": "count_if(matched)",
        "districts_repeated": "count_if(matched AND count > 1)",
        "max_rows_per_district": "max(count) FILTER (WHERE matched)",
    }
    metrics_df = match_flags_df.groupBy("table_name").agg(
        *aliased_columns(**metric_exprs)
    )
    # Empty tables produce no group in the aggregation above but still need an output row.
    all_tables_df = staff_df.agg(*aliased_columns(districts="count(*)")).selectExpr(
        f"explode({string_array(tables)}) AS table_name", "districts"
    )
    *count_cols, repeated_col, max_rows_col = metric_exprs
    missing_expr = "districts - districts_covered AS districts_missing"
    audit_df = all_tables_df.join(metrics_df, "table_name", "left").na.fill(0)
    return audit_df.selectExpr(
        "table_name", *count_cols, missing_expr, repeated_col, max_rows_col
    )
