"""Test helpers for building small tables, running DuckDB queries and comparing results."""

import functools
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffgauge.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def frame(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``"a INT, b STRING"``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_raw_table(name, records):
    """Build an Arrow table from dicts using the named raw schema. Omitted columns are null."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def write_tables(folder, like=None, **tables):
    """Write Arrow tables to ``folder`` as Parquet and symlink the rest from ``like``, if given.

    A table passed as ``None`` becomes an empty directory.
    """
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if tables.get(name) is not None:
            pq.write_table(tables[name], path)
        elif name in tables:
            path.mkdir()
        elif like:
            path.symlink_to(Path(like, path.name))
    return str(folder)


def read_sample_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


@functools.cache
def duck(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def evaluate(spark, expression, data_type, values):
    """Evaluate a SQL expression with each value as column ``x``, preserving input order."""
    df = frame(spark, f"place INT, x {data_type}", enumerate(values))
    return [value for _, value in sorted(df.selectExpr("place", expression).collect())]


def tuples(rows):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def read_json(*path_parts):
    return json.loads(Path(*path_parts).read_text(encoding="utf-8"))


def r2(observed, predicted):
    return 1 - np.mean(np.square(observed - predicted)) / np.var(observed)


def executed_plan(rows):
    """Run the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables have equal columns and rows, in any row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            c: right[c] for c in left if not _is_close(left[c], right[c], tolerance)
        }
        assert not mismatches, f"Expected {mismatches} in {left}"


def _sorted_rows(table):
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    nested_cols = [
        field.name for field in table.schema if pa.types.is_nested(field.type)
    ]
    exact_cols = [
        name for name in table.column_names if name not in float_cols + nested_cols
    ]
    return table.sort_by(
        [(name, "ascending") for name in exact_cols + float_cols]
    ).to_pylist()


def _is_close(left, right, tolerance):
    if type(left) is not type(right):
        return False
    if isinstance(left, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(left, list):
        return all(
            _is_close(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
    return left == right
