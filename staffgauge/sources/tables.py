"""Read the raw Parquet tables and validate them against their declared schemas."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import JOIN_KEYS, STAFF_COLUMNS, YEARS
from staffgauge.session import run_concurrently

_KEYS = {"il_kod": "bigint", "ilce_kod": "bigint"}
_YEARS = {f"y{year}": "double" for year in YEARS}
_STAFF = dict.fromkeys(STAFF_COLUMNS, "string")

# Columns used by the jobs. Any other columns in a table are never read.
SCHEMAS = {
    "staff": {**_KEYS, "il_adi": "string", "ilce_adi": "string", **_STAFF},
    "district_areas": {**_KEYS, "merkez_ilce_mi": "string", "yuzolcum": "double"},
    "population": {**_KEYS, "yil": "int", "gorunum_ad": "string", "deger": "double"},
    "farmland": {**_KEYS, **_YEARS},
    "production": {**_KEYS, **_YEARS},
    "livestock": {**_KEYS, **_YEARS},
    "inspections": {**_KEYS, "denetim_sayisi": "bigint"},
    "workload": {
        **_KEYS,
        "profession": "string",
        "islem_adeti": "bigint",
        "islem_suresi": "bigint",
        "worked_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "remark": "string",
    },
    "estimates": {
        "estimate_id": "bigint",
        **_KEYS,
        "place_label": "string",
        "profession": "string",
        "model_name": "string",
        "model_version": "int",
        "observed": "double",
        "predicted": "double",
        "scored_at": "timestamp_ntz",
    },
    "run_files": {
        "file_id": "bigint",
        "study_id": "bigint",
        "file_name": "string",
        "written_at": "timestamp_ntz",
        "json_text": "string",
    },
    "deliveries": {
        "delivery_id": "bigint",
        "topic": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "payload": "binary",
    },
    "exports": {
        "export_id": "bigint",
        "table_name": "string",
        "profession": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "payload": "binary",
    },
    "norm_requests": {
        "request_id": "bigint",
        "profession": "string",
        "features": "array<struct<feature:string,amount:double>>",
        "requested_at": "timestamp_ntz",
    },
}

# Source tables for the features shared by all professions, and for the full feature set.
COMMON_SOURCES = (
    "staff",
    "district_areas",
    "population",
    "farmland",
    "livestock",
    "inspections",
)
ALL_SOURCES = (*COMMON_SOURCES, "production", "workload")

# Columns that may be missing from a table, in which case anything derived from them is omitted.
OPTIONAL_COLUMNS = frozenset({*_YEARS, *_STAFF, "remark"})

# Source types that are accepted and cast to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint", "bigint"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an incompatible type."""


def conform_to_schema(df: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Validate and cast ``df`` to the schema of ``table``, also selecting ``extra_exprs``."""
    actual_types = dict(df.dtypes)
    select_exprs, errors = [], []
    for column, expected_type in SCHEMAS[table].items():
        if column not in actual_types:
            if column not in OPTIONAL_COLUMNS:
                errors.append(f"has no column {column}")
        elif actual_types[column] == expected_type:
            select_exprs.append(column)
        elif actual_types[column] in _COMPATIBLE_TYPES.get(expected_type, ()):
            select_exprs.append(f"cast({column} AS {expected_type}) AS {column}")
        else:
            errors.append(
                f"stores {column} as {actual_types[column]} instead of {expected_type}"
            )
    if errors:
        raise SchemaError(f"Table {table} {' and '.join(errors)}")
    return df.selectExpr(*select_exprs, *extra_exprs)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be one file or a folder of files."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files concurrently."""
    reads = (partial(read_table, spark, data_dir, table) for table in tables)
    return dict(zip(tables, run_concurrently(spark, reads)))


def read_sources(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = ALL_SOURCES
) -> dict[str, DataFrame]:
    """Read the raw feature source tables, with ``staff`` partitioned across all cores."""
    tables = read_tables(spark, data_dir, *sources)
    return {**tables, "staff": spread(tables["staff"], *JOIN_KEYS)}


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming reader rejects a single-file path, but a glob can match a file or a folder.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )
