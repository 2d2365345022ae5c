"""Import CSV and workbook exports into the raw Parquet tables that all jobs read."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import DISTRICT_KEYS, NAME_COLUMNS, STAFF_COLUMNS, YEARS
from staffgauge.functions.expressions import aliased_columns, is_in, with_columns
from staffgauge.functions.numbers import parse_decimal, parse_whole
from staffgauge.operators.joins import prepare_lookup_join
from staffgauge.operators.ranking import top_n_per_group
from staffgauge.session import run_concurrently
from staffgauge.sources.csv_pieces import CHUNK_COLUMNS, read_chunked_files
from staffgauge.sources.datasets import write_parquet
from staffgauge.sources.deliveries import (
    WORKBOOK_TOPICS,
    select_accepted_records,
    as_text,
    as_year,
    parse_deliveries,
    repartition_deliveries,
)
from staffgauge.sources.tables import read_table, spread
from staffgauge.storage import materialize, resolve_output_folder, qualify_path


def _parse_timestamp(cell: str) -> str:
    matches_format = rf"{cell} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\z'"
    return f"if({matches_format}, try_cast({cell} AS TIMESTAMP_NTZ), NULL)"


def _yearly_parsers(kind: str, years: tuple[int, ...] = YEARS) -> dict:
    return {kind: as_text, **{f"y{year}": parse_decimal for year in years}}


# Column parsers for each exported table, excluding the two district keys.
EXPORT_PARSERS = {
    "staff": dict.fromkeys((*NAME_COLUMNS, *STAFF_COLUMNS), as_text),
    "district_areas": {"merkez_ilce_mi": as_text, "yuzolcum": parse_decimal},
    "population": {"yil": as_year, "gorunum_ad": as_text, "deger": parse_decimal},
    "farmland": _yearly_parsers("land_use"),
    "production": _yearly_parsers("crop", YEARS[1:]),
    "livestock": _yearly_parsers("species"),
    "inspections": {"denetim_sayisi": parse_whole},
    "workload": {
        **dict.fromkeys(("islem_adeti", "islem_suresi"), parse_whole),
        "worked_at": _parse_timestamp,
        "remark": as_text,
    },
}

_RECORD_KEYS = ["export_id", "record_no"]
_BOOKING_COLUMNS = (
    "profession",
    "islem_adeti",
    "islem_suresi",
    "worked_at",
    "received_at",
    "remark",
)
_ALL_COLUMNS = (
    *("table_name", *_RECORD_KEYS, *DISTRICT_KEYS),
    *(
        *EXPORT_PARSERS["staff"],
        *EXPORT_PARSERS["district_areas"],
        *EXPORT_PARSERS["population"],
    ),
    *(
        "land_use",
        "crop",
        *EXPORT_PARSERS["livestock"],
        *EXPORT_PARSERS["inspections"],
        *_BOOKING_COLUMNS,
    ),
)


def import_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import exported files into the eight source tables and return the union of their records.

    Files come from the ``exports`` table, or from ``folder`` if given. The expected names are
    ``<table>.csv``, except for ``population.xlsx`` and ``workload_<profession>.csv``; each may be a
    file or a folder of files. Encoding and column order can vary by file. Staff records are
    deduplicated by district, keeping the latest received. Rejected and superseded records go to
    ``quarantine/records``. Empty, unreadable and unrecognized files are listed in
    ``quarantine/files``.
    """
    output_dir = resolve_output_folder(spark, output_dir, "tables")
    exports_df = (
        _read_export_files(spark, folder)
        if folder
        else read_table(spark, data_dir, "exports")
    )
    deliveries_df = exports_df.withColumnsRenamed(
        {"export_id": "delivery_id", "table_name": "topic"}
    )
    files_df = (
        spread(deliveries_df) if folder else repartition_deliveries(deliveries_df)
    )
    parsed_df = materialize(parse_deliveries(files_df, EXPORT_PARSERS, aliases={}))

    def select_accepted(table: str, *extra_columns: str) -> DataFrame:
        records_df = select_accepted_records(
            parsed_df, table, *extra_columns, topics=EXPORT_PARSERS
        )
        return records_df.withColumnRenamed("delivery_id", "export_id")

    tables = {table: select_accepted(table) for table in EXPORT_PARSERS}
    newest_first = "received_at DESC, export_id DESC, record_no DESC"
    latest_df = top_n_per_group(
        select_accepted("staff", "received_at"), ["ilce_kod"], newest_first, 1
    )
    superseded_df = tables["staff"].join(latest_df, _RECORD_KEYS, "left_anti")
    professions_df = prepare_lookup_join(
        exports_df.select("export_id", "profession").distinct()
    )
    bookings_df = select_accepted("workload", "received_at").join(
        professions_df, "export_id"
    )
    tables["staff"] = latest_df.drop("received_at", "rank_no")
    tables["workload"] = bookings_df.select(
        *_RECORD_KEYS, *DISTRICT_KEYS, *_BOOKING_COLUMNS
    )

    outputs = {
        f"{table}.parquet": df.drop(*_RECORD_KEYS) for table, df in tables.items()
    }
    outputs |= _build_quarantine_tables(parsed_df, superseded_df)
    writes = (
        partial(write_parquet, df, f"{output_dir}/{path}")
        for path, df in outputs.items()
    )
    run_concurrently(spark, writes)
    tagged_dfs = (
        with_columns(df, table_name=f"'{table}'") for table, df in tables.items()
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, tagged_dfs).select(*_ALL_COLUMNS)


def _build_quarantine_tables(
    parsed_df: DataFrame, superseded_df: DataFrame
) -> dict[str, DataFrame]:
    df = parsed_df.withColumnsRenamed(
        {"delivery_id": "export_id", "topic": "table_name"}
    )
    rejected_df = df.filter("record_no IS NOT NULL AND reason IS NOT NULL")
    duplicates_df = superseded_df.selectExpr("'staff'", *_RECORD_KEYS, "'superseded'")
    skipped_df = df.filter("outcome != 'loaded'").replace(
        "ignored", "unrecognized", "outcome"
    )
    return {
        "quarantine/records": rejected_df.select(
            "table_name", *_RECORD_KEYS, "reason"
        ).union(duplicates_df),
        "quarantine/files": skipped_df.select(
            "export_id", "table_name", "file_name", "outcome"
        ),
    }


def _read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files as ``exports`` rows, deriving table names from the folder's top-level entries."""
    depth = len(list(filter(None, qualify_path(spark, folder).split("/"))))
    name_expr = (
        f"regexp_replace(get(split(path, '/+'), {depth}), r'[.](csv|xlsx)$', '')"
    )
    files_df = read_chunked_files(
        spark, folder, is_csv=f"NOT {is_in(name_expr, WORKBOOK_TOPICS)}"
    )
    return files_df.select(
        *aliased_columns(
            export_id="xxhash64(path)",
            table_name=f"regexp_replace({name_expr}, '^workload_.*', 'workload')",
            profession=f"nullif(regexp_extract({name_expr}, '^workload_(.*)', 1), '')",
            file_name="path",
            received_at="cast(modificationTime AS TIMESTAMP_NTZ)",
            payload="content",
        ),
        *CHUNK_COLUMNS,
    )
