"""I/O for published datasets: CSV for people and spreadsheets, JSON Lines and Parquet."""

import csv
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import from_csv

from staffgauge.functions.expressions import literal, aliased_columns, with_columns
from staffgauge.sources import csv_pieces
from staffgauge.storage import check_safe_to_overwrite

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Splitting a multiline CSV file across tasks takes an extra pass, which files this size don't need.
ROWS_PER_CSV_FILE = 500_000

# Maximum bytes one task reads from a file, even if other files keep the cluster fully utilized.
MAX_TASK_BYTES = 512 << 20

_CSV_FORMAT = {"header": True, "quote": '"', "escape": '"'}

# Spark cannot decode Windows-1254. Read as Latin-1, which maps every byte to one character, and
# then translate the non-ASCII range.
_BYTE_CHARSET = "iso-8859-1"
_NON_ASCII_BYTES = bytes(range(0x80, 0x100))

# Matches a non-empty record. The last quote may be unclosed in a truncated file.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


class _CsvMetadata(NamedTuple):
    """A CSV dataset's header, whether any header ends in CRLF, and its max and total file bytes."""

    header: list[str]
    any_crlf: bool
    largest: int
    total: int


def write_csv(rows: DataFrame, path: str, *, byte_order_mark: bool = False) -> None:
    """Overwrite the dataset at ``path`` as UTF-8 CSV with a header, preserving text exactly.

    With ``byte_order_mark``, every file starts with a BOM so that spreadsheets detect UTF-8.
    """
    if byte_order_mark:
        rows = rows.withColumnRenamed(
            rows.columns[0], BYTE_ORDER_MARK + rows.columns[0]
        )
    _overwrite_writer(rows, path).options(
        **_CSV_FORMAT,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read the columns of ``column_types`` present in the header. Raise if file headers differ.

    Files may be UTF-8, with or without a byte order mark, or Windows-1254, which is assumed for
    every record that isn't valid UTF-8. Empty fields and malformed numbers become null. With
    ``keep_empty_text``, a quoted empty field becomes an empty string instead.

    Records end in LF, and CRLF is also accepted if the file's header uses it. Files large enough to
    cause straggler tasks are split at record boundaries and read in parallel, giving the same rows.
    """
    # The parser substitutes this sentinel for unquoted empty fields. No Latin-1 text can equal it.
    options = {**_CSV_FORMAT, "nullValue": "\N{EMPTY SET}" if keep_empty_text else ""}
    header, any_crlf, max_file_bytes, total_bytes = _inspect_csv_files(spark, path)
    schema = ", ".join(
        f"`{name}` {column_types.get(name, 'string')}" for name in header
    )
    reader = spark.read.options(
        **options, multiLine=True, lineSep="\n", encoding=_BYTE_CHARSET
    )
    df = reader.csv(path, schema)
    bytes_per_task = total_bytes // spark.sparkContext.defaultParallelism
    # Once Spark's reader expects CRLF, it silently merges records that end in LF.
    split_threshold = (
        0
        if any_crlf
        else min(max(2 * bytes_per_task, csv_pieces.MAX_UNSPLIT_BYTES), MAX_TASK_BYTES)
    )
    if max_file_bytes > split_threshold:
        chunked_df = _read_csv_in_chunks(spark, path, split_threshold, schema, options)
        df = df.filter(f"_metadata.file_size <= {split_threshold}").union(chunked_df)
    df = df.selectExpr(*(name for name in column_types if name in header))

    string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
    raw_exprs = {
        column: f"string(encode({column}, '{_BYTE_CHARSET}'))" for column in string_cols
    }
    is_utf8 = f"is_valid_utf8(concat_ws(' ', {', '.join(raw_exprs.values())}))"
    latin1_chars = literal(_NON_ASCII_BYTES.decode(_BYTE_CHARSET))
    cp1254_chars = literal(_NON_ASCII_BYTES.decode("windows-1254", "replace"))
    decode_exprs = {
        c: f"if({is_utf8}, {raw_exprs[c]}, translate({c}, {latin1_chars}, {cp1254_chars}))"
        for c in raw_exprs
    }
    return with_columns(df, **decode_exprs)


def _read_csv_in_chunks(
    spark: SparkSession, path: str, split_threshold: int, schema: str, options: Mapping
) -> DataFrame:
    """Read files over ``split_threshold`` bytes in chunks, with the same parser as unsplit files."""
    lines_df = spark.read.text(path, lineSep="\n").filter(
        f"_metadata.file_size > {split_threshold}"
    )
    files_df = (
        spark.read.format("binaryFile").load(path).filter(f"length > {split_threshold}")
    )
    chunks_df = csv_pieces.assemble_record_chunks(
        lines_df, files_df.select("length"), csv_pieces.SPARK_CSV
    )
    explode_expr = f"explode(regexp_extract_all(decode(records, '{_BYTE_CHARSET}'), {literal(_RECORD_PATTERN)}, 0))"
    data_chunks_df = chunks_df.filter("record_no > 0").selectExpr(
        "records", "endswith(header, X'0D0A') AS crlf"
    )
    strip_cr_expr = r"if(crlf AND endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    records_df = (
        data_chunks_df.selectExpr("crlf", f"{explode_expr} AS line")
        .selectExpr(strip_cr_expr)
        .filter("record != ''")
    )
    return records_df.select(from_csv("record", schema, options).alias("row")).select(
        "row.*"
    )


def _inspect_csv_files(spark: SparkSession, path: str) -> _CsvMetadata:
    """Collect CSV metadata and validate that all files have the same header.

    Spark maps fields by position, so a file with a different order would silently swap columns.
    """
    lines_df = spark.read.text(path, lineSep="\n")
    first_split_df = lines_df.filter("_metadata.file_block_start = 0 AND value != ''")
    headers_df = first_split_df.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).agg(
        *aliased_columns(line=r"binary(first(value) FILTER (WHERE value != '\r'))"),
        *aliased_columns(crlf=r"endswith(first(value), '\r')"),
    )
    agg_cols = aliased_columns(
        file="min(file_path)", largest="max(file_size)", total="sum(file_size)"
    )
    header_groups = headers_df.groupBy("line", "crlf").agg(*agg_cols).collect()
    path_by_header = {}
    for group in (group for group in header_groups if group.line):
        header_line = group.line.removeprefix(BYTE_ORDER_MARK.encode()).decode(
            _BYTE_CHARSET
        )
        path_by_header[tuple(next(csv.reader([header_line])))] = group.file
    if len(path_by_header) > 1:
        raise ValueError(
            "The headers of {} and {} differ".format(*sorted(path_by_header.values()))
        )
    if not path_by_header:
        raise ValueError(f"No file at {path} has a header")
    sizes = max(group.largest for group in header_groups), sum(
        group.total for group in header_groups
    )
    return _CsvMetadata(
        list(*path_by_header), any(group.crlf for group in header_groups), *sizes
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Overwrite the dataset at ``path`` as UTF-8 JSON Lines, including null fields."""
    _overwrite_writer(rows, path).json(path, ignoreNullFields=False)


def write_parquet(
    rows: DataFrame, path: str, folder_per: str | Sequence[str] | None = None
) -> None:
    """Overwrite the dataset at ``path`` as Parquet, optionally partitioned by ``folder_per``."""
    _overwrite_writer(rows, path).parquet(path, partitionBy=folder_per)


def _overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    check_safe_to_overwrite(rows.sparkSession, path)
    return rows.write.mode("overwrite")
