"""Ingest CSV files and workbooks from provincial offices, with per-file charsets and layouts.

Spark's file readers require a single charset and column order per scan, so files are parsed into
cells inside tasks instead. Type casting and record validation use Spark expressions.
"""

import csv
import io
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from staffgauge.domain import DISTRICT_KEYS, STAFF_COLUMNS, YEARS, validate_choices
from staffgauge.functions.expressions import aliased_columns, is_in, with_columns
from staffgauge.functions.numbers import parse_decimal, parse_decimal_comma, parse_whole
from staffgauge.sources.csv_pieces import (
    CHUNK_COLUMNS,
    detect_charset,
    read_chunked_files,
    split_payloads,
)
from staffgauge.sources.tables import spread
from staffgauge.sources.workbooks import UnreadableWorkbookError, read_first_sheet

RECORDS_PER_BATCH = 10_000

# Maximum combined size of the files passed to a task at once. A larger file is passed alone.
BUNDLE_BYTES = 1 << 20

# Accepted headers for the province name, in priority order.
HEADER_ALIASES = {"il_adi": ("il_adi", "il", "İl", "IL")}


def as_text(cell: str) -> str:
    """Return the cell expression unchanged."""
    return cell


def as_year(cell: str) -> str:
    """Build an expression that parses the cell as a 32-bit integer, or null if invalid."""
    return f"try_cast({parse_whole(cell)} AS INT)"


# Each topic's columns after the two district keys, mapped to their parsers.
TOPICS = {
    "staff": {
        "il_adi": as_text,
        "ilce_adi": as_text,
        **dict.fromkeys(STAFF_COLUMNS, parse_decimal_comma),
    },
    "farmland": {"land_use": as_text, **{f"y{year}": parse_decimal for year in YEARS}},
    "population": {"yil": as_year, "gorunum_ad": as_text, "deger": parse_decimal},
}
WORKBOOK_TOPICS = frozenset({"population"})

_PARSED_SCHEMA = pa.schema(
    {
        "delivery_id": pa.int64(),
        "topic": pa.string(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us"),
        "outcome": pa.string(),
        "charset": pa.string(),
        "record_no": pa.int32(),
        "header": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "extra_cells": pa.int32(),
    }
)

Topics = Mapping[str, Mapping[str, Callable[[str], str]]]
Headers = Mapping[str, tuple[str, ...]]
Record = tuple[int, Mapping[int, str], int]


def read_deliveries(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Read the files in a folder as deliveries of one topic, using path hashes as IDs."""
    validate_choices("topic", [topic], TOPICS)
    files = read_chunked_files(spark, folder, is_csv=str(topic not in WORKBOOK_TOPICS))
    return files.select(
        *aliased_columns(
            delivery_id="xxhash64(path)",
            topic=f"'{topic}'",
            file_name="path",
            received_at="cast(modificationTime AS TIMESTAMP_NTZ)",
            payload="content",
        ),
        *CHUNK_COLUMNS,
    )


def repartition_deliveries(deliveries: DataFrame) -> DataFrame:
    """Distribute deliveries across all tasks and split large CSV files into chunks."""
    return split_payloads(
        spread(deliveries), is_csv=f"NOT {is_in('topic', WORKBOOK_TOPICS)}"
    )


def parse_deliveries(
    deliveries: DataFrame, topics: Topics = TOPICS, aliases: Headers = HEADER_ALIASES
) -> DataFrame:
    """Return one row per file, with its ``outcome``, and one per record, with its ``record_no``.

    ``reason`` is set for rejected records and files and is null otherwise. A chunked file produces
    the same rows as an unsplit one.
    """
    chunk_columns = [column for column in CHUNK_COLUMNS if column in deliveries.columns]
    files = deliveries.select(*_PARSED_SCHEMA.names[:4], "payload", *chunk_columns)
    headers_by_topic = {
        topic: {
            column: aliases.get(column, (column,))
            for column in (*DISTRICT_KEYS, *columns)
        }
        for topic, columns in topics.items()
    }
    schema = from_arrow_schema(_PARSED_SCHEMA, prefer_timestamp_ntz=True)
    input_cols = files.columns

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _parse_batches(
            headers_by_topic, (batch.select(input_cols) for batch in batches)
        )

    unsplit_files = files.where("charset IS NULL") if chunk_columns else files
    rows = _group_into_bundles(unsplit_files).applyInArrow(parse_batches, schema)
    if chunk_columns:
        # Chunks of large files are already distributed across partitions, so skip the shuffle.
        rows = rows.union(
            files.where("charset IS NOT NULL").mapInArrow(parse_batches, schema)
        )
    keyed = with_columns(
        rows, il_kod=parse_whole("cells[0]"), ilce_kod=parse_whole("cells[1]")
    )
    return with_columns(
        keyed,
        reason="""CASE
            WHEN record_no IS NULL THEN if(outcome = 'unreadable', 'unreadable file', NULL)
            WHEN extra_cells > 0 THEN 'too many cells'
            WHEN extra_cells < 0 THEN 'too few cells'
            WHEN il_kod IS NULL OR ilce_kod IS NULL THEN 'no valid key'
        END""",
    )


def select_accepted_records(
    parsed: DataFrame, topic: str, *extra_cols: str, topics: Topics = TOPICS
) -> DataFrame:
    """Return a topic's accepted records as typed columns, plus any ``extra_cols`` of ``parsed``.

    The ``header`` column lists which of the topic's columns are present in the source file.
    """
    casts = {
        column: parse(f"cells[{index}]")
        for index, (column, parse) in enumerate(
            topics[topic].items(), start=len(DISTRICT_KEYS)
        )
    }
    records = parsed.where(
        f"topic = '{topic}' AND record_no IS NOT NULL AND reason IS NULL"
    )
    return records.select(
        "delivery_id",
        "record_no",
        *DISTRICT_KEYS,
        *aliased_columns(**casts),
        *extra_cols,
    )


def rejections(parsed: DataFrame) -> DataFrame:
    """Rejected records and unreadable files, with the reason for each."""
    rejected = parsed.where("reason IS NOT NULL")
    return rejected.select(
        "delivery_id", "topic", "file_name", "record_no", "reason", "cells"
    )


def intake_log(parsed: DataFrame) -> DataFrame:
    """Return each delivery's outcome and its accepted and rejected record counts."""
    return parsed.groupBy("delivery_id", "topic").agg(
        *aliased_columns(
            outcome="max(outcome)",
            charset="max(charset)",
            accepted="count_if(record_no IS NOT NULL AND reason IS NULL)",
            rejected="count_if(record_no IS NOT NULL AND reason IS NOT NULL)",
        )
    )


def _group_into_bundles(files: DataFrame) -> GroupedData:
    """Group files by size bucket and by ID ranges sized to fit within ``BUNDLE_BYTES``.

    By default, Spark would send each worker batches holding tens of megabytes of files.
    """
    size = "shiftleft(1L, length(bin(nvl(length(payload), 0))))"
    ids_per_bundle = f"greatest(1L, {BUNDLE_BYTES} DIV {size})"
    keyed = with_columns(
        files, size_class=size, id_range=f"delivery_id DIV {ids_per_bundle}"
    )
    return keyed.groupBy("size_class", "id_range")


def _parse_batches(
    headers_by_topic: Mapping[str, Headers], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    rows = (
        row
        for file in files
        for row in _parse_file(file, headers_by_topic.get(file["topic"]))
    )
    while batch_rows := list(islice(rows, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _PARSED_SCHEMA)


def _parse_file(file: dict, columns: Headers | None) -> Iterator[dict]:
    """Parse a file or chunk. The outcome row is emitted only if ``records_before`` is null."""
    payload = file.pop("payload")
    offset = file.pop("records_before", None)
    is_workbook = file["topic"] in WORKBOOK_TOPICS
    charset = file.pop("charset", None)
    if not columns or not payload:
        if offset is None:
            yield {**file, "outcome": "empty" if columns else "ignored"}
        return
    charset = None if is_workbook else charset or detect_charset(payload)
    try:
        header, records = (
            _parse_sheet(payload) if is_workbook else _parse_csv(payload, charset)
        )
    except UnreadableWorkbookError:
        yield {**file, "outcome": "unreadable"}
        return
    if offset is None:
        yield {**file, "outcome": "loaded", "charset": charset}
    indices = {
        column: _find_column_index(aliases, header)
        for column, aliases in columns.items()
    }
    file["header"] = [column for column, index in indices.items() if index is not None]
    for row_number, cells, extra_cells in records:
        record_no = row_number + (offset or 0)
        selected_cells = [cells.get(index) or None for index in indices.values()]
        yield {
            **file,
            "record_no": record_no,
            "cells": selected_cells,
            "extra_cells": extra_cells,
        }


def _find_column_index(
    aliases: tuple[str, ...], header: Mapping[int, str]
) -> int | None:
    return next(
        (i for alias in aliases for i, name in header.items() if name == alias), None
    )


def _parse_csv(
    payload: bytes, charset: str
) -> tuple[Mapping[int, str], Iterator[Record]]:
    text = payload.decode("utf-8-sig" if charset == "utf-8" else charset, "replace")
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    rows = (
        dict(enumerate(cells))
        for cells in csv.reader(io.StringIO(text, newline=""))
        if cells
    )
    header = next(rows, {})
    numbered = enumerate(rows, start=1)
    return header, (
        (row_number, cells, len(cells) - len(header)) for row_number, cells in numbered
    )


def _parse_sheet(payload: bytes) -> tuple[Mapping[int, str], Iterator[Record]]:
    rows = read_first_sheet(payload)
    first_row = dict(islice(rows, 1))
    header = first_row.pop(1, {})
    return header, (
        (row_number, cells, 0) for row_number, cells in chain(first_row.items(), rows)
    )
