"""Split large CSV files into record-aligned chunks so that tasks can read them in parallel.

A line break only ends a record outside quotes, and a task that starts mid-file cannot know whether
it is inside a quoted field. Each chunk is therefore scanned speculatively for both states (Ge et
al., SIGMOD 2019). A sequential pass over the small scan results then resolves each chunk's actual
state and record numbers. Only the record at each chunk boundary is shuffled.
"""

import codecs
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from staffgauge.functions.expressions import (
    aliased_columns,
    record,
    explode_structs,
    with_columns,
)
from staffgauge.operators.joins import prepare_lookup_join
from staffgauge.storage import escape_glob, materialize

# Files up to this size are read whole. Larger files are read in chunks of about a quarter of it.
MAX_UNSPLIT_BYTES = 16 << 20

CHUNK_COLUMNS = ("charset", "records_before")


class Dialect(NamedTuple):
    """Regexes for a ``record`` with any leading empty lines, and its ``rest`` from inside quotes."""

    record: re.Pattern
    rest: re.Pattern

    @classmethod
    def ending_at(cls, terminators: bytes, empty_line: bytes) -> "Dialect":
        """Build a dialect for the given record ``terminators``. Quotes only open at a field's start."""
        quoted_rest = rb'(?:[^"]++|"")*+"'
        field = rb'(?:"%s|(?!"))[^,%s]*+' % (quoted_rest, terminators)
        remaining_fields = rb"(?:,%s)*+[%s]" % (field, terminators)
        full_record = rb"(?:%s)*+%s%s" % (empty_line, field, remaining_fields)
        return cls(
            re.compile(full_record),
            re.compile(rb"%s[^,%s]*+%s" % (quoted_rest, terminators, remaining_fields)),
        )


# A bare carriage return ends a record in Python's csv module, but Spark's reader treats it as data.
PYTHON_CSV = Dialect.ending_at(rb"\r\n", empty_line=rb"[\r\n]")
SPARK_CSV = Dialect.ending_at(rb"\n", empty_line=rb"\r?\n")


class _ChunkScan(NamedTuple):
    """A chunk's first and last record end offsets, record count, and whether it ends inside quotes."""

    head: int
    tail: int
    records_ended: int
    is_open: int


_FILE_ID_EXPR = "xxhash64(_metadata.file_path)"
_CHUNK_KEYS = ["file", "split", "number"]
_SCANNED_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_CHUNK_KEYS, pa.int64()),
        "content": pa.binary(),
        "is_utf8": pa.bool_(),
        "scans": pa.list_(pa.list_(pa.int64())),
    }
)
_CHUNK_OFFSET_SCHEMA = """
    file BIGINT, split BIGINT, number BIGINT, head BIGINT, tail BIGINT, size BIGINT,
    first_no BIGINT, last_no BIGINT, charset STRING, mark BINARY
"""


def detect_charset(content: bytes) -> str:
    """Return UTF-8 if the bytes are valid UTF-8, otherwise Windows-1254 (Turkish)."""
    try:
        content.decode()
    except UnicodeDecodeError:
        return "windows-1254"
    return "utf-8"


def read_chunked_files(
    spark: SparkSession, folder: str, is_csv: str = "true"
) -> DataFrame:
    """Recursively read the ``path``, ``modificationTime`` and ``content`` of a folder's files.

    A large file whose path satisfies ``is_csv`` is split into several rows, each with the whole
    file's ``charset``. One row holds only the header. The others hold the header plus complete
    records, with their record offset in ``records_before``. Both columns are null for unsplit files.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    is_large = f"length > {MAX_UNSPLIT_BYTES}"
    null_cols = aliased_columns(charset="string(NULL)", records_before="bigint(NULL)")
    whole_files_df = files_df.select("path", "modificationTime", "content", *null_cols)
    large_files_df = files_df.where(is_large).select(
        "path", "modificationTime", "length"
    )
    large_files = large_files_df.selectExpr(
        "path", f"({is_csv}) IS TRUE AS cut"
    ).collect()
    if not any(file.cut for file in large_files):
        return whole_files_df

    def get_paths(should_split: bool) -> list[str]:
        return [
            escape_glob(file.path) for file in large_files if file.cut == should_split
        ]

    chunks_df = with_columns(
        assemble_record_chunks(
            spark.read.text(get_paths(True), lineSep="\n"), large_files_df, PYTHON_CSV
        ),
        content="if(record_no = 0, header, concat(header, records))",
        records_before="nullif(record_no, 0) - 1",
    )
    # Only a filter on length stops Spark from loading a file, so load the other large files by path.
    non_csv_df = (
        spark.read.format("binaryFile").load(get_paths(False)).select("*", *null_cols)
    )
    large_dfs = (
        df.select(whole_files_df.columns)
        for df in (_with_known_charset(chunks_df), non_csv_df)
    )
    return DataFrame.union(*large_dfs).union(whole_files_df.where(f"NOT {is_large}"))


def split_payloads(files_df: DataFrame, is_csv: str = "true") -> DataFrame:
    """Like :func:`read_chunked_files`, but for files stored in a table's ``payload`` column.

    A single task has to read each file, but it only locates record boundaries. The chunks are then
    rebalanced across all tasks for the more expensive field parsing.
    """
    should_split = f"(length(payload) > {MAX_UNSPLIT_BYTES} AND ({is_csv})) IS TRUE"
    whole_files_df = with_columns(
        files_df, charset="string(NULL)", records_before="bigint(NULL)"
    )
    split_batches = partial(_split_payload_batches, MAX_UNSPLIT_BYTES // 4)
    chunks_df = whole_files_df.where(should_split).mapInArrow(
        split_batches, whole_files_df.schema.toNullable()
    )
    return whole_files_df.where(f"NOT ({should_split})").union(
        _with_known_charset(chunks_df.hint("rebalance"))
    )


def _with_known_charset(chunks_df: DataFrame) -> DataFrame:
    """Make ``charset`` non-nullable so the optimizer skips chunking in queries for unsplit files."""
    return with_columns(chunks_df, charset="coalesce(charset, 'utf-8')")


def assemble_record_chunks(
    lines_df: DataFrame, files_df: DataFrame, dialect: Dialect
) -> DataFrame:
    """Assemble the lines in ``lines_df`` into chunks of complete ``records``.

    ``files_df`` is a binary scan of the same files with their ``length``. Each chunk has its columns
    plus ``charset``, ``header`` and the starting ``record_no``. Record 0 is the header.
    """
    files_df = prepare_lookup_join(files_df.selectExpr("*", f"{_FILE_ID_EXPR} AS file"))
    split_cols = aliased_columns(file=_FILE_ID_EXPR, split="_metadata.file_block_start")
    keyed_lines_df = lines_df.select(
        *split_cols, *aliased_columns(line="binary(value)")
    )
    scan_batches = partial(_scan_chunks, dialect, MAX_UNSPLIT_BYTES // 4)
    # Materialize so that each file is read once and both passes see the same chunks.
    scanned_df = materialize(
        keyed_lines_df.mapInArrow(
            scan_batches, from_arrow_schema(_SCANNED_CHUNK_SCHEMA)
        )
    )
    stats_df = with_columns(scanned_df, size="length(content)").drop("content")
    stats_by_file = stats_df.join(files_df.select("file", "length"), "file").groupBy(
        "file"
    )
    indexed_df = scanned_df.join(
        prepare_lookup_join(
            stats_by_file.applyInArrow(_compute_chunk_offsets, _CHUNK_OFFSET_SCHEMA)
        ),
        _CHUNK_KEYS,
    )

    def slice_content(start: str, end: str) -> str:
        return (
            f"substring(content, int({start}) + 1, int(least({end}, size) - {start}))"
        )

    fragments_expr = explode_structs(
        record(record_no=record_no_col, part=slice_content(*span))
        for record_no_col, span in (
            ("first_no", ("0", "head")),
            ("last_no", ("tail", "size")),
        )
    )
    sorted_fragments = "sort_array(collect_list(struct(split, number, part)))"
    agg_cols = aliased_columns(
        records=f"aggregate({sorted_fragments}, X'', (bytes, next) -> concat(bytes, next.part))"
    )
    group_keys = ["file", "charset", "mark", "record_no"]
    boundary_df = materialize(
        indexed_df.selectExpr("*", fragments_expr).groupBy(group_keys).agg(*agg_cols)
    )
    interior_df = with_columns(
        indexed_df, record_no="first_no + 1", records=slice_content("head", "tail")
    )
    headers_df = boundary_df.where("record_no = 0").selectExpr(
        "file", "concat(mark, records) AS header"
    )
    chunks_df = boundary_df.union(
        interior_df.where("tail > head").select(boundary_df.columns)
    )
    return chunks_df.join(prepare_lookup_join(headers_df), "file").join(
        files_df, "file"
    )


def _split_payload_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            [file] = batch.slice(row_index, 1).to_pylist()
            file["charset"] = detect_charset(file["payload"])
            for records_before, content in _iter_chunks_with_header(
                file["payload"], file["charset"], size
            ):
                chunk = {**file, "payload": content, "records_before": records_before}
                yield pa.RecordBatch.from_pylist([chunk], batch.schema)


def _iter_chunks_with_header(
    payload: bytes, charset: str, size: int
) -> Iterator[tuple[int | None, bytes]]:
    """Yield ``(records_before, content)`` for the header, then for each header-prefixed chunk."""
    has_bom = charset == "utf-8" and payload.startswith(codecs.BOM_UTF8)
    header_match = PYTHON_CSV.record.match(payload, has_bom * len(codecs.BOM_UTF8))
    end_offsets = _iter_record_ends(header_match, PYTHON_CSV)
    start = next(end_offsets, len(payload))
    records_before = 0
    header = payload[:start]
    yield None, header
    for record_no, end in enumerate(end_offsets, start=1):
        if end - start >= size:
            yield records_before, header + payload[start:end]
            start, records_before = end, record_no
    if start < len(payload):
        yield records_before, header + payload[start:]


def _iter_record_ends(match: re.Match | None, dialect: Dialect) -> Iterator[int]:
    while match:
        yield match.end()
        match = dialect.record.match(match.string, match.end())


def _scan_chunks(
    dialect: Dialect, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for split_key, split_rows in groupby(rows, itemgetter(0, 1)):
        for chunk_no, content in enumerate(
            _concat_lines(map(itemgetter(2), split_rows), size)
        ):
            scans = [
                _scan_chunk(content, dialect, starts_in_quotes)
                for starts_in_quotes in (False, True)
            ]
            chunk = (
                *split_key,
                chunk_no,
                content,
                detect_charset(content) == "utf-8",
                scans,
            )
            yield pa.record_batch([[value] for value in chunk], _SCANNED_CHUNK_SCHEMA)


def _concat_lines(lines: Iterator[bytes], size: int) -> Iterator[bytes]:
    buffer = bytearray()
    for line in lines:
        buffer += line + b"\n"
        if len(buffer) >= size:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _scan_chunk(content: bytes, dialect: Dialect, starts_in_quotes: bool) -> _ChunkScan:
    first_pattern = dialect.rest if starts_in_quotes else dialect.record
    end_offsets = list(_iter_record_ends(first_pattern.match(content), dialect))
    if not end_offsets:
        ends_in_quotes = starts_in_quotes or content.strip(b"\r\n") != b""
        return _ChunkScan(len(content), len(content), 0, int(ends_in_quotes))
    return _ChunkScan(
        end_offsets[0],
        end_offsets[-1],
        len(end_offsets),
        int(content[end_offsets[-1] :].strip(b"\r\n") != b""),
    )


def _compute_chunk_offsets(file: pa.Table) -> pa.Table:
    """Resolve the offsets and record numbers of one file's chunks in order. The header is record 0."""
    chunks = sorted(file.to_pylist(), key=itemgetter(*_CHUNK_KEYS))
    offset_rows = []
    total_records = 0
    in_quotes = 0
    # Reading by line drops the byte order mark and adds a trailing newline if the file lacks one.
    size_delta = sum(chunk["size"] for chunk in chunks) - chunks[0]["length"]
    bom = codecs.BOM_UTF8 if size_delta < 0 else b""
    chunks[-1]["size"] -= size_delta + len(bom)
    charset = "utf-8" if all(chunk["is_utf8"] for chunk in chunks) else "windows-1254"
    for chunk in chunks:
        head, tail, record_count, in_quotes = chunk["scans"][in_quotes]
        record_range = {
            "first_no": total_records,
            "last_no": (total_records := total_records + record_count),
        }
        offsets = {"head": head, "tail": tail, "size": chunk["size"], **record_range}
        offset_rows.append(
            {
                **{k: chunk[k] for k in _CHUNK_KEYS},
                **offsets,
                "charset": charset,
                "mark": bom,
            }
        )
    return pa.Table.from_pylist(offset_rows)
