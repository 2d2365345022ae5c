"""Store token ids in seekable Zstandard files, with random access to individual documents.

A store is a directory of shards, range-partitioned by ascending ``doc_id``. Each shard contains
one frame per document with its token ids as little-endian unsigned integers, followed by an index
frame of document ids as signed 64-bit integers, and then the seek table. A Parquet table lists the
shards. ``manifest.json`` points to that table and is written last to commit the store. Tasks use
PyArrow file systems, so the directory can be on a mounted volume, HDFS, S3 or similar.
"""

import math
import re
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from staffgauge.functions.expressions import aliased_columns
from staffgauge.llm import seekable
from staffgauge.llm.batches import (
    sizes_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    to_list_array,
    records,
)
from staffgauge.storage import (
    exists,
    materialize,
    qualify_path,
    read_document,
    write_document,
)

MANIFEST = "manifest.json"

# Maximum number of doc_id ranges, each written by one task. Boundaries are estimated from a few
# sampled ids per range.
MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 16
_BATCH_TOKENS = 1 << 21

_SHARD_STAT_COLUMNS = ("range", "part", "first_id", "last_id", "documents", "tokens")


def write_token_store(
    tokens: DataFrame,
    folder: str,
    id_bytes: int = 4,
    shard_documents: int = 32_768,
    shard_bytes: int = 256 << 20,
    level: int = 3,
) -> None:
    """Write the ``ids`` of each ``doc_id`` to a new store. A committed store is never overwritten.

    Each task handles about ``shard_documents`` documents, or more once there are ``MAX_RANGES``
    tasks. It streams them to a file and rolls over to a new one after about ``shard_bytes``.

    Documents are compressed before sorting, so only compressed frames are shuffled. Task retries
    are idempotent, and a shard is renamed to its final path only after it is fully written.

    Null lists are stored as empty. Rows with a null ``doc_id`` can't be looked up and are dropped;
    rows with a duplicate ``doc_id`` are all stored. A token id that doesn't fit in ``id_bytes``
    raises an error. Each document is one frame regardless of length. Other columns are ignored,
    and empty input produces a valid store with no shards.
    """
    spark = tokens.sparkSession
    if id_bytes not in (2, 4):
        raise ValueError("An id takes 2 or 4 bytes")
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a token store")
    store_uri = qualify_path(spark, folder)
    rows = tokens.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "ids"
    )
    boundaries = _compute_range_boundaries(rows, shard_documents)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, slices in groupby(
            _split_batches_by_shard(batches, shard_bytes), itemgetter(0)
        ):
            doc_ids, sizes = _write_shard(
                _shard_path(store_uri, *shard), map(itemgetter(1), slices)
            )
            stats = *shard, doc_ids[0], doc_ids[-1], len(sizes), sizes.sum() // id_bytes
            yield pa.record_batch([[stat] for stat in stats], _SHARD_STAT_COLUMNS)

    compressed = rows.select(
        "doc_id",
        _range_id_column(boundaries),
        _compressed_frame_column(id_bytes, level).alias("packed"),
    )
    partitioned = compressed.select("range", "doc_id", "packed.*").repartitionById(
        len(boundaries) + 1, "range"
    )
    schema = ", ".join(f"{column} BIGINT" for column in _SHARD_STAT_COLUMNS)
    shards = materialize(
        partitioned.sortWithinPartitions("doc_id", "frame").mapInArrow(
            write_partition, schema
        )
    )
    listing_dir = f"shards-{uuid.uuid4().hex}"
    _with_token_offsets(shards).write.parquet(f"{folder}/{listing_dir}")
    layout = {
        "range_starts": boundaries.tolist(),
        "listing": listing_dir,
        "shards": shards.count(),
    }
    write_document(spark, f"{folder}/{MANIFEST}", {"id_bytes": id_bytes, **layout})


def read_token_store(
    spark: SparkSession,
    folder: str,
    wanted: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a token store as a DataFrame of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. If ``wanted`` is given, only documents whose
    ``doc_id`` appears in it are fetched and decompressed. With ``packed``, token ids are returned
    as binary (little-endian 32-bit integers) instead of an array. A corrupt frame fails the job.
    """
    manifest = read_document(spark, f"{folder}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no complete token store")
    store_uri = qualify_path(spark, folder)
    id_bytes = manifest["id_bytes"]
    shards = spark.read.parquet(f"{folder}/{manifest['listing']}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            path = _shard_path(store_uri, shard["range"], shard["part"])
            yield from _read_shard(
                path, shard["start"], id_bytes, shard.get("doc_ids"), packed
            )

    if wanted is not None:
        ids = (
            wanted.filter("doc_id IS NOT NULL")
            .selectExpr("bigint(doc_id) AS doc_id")
            .distinct()
        )
        ids_with_range = ids.select(
            "doc_id", _range_id_column(np.array(manifest["range_starts"], np.int64))
        )
        matched = ids_with_range.join(shards, "range").filter(
            "doc_id BETWEEN first_id AND last_id"
        )
        shards = matched.groupBy(shards.columns).agg(
            *aliased_columns(doc_ids="collect_list(doc_id)")
        )
    requests = shards.repartition(max(1, min(manifest["shards"], MAX_RANGES)))
    ids_type = "BINARY" if packed else "ARRAY<INT>"
    return requests.mapInArrow(
        read_partition, f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}"
    )


def _compute_range_boundaries(rows: DataFrame, shard_documents: int) -> np.ndarray:
    """Return the lower bound of each range after the first, sampling only the ``doc_id`` column."""
    docs_per_range = max(shard_documents, math.ceil(rows.count() / MAX_RANGES))
    docs_per_sample = max(1, docs_per_range // _SAMPLES_PER_RANGE)
    sample = (
        rows.select("doc_id")
        .filter(f"pmod(xxhash64(doc_id), {docs_per_sample}) = 0")
        .distinct()
    )
    step = docs_per_range // docs_per_sample
    return np.sort(sample.toArrow()["doc_id"].to_numpy())[step::step]


def _range_id_column(boundaries: np.ndarray) -> Column:
    @arrow_udf("INT")
    def get_range_ids(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, doc_ids.fill_null(0), side="right"), pa.int32()
        )

    return get_range_ids("doc_id").alias("range")


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple]:
    """Split one range's batches at shard boundaries, yielding ``((range, part), slice)`` pairs."""
    bytes_written = 0
    for batch in batches:
        offsets = bytes_written + sizes_to_offsets(
            pc.binary_length(batch["frame"]).to_numpy()
        )
        parts, starts = np.unique(offsets[:-1] // shard_bytes, return_index=True)
        for part, start, end in zip(parts.tolist(), starts, [*starts[1:], len(batch)]):
            yield (batch["range"][0].as_py(), part), batch[start:end]
        bytes_written = offsets[-1]


def _with_token_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset as ``start``.

    The single-partition window only processes per-range totals, whose number is bounded.
    """
    range_totals = shards.groupBy("range").agg(*aliased_columns(total="sum(tokens)"))
    range_offsets = range_totals.selectExpr(
        "range", "sum(total) OVER (ORDER BY range) - total AS before"
    )
    local_offset = "sum(tokens) OVER (PARTITION BY range ORDER BY part) - tokens"
    return shards.join(range_offsets, "range").selectExpr(
        *shards.columns, f"before + {local_offset} AS start"
    )


def _compressed_frame_column(id_bytes: int, level: int) -> Column:
    @arrow_udf("frame BINARY, size BIGINT, checksum BIGINT")
    def compress(rows: pa.Array) -> pa.Array:
        ids, bounds = flatten_list_array(rows)
        if len(ids) and not 0 <= ids.min() <= ids.max() < min(256**id_bytes, 2**31):
            raise ValueError(
                f"A token id is null, negative or too large for {id_bytes} bytes"
            )
        encoded_ids = ids.astype(f"<u{id_bytes}")
        contents = [
            encoded_ids[start:end].data for start, end in pairwise(bounds.tolist())
        ]
        return records(
            frame=pa.array(
                map(zstandard.ZstdCompressor(level).compress, contents), pa.binary()
            ),
            size=np.diff(bounds) * id_bytes,
            checksum=pa.array(map(seekable.checksum, contents), pa.int64()),
        )

    return compress("ids")


def _shard_path(store_uri: str, number: int, part: int = 0) -> str:
    """Return the shard's URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to PyArrow's ``s3``."""
    name = f"shard-{number:07d}_{part:05d}" if part else f"shard-{number:07d}"
    return f"{re.sub('^s3[an]:', 's3:', store_uri)}/{name}.zst"


def _write_shard(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Stream sorted frames to a shard file and return their document ids and uncompressed sizes."""
    file_system, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.attempt-{uuid.uuid4().hex}"
    doc_ids = []
    entries = []
    with file_system.open_output_stream(temp_path, compression=None) as file:
        for batch in batches:
            frames, offsets = flatten_binary_array(batch["frame"].cast(pa.binary()))
            file.write(frames)
            doc_ids.append(batch["doc_id"].to_numpy().astype("<i8").tobytes())
            entries.append(
                np.column_stack([np.diff(offsets), batch["size"], batch["checksum"]])
            )
        index = b"".join(doc_ids)
        index_frame = zstandard.compress(index)
        entries.append([len(index_frame), len(index), seekable.checksum(index)])
        seek_table = np.vstack(entries)
        file.write(index_frame + seekable.build_seek_table(seek_table))
    file_system.move(temp_path, path)
    return np.frombuffer(index, "<i8"), seek_table[:-1, 1]


def _read_shard(
    uri: str, start: int, id_bytes: int, wanted: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        reader = seekable.FrameReader(file, uri)
        token_counts = reader.sizes[:-1] // id_bytes
        doc_ids = np.frombuffer(next(reader.read(np.array([len(token_counts)]))), "<i8")
        token_offsets = start + sizes_to_offsets(token_counts)
        selected = np.arange(len(token_counts))
        if wanted is not None:
            selected = selected[np.isin(doc_ids, wanted)]
        splits = (
            np.flatnonzero(np.diff(np.cumsum(token_counts[selected]) // _BATCH_TOKENS))
            + 1
        )
        for indices in np.split(selected, splits):
            ids = np.frombuffer(b"".join(reader.read(indices)), f"<u{id_bytes}").astype(
                "<i4"
            )
            bounds = sizes_to_offsets(token_counts[indices])
            columns = {
                "doc_id": doc_ids[indices],
                "start": token_offsets[indices],
                "n_tokens": token_counts[indices],
                "ids": (
                    _to_binary_array(ids, bounds)
                    if packed
                    else to_list_array(ids, bounds)
                ),
            }
            yield pa.record_batch(columns)


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
