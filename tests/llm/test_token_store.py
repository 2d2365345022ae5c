"""Round-trip tests for token IDs stored in seekable Zstandard files."""

import io
import struct
import zlib
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.errors import PythonException

from staffgauge.llm import jobs, pieces, tables, token_store
from staffgauge.llm.token_store import _shard_path, read_token_store, write_token_store
from tests.llm.corpus import documents, make_cache_collision_texts
from tests.support import configured, frame, read_json, read_sample_table, tuples

SCHEMA = "doc_id BIGINT, ids ARRAY<INT>"


def test_round_trip_preserves_document_order_across_shards(spark, tmp_path):
    rows = [(3 * n - 50, list(range(n, n + n % 7))) for n in range(200)]
    rows += [(2**40, [70_000] * 300_000), (2**41, None), (2**42, [5]), (2**42, [5])]
    df = frame(spark, SCHEMA, [*reversed(rows), (None, [1])]).selectExpr(
        "*", "'x' AS shard"
    )
    write_token_store(df, str(tmp_path / "a b"), shard_documents=32)
    assert len(list(tmp_path.glob("a b/*.zst"))) > 3

    starts = np.cumsum([0] + [len(ids or []) for _, ids in rows])
    expected = [
        (key, start, len(ids or []), ids or [])
        for (key, ids), start in zip(rows, starts)
    ]
    assert tuples(read_token_store(spark, str(tmp_path / "a b"))) == expected
    doc_ids_df = frame(spark, "doc_id BIGINT", [(-47,), (-47,), (250,), (0,), (None,)])
    selected_df = read_token_store(spark, str(tmp_path / "a b"), doc_ids_df)
    assert tuples(selected_df) == [expected[1], expected[100]]


def test_limits_range_count_and_sizes_shards_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "MAX_RANGES", 3)
    rows = list(
        enumerate(np.random.default_rng(0).integers(2**30, size=(600, 25)).tolist())
    )
    df = frame(spark, SCHEMA, rows)
    write_token_store(df, str(tmp_path), shard_documents=8, shard_bytes=5000)
    sizes = [path.stat().st_size for path in tmp_path.glob("*.zst")]
    assert len(sizes) > 12 and max(sizes) < 6500
    assert len(read_json(tmp_path, "manifest.json")["range_starts"]) <= 3
    expected = [(doc_id, 25 * doc_id, 25, ids) for doc_id, ids in rows]
    assert tuples(read_token_store(spark, str(tmp_path))) == expected
    doc_ids_df = spark.range(0, 700, 7).toDF("doc_id")
    assert tuples(read_token_store(spark, str(tmp_path), doc_ids_df)) == expected[::7]


def test_files_are_valid_zstandard_and_corruption_is_isolated_to_one_frame(
    spark, tmp_path
):
    write_token_store(
        frame(spark, SCHEMA, [(7, [1, 2]), (8, [3])]), str(tmp_path), id_bytes=2
    )
    (path,) = tmp_path.glob("*.zst")
    data = bytearray(path.read_bytes())
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    assert reader.read() == struct.pack("<3H2q", 1, 2, 3, 7, 8)
    assert struct.unpack("<IBI", data[-9:]) == (3, 0x80, 0x8F92EAB1)
    compressed_size, size, checksum = struct.unpack_from(
        "<III", data, len(data) - 9 - 3 * 12
    )
    assert (size, checksum) == (
        4,
        xxhash.xxh64_intdigest(struct.pack("<2H", 1, 2)) % 2**32,
    )

    # The first frame is deliberately corrupted for this test.
    data[compressed_size - 1] ^= 1
    path.write_bytes(data)
    intact_df = read_token_store(
        spark, str(tmp_path), frame(spark, "doc_id BIGINT", [(8,)])
    )
    assert tuples(intact_df) == [(8, 2, 1, [3])]
    with pytest.raises(PythonException, match="damaged frame 0"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(frame(spark, SCHEMA, []), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(frame(spark, SCHEMA, []), str(tmp_path))


def test_token_id_overflow_aborts_write(spark, tmp_path):
    with pytest.raises(PythonException, match="too large"):
        write_token_store(
            frame(spark, SCHEMA, [(1, [65_536])]), str(tmp_path), id_bytes=2
        )
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))


def test_report_matches_reference_tokenizer(spark, tiny_dir):
    tokenizer = pieces.load_tokenizer(pieces.read_tokenizer(jobs.TOKENIZER))
    expected, start = [], 0
    for row in read_sample_table(tiny_dir, "documents").sort_by("doc_id").to_pylist():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert tuples(jobs.token_frames(spark, tiny_dir)) == expected


@pytest.mark.parametrize(
    ("hadoop", "arrow"), [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_shard_path_uses_arrow_compatible_uri_scheme(hadoop, arrow):
    assert (
        _shard_path(f"{hadoop}://host/s3a:", 7)
        == f"{arrow}://host/s3a:/shard-0000007.zst"
    )


def test_round_trips_word_with_colliding_cache_slots(spark, tmp_path):
    texts = [*make_cache_collision_texts(pieces.LARGE_CHUNK_BYTES), "the end"]
    tokens_df = pieces.tokenize(
        documents(spark, texts).coalesce(1), jobs.TOKENIZER, end_id=1
    )
    write_token_store(tokens_df, str(tmp_path))
    tokenizer = pieces.load_tokenizer(pieces.read_tokenizer(jobs.TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text.strip(), add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert tuples(read_token_store(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_report_matches_reference_tokenizer_on_edge_case_texts_and_ids(
    spark, tmp_path, batch_rows
):
    # Synthetic texts, some deliberately malformed. Letters such as İ normalize to two words.
    texts = [
        None,
        "",
        " \t",
        "İzmir \u0958a ΟΔΟΣ",
        "it's<|endoftext|>a=\u0338</w>",
        "\x00 中😀½",
    ]
    texts += ["7" * 70_000, *make_cache_collision_texts(pieces.LARGE_CHUNK_BYTES)]
    rows = list(
        zip(
            [5, -(2**63), 2**63 - 1, 2**53 + 1, 2**53, 0, -7, 10, 9], texts, strict=True
        )
    )
    df = frame(spark, "doc_id BIGINT, text STRING", rows)
    df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = pieces.load_tokenizer(pieces.read_tokenizer(jobs.TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    batch_config = configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    # Use a single partition so that all texts share one worker's cache.
    with batch_config, patch.object(
        tables, "spread", lambda scan, *keys: scan.coalesce(1)
    ):
        assert tuples(jobs.token_frames(spark, str(tmp_path))) == expected
