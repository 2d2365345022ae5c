"""Tests for atomic replacement of JSON documents on local and non-local file systems."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from staffgauge import storage
from staffgauge.storage import read_document, write_document
from tests.support import read_json


def test_concurrent_reader_never_sees_partial_write(spark, tmp_path):
    path = tmp_path / "a b" / "model.json"

    def write_repeatedly():
        for version in range(40):
            write_document(spark, str(path), [version] * 100_000)

    write_document(spark, str(path), [-1] * 100_000)
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(write_repeatedly)
        while not write_future.done():
            assert len(read_json(path)) == 100_000
    write_future.result()
    assert list(path.parent.iterdir()) == [path]


def test_overwrites_document_written_by_hadoop(spark, tmp_path):
    storage._write_file(spark, f"{tmp_path}/run.json", b"[1]")
    write_document(spark, f"{tmp_path}/run.json", [2])
    assert read_document(spark, f"{tmp_path}/run.json") == [2]


def test_failed_non_local_write_preserves_previous_document(
    spark, tmp_path, monkeypatch
):
    mount_key = "fs.viewfs.mounttable.documents.link./models"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    path = "viewfs://documents/models/run.json"
    original_write = storage._write_file
    for version in (1, 2):
        write_document(spark, path, {"version": version})

    def fail_after_partial_write(spark, temp_path, content):
        original_write(spark, temp_path, content[:5])
        raise OSError("the disk is full")

    monkeypatch.setattr(
        storage, "_write_file", Mock(side_effect=fail_after_partial_write)
    )
    with pytest.raises(OSError, match="full"):
        write_document(spark, path, {"version": 3})
    assert read_document(spark, path) == {"version": 2}
    assert not list(tmp_path.glob(".run.json-*"))
