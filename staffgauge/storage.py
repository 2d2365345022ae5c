"""Helpers for shared storage, reliable checkpoints and small JSON files on Hadoop file systems."""

import functools
import json
import logging
import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# On these object stores writes are atomic, but rename is implemented as a copy.
_OBJECT_STORES = frozenset({"s3", "s3a", "s3n", "gs"})


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="staffgauge-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured shared folder, which all executors can access.

    The setting is optional only in local mode, which falls back to a per-process temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{_get_local_temp_dir().name}"


def resolve_output_folder(spark: SparkSession, given: str | None, job: str) -> str:
    """Return ``given`` if set, otherwise a unique path for this run under the shared folder."""
    if given:
        return given
    folder = f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    log.info("No output folder was given; writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths matching a glob pattern in descending order."""
    fs, hadoop_path = _locate(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is absent, an empty folder or Spark output."""
    fs, hadoop_path = _locate(spark, path)
    is_non_empty = fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0
    if is_non_empty and not any(
        glob_paths(spark, f"{path}/{{part-*,_SUCCESS,_temporary}}")
    ):
        raise FileExistsError(
            f"{path} is not an earlier output, so it will not be replaced"
        )


class PathAllocator:
    """Allocates unique paths and limits cleanup to the paths it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def make(self, prefix: str) -> str:
        """Allocate a unique path starting with ``prefix``."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def remove_all_but(self, retained_paths: Iterable[str]) -> None:
        """Delete all paths allocated by :meth:`make` except ``retained_paths``."""
        for path in self._made - set(retained_paths):
            fs, hadoop_path = _locate(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write or overwrite a small UTF-8 JSON file, such as a model or a run record.

    Readers see either the complete old file or the complete new one, even if the writer fails.
    Except on object stores, the content is staged in a hidden sibling file and renamed to ``path``.
    """
    content = json.dumps(document, ensure_ascii=False).encode()
    fs, hadoop_path = _locate(spark, path)
    scheme = fs.getUri().getScheme()
    if scheme in _OBJECT_STORES:
        _write_file(spark, path, content)
        return
    target = fs.makeQualified(hadoop_path).toString()
    temp_paths, (folder, _, name) = PathAllocator(spark), target.rpartition("/")
    replace = _replace_locally if scheme == "file" else _replace_remotely
    try:
        replace(spark, temp_paths.make(f"{folder}/.{name}"), target, content)
    except BaseException:
        temp_paths.remove_all_but(())
        raise


def _replace_locally(
    spark: SparkSession, draft: str, target: str, content: bytes
) -> None:
    """Replace ``target`` with an OS rename, as Hadoop moves a file and its checksum separately."""
    src, dst = (Path(path.removeprefix("file:")) for path in (draft, target))
    src.parent.mkdir(parents=True, exist_ok=True)
    with src.open("xb") as file:
        file.write(content)
        file.flush()
        os.fsync(file)
    # Clear any stale checksums, or Hadoop would verify the new file against them.
    if (checksum_file := dst.with_name(f".{dst.name}.crc")).exists():
        checksum_file.write_bytes(b"")
    src.replace(dst)


def _replace_remotely(
    spark: SparkSession, draft: str, target: str, content: bytes
) -> None:
    """Replace ``target`` via ``FileContext``, the only Hadoop API whose rename can overwrite."""
    _write_file(spark, draft, content)
    (_, src), (_, dst) = _locate(spark, draft), _locate(spark, target)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    context_cls.getFileContext(dst.toUri(), spark._jsc.hadoopConfiguration()).rename(
        src, dst, options
    )


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    # Leave the stream open if the write fails, since closing it would commit a partial file.
    stream.write(content)
    stream.close()


def read_document(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file from :func:`write_document`, returning ``None`` if missing or corrupt."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()
