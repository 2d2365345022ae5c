"""Identify studies' JSON result files by name, parse them once, and extract their metrics."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import LOGGED_MODELS, PROFESSIONS
from staffgauge.functions.expressions import (
    aliased_columns,
    is_in,
    record,
    map_labels,
    with_columns,
)
from staffgauge.functions.json_values import parse_single_json


class FileRole(NamedTuple):
    """Metadata derived from a result file's name."""

    kind: str
    profession: str | None = None
    model_name: str | None = None


class RunFiles(NamedTuple):
    """A DataFrame with the ``run_files`` schema and the names of the models to include."""

    rows: DataFrame
    models: Sequence[str] = LOGGED_MODELS

    @property
    def roles(self) -> dict[str, FileRole]:
        """Mapping from each recognized file name to its role."""
        per_model = product(("test_results", "history"), PROFESSIONS, self.models)
        return {
            **{
                f"{p}_{m}_{kind}.json": FileRole(kind, p, m) for kind, p, m in per_model
            },
            "augmentation_runs.json": FileRole("augmentation"),
            "external_test_results.json": FileRole("external"),
        }


# Sort key for file versions; the latest version has the greatest value.
VERSION_ORDER = "struct(written_at, file_id)"


def read_run_files_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<study>/<file>`` into a DataFrame with the ``run_files`` schema.

    If a study folder's name is not numeric, its hash is used as the study ID.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    study = "element_at(split(path, '/'), -2)"
    return files.select(
        aliased_columns(
            file_id="xxhash64(path)",
            study_id=f"coalesce(try_cast({study} AS BIGINT), xxhash64({study}))",
            file_name="substring_index(path, '/', -1)",
            written_at="cast(modificationTime AS TIMESTAMP_NTZ)",
            json_text="string(content)",
        )
    )


def parse_files(files: RunFiles, kind: str | None = None) -> DataFrame:
    """Parse recognized files, optionally filtered by ``kind``, into a variant column ``document``.

    The document is null unless the text is one complete JSON object (an array for augmentation).
    """
    roles = {
        name: role for name, role in files.roles.items() if kind in (None, role.kind)
    }
    is_array = is_in(
        "file_name", (n for n, role in roles.items() if role.kind == "augmentation")
    )
    has_valid_start = (
        rf"if({is_array}, json_text RLIKE r'\A\s*+\[', json_text RLIKE r'\A\s*+\{{')"
    )
    document = f"if({has_valid_start}, {parse_single_json('json_text')}, NULL)"
    return with_columns(files.rows.filter(is_in("file_name", roles)), document=document)


def file_role_exprs(files: RunFiles) -> dict[str, str]:
    """Build expressions deriving ``kind``, ``profession`` and ``model_name`` from ``file_name``."""
    return {
        field: map_labels(
            "file_name", {n: role[i] for n, role in files.roles.items() if role[i]}
        )
        for i, field in enumerate(FileRole._fields)
    }


def get_latest_files(
    files: RunFiles, kind: str | None = None, /, **fields: str
) -> DataFrame:
    """Return the latest version of each study's files, with ``fields`` extracted from ``document``.

    Fields are extracted before deduplication to avoid shuffling the raw JSON text.
    """
    content = record(file_id="file_id", readable="document IS NOT NULL", **fields)
    versions = with_columns(parse_files(files, kind), content=content)
    latest = versions.groupBy("study_id", "file_name").agg(
        *aliased_columns(
            versions="count(*)", content=f"max_by(content, {VERSION_ORDER})"
        )
    )
    role_columns = aliased_columns(**file_role_exprs(files))
    return latest.select(
        "study_id", "file_name", *role_columns, "versions", "content.*"
    )
