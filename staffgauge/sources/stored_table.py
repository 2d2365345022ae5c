"""A manifest-based Parquet table that incremental jobs write to in numbered batches."""

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffgauge.operators.ranking import top_n_per_group
from staffgauge.storage import PathAllocator, glob_paths, read_document, write_document

# Compact once this many parts cover the same number of batches. After a million batches, a read
# touches fewer than 50 folders and each row has been rewritten at most six times.
PARTS_PER_MERGE = 8

# Snapshot retention: a reader must finish within this many batches or its files may be deleted.
VERSIONS_KEPT = 16


class StoredTable:
    """A table at ``path``. Writes are upserts if ``keys`` are given and appends otherwise.

    A row matching the ``deletes`` predicate is a tombstone that deletes its key.

    Each batch is written to its own folder and committed by writing its manifest. An interrupted
    job therefore leaves the table unchanged, and write cost scales with batch size rather than
    table size. Concurrent writers are not supported. A writer cleans up only its own superseded
    files and never deletes pre-existing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        deletes: str = "false",
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._deletes = deletes
        self._paths = PathAllocator(spark)
        self._versions = deque(maxlen=VERSIONS_KEPT)

    def manifest(self) -> dict | None:
        """Return the latest committed manifest, with its ``number`` and ``notes``, or ``None``."""
        newest_first = glob_paths(self.spark, f"{self.path}/manifest-*")
        return next(
            filter(None, (read_document(self.spark, path) for path in newest_first)),
            None,
        )

    def read(self, if_missing: StructType | None = None) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame with schema ``if_missing`` if none."""
        if manifest := self.manifest():
            return self._rows(manifest, manifest["parts"]).drop("_batch")
        if if_missing is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self.spark.createDataFrame([], if_missing)

    def write(
        self, rows: DataFrame, number: int | None = None, notes: Mapping | None = None
    ) -> bool:
        """Commit ``rows`` as batch ``number`` (default: next). Return False if already stored."""
        previous = self.manifest() or {"number": -1, "parts": []}
        if number is None:
            number = previous["number"] + 1
        elif number <= previous["number"]:
            return False
        elif number > previous["number"] + 1:
            raise ValueError(
                f"The table at {self.path} lacks the batch before number {number}"
            )
        batch = rows.selectExpr("*", f"{number}L AS _batch")
        parts = [*previous["parts"], self._store(batch, number, batches=1)]
        metadata = {
            "schema": batch.schema.jsonValue(),
            "keys": self.keys,
            "deletes": self._deletes,
        }
        manifest = {"number": number, "notes": notes, "parts": parts, **metadata}
        while to_compact := _select_parts_to_compact(parts):
            batches = sum(part["batches"] for part in to_compact)
            parts[-len(to_compact) :] = [
                self._store(self._rows(manifest, to_compact), number, batches)
            ]

        manifest_path = self._paths.make(f"{self.path}/manifest-{number:010d}")
        write_document(self.spark, manifest_path, manifest)
        self._versions.append([manifest_path, *self._folders(parts)])
        self._paths.remove_all_but(chain.from_iterable(self._versions))
        return True

    def _store(self, rows: DataFrame, number: int, batches: int) -> dict:
        folder = self._paths.make(f"{self.path}/rows-{number:010d}")
        (rows.hint("rebalance") if batches > 1 else rows).write.parquet(folder)
        return {"folder": folder.rpartition("/")[2], "batches": batches}

    def _folders(self, parts: Sequence[dict]) -> list[str]:
        return [f"{self.path}/{part['folder']}" for part in parts]

    def _rows(self, manifest: dict, parts: Sequence[dict]) -> DataFrame:
        """Read and merge consecutive parts, retaining tombstones while older parts exist."""
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        base_path, *delta_paths = self._folders(parts)
        rows = reader.parquet(base_path)
        keys = manifest["keys"]
        if delta_paths:
            changes = reader.parquet(*delta_paths)
            if keys:
                # For small change sets this is a broadcast join, so the base is not shuffled.
                rows = rows.join(changes, keys, "left_anti").select(rows.columns)
                changes = top_n_per_group(changes, keys, "_batch DESC", 1).drop(
                    "rank_no"
                )
            rows = rows.union(changes)
        has_oldest_part = parts[0] == manifest["parts"][0]
        return (
            rows.filter(f"({manifest['deletes']}) IS NOT TRUE")
            if has_oldest_part
            else rows
        )


def _select_parts_to_compact(parts: Sequence[dict]) -> list[dict]:
    candidates = [part for part in parts if part["batches"] == parts[-1]["batches"]]
    return candidates if len(candidates) >= PARTS_PER_MERGE else []
