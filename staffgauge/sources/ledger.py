"""Track which files of a raw table have been ingested, so later runs can load incrementally."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from staffgauge.session import create_local_dataframe
from staffgauge.sources.tables import conform_to_schema, read_table
from staffgauge.storage import is_folder, escape_glob, materialize

# An overwritten file has a different size or modification time, so it is treated as new.
_FILE_KEYS = ["file", "size", "modified"]
_LEDGER_SCHEMA = (
    "file STRING, size BIGINT, modified BIGINT, taken BIGINT, newest TIMESTAMP_NTZ"
)


class FileLedger:
    """A table's current file listing, joined with the ingestion ledger stored at ``path``.

    Each entry records a file's ingested row count (``taken``) and latest timestamp (``newest``).
    Files are listed once, without being opened, so files that arrive mid-run wait for the next run.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, path: str | None
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._table = table
        self._root = f"{data_dir}/{table}.parquet"
        listing = spark.read.format("binaryFile").load(self._root)
        key_exprs = ("_metadata.file_path", "length", "unix_micros(modificationTime)")
        ledger = (
            spark.read.schema(_LEDGER_SCHEMA).parquet(path)
            if path
            else self._entries([])
        )
        files = listing.selectExpr(*key_exprs).toDF(*_FILE_KEYS)
        self._files = materialize(files.join(ledger, _FILE_KEYS, "left"))

    def accounted_rows(self) -> int:
        """Count the rows ingested from files that still exist and are unchanged."""
        return self._files.selectExpr("nvl(sum(taken), 0)").first()[0]

    def unsettled(self, since: datetime) -> list[Row]:
        """Return new files (``taken`` is null) and files with rows at or after ``since``."""
        return self._files.filter(_needs_refresh_expr(since)).collect()

    def read(self, files: Sequence[Row]) -> DataFrame:
        """Read only the given files, adding each row's source path as ``file``."""
        if not files:
            rows = read_table(self._spark, self._data_dir, self._table)
            return rows.selectExpr("*", "'' AS file").limit(0)
        paths = (escape_glob(unquote(entry.file)) for entry in files)
        read_options = (
            {"basePath": self._root} if is_folder(self._spark, self._root) else {}
        )
        df = self._spark.read.options(**read_options).parquet(*paths)
        return conform_to_schema(df, self._table, "_metadata.file_path AS file")

    def write(self, path: str, since: datetime, entries: Sequence[Mapping]) -> None:
        """Write the updated ledger, with ``entries`` replacing the files that needed a refresh."""
        up_to_date = self._files.filter(f"({_needs_refresh_expr(since)}) IS NOT TRUE")
        up_to_date.union(self._entries(entries)).hint("rebalance").write.parquet(path)

    def _entries(self, entries: Sequence[Mapping]) -> DataFrame:
        return create_local_dataframe(self._spark, entries, _LEDGER_SCHEMA)


def _needs_refresh_expr(since: datetime) -> str:
    return f"taken IS NULL OR newest >= TIMESTAMP_NTZ '{since}'"
