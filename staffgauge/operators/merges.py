"""Idempotent merges of new rows into stored tables."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from staffgauge.domain import DISTRICT_KEYS, JOIN_KEYS, PROFESSIONS, STAFF_MEASURES
from staffgauge.functions.expressions import (
    aliased_columns,
    record,
    explode_structs,
    with_columns,
)
from staffgauge.operators.features import staff_by_profession
from staffgauge.operators.joins import prepare_lookup_join
from staffgauge.operators.totals import WORK_AMOUNTS, work_totals
from staffgauge.sources.ledger import FileLedger
from staffgauge.sources.stored_table import StoredTable
from staffgauge.storage import PathAllocator

log = logging.getLogger(__name__)

ROW_KEYS = ["profession", *DISTRICT_KEYS]

# Deduplication order: for each district and profession, keep the record that sorts highest.
_PRECEDENCE = ("received_at", "delivery_id", "record_no")

_INITIAL_MERGE_STATE = {"until": str(datetime.min), "bookings": 0}


def build_initial_register(staff_df: DataFrame) -> DataFrame:
    """Build the staff register as it is stored before any delivery has been applied."""
    return staff_by_profession(staff_df).select(
        "*",
        *aliased_columns(
            outcome="'kept'",
            received_at="cast(NULL AS TIMESTAMP_NTZ)",
            delivery_id="bigint(NULL)",
            record_no="int(NULL)",
        ),
    )


def compute_staff_upserts(register_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``register_df`` from the delivered staff ``records``.

    Each stored row tracks its source record and is only overwritten by a later one, so the result
    is independent of delivery order and batching.
    """
    unpivot_expr = explode_structs(
        record(
            profession=f"'{name}'",
            delivered=f"array_contains(header, '{spec.staff_columns['headcount']}')",
            **spec.staff_columns,
        )
        for name, spec in PROFESSIONS.items()
    )
    incoming_df = records.selectExpr(*DISTRICT_KEYS, *_PRECEDENCE, unpivot_expr).filter(
        "delivered"
    )
    rank_expr = f"struct({', '.join(_PRECEDENCE)})"
    latest_df = incoming_df.groupBy(ROW_KEYS).agg(
        *aliased_columns(
            winner=f"max(struct({rank_expr} AS rank, {', '.join(STAFF_MEASURES)}))"
        )
    )
    existing_df = register_df.select(
        *ROW_KEYS, *aliased_columns(stored_rank=rank_expr, was="outcome")
    )
    joined_df = latest_df.join(existing_df, ROW_KEYS, "left")
    return joined_df.filter("was IS NULL OR winner.rank > stored_rank").selectExpr(
        *ROW_KEYS,
        *(f"winner.{measure}" for measure in STAFF_MEASURES),
        "if(was IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
        "winner.rank.*",
    )


def append_new_deliveries(table: StoredTable, records: DataFrame) -> None:
    """Append the ``records`` whose ``delivery_id`` is not already in the table."""
    existing_ids_df = prepare_lookup_join(
        table.read(if_missing=records.schema).select("delivery_id").distinct()
    )
    table.write(records.join(existing_ids_df, "delivery_id", "left_anti"))


def updated_population(population: DataFrame, records: DataFrame) -> DataFrame:
    """Union the raw counts with the delivered ones, which are treated like any other revision."""
    return population.union(records.select(population.columns))


def updated_farmland(farmland: DataFrame, records: DataFrame) -> DataFrame:
    """Union the raw rows with the delivered ``records``, setting superseded values to null.

    A file replaces all earlier values for its districts in the years listed in its ``header``. Only
    the latest such file applies, so the result is independent of delivery order and batching. Years
    missing from the raw table are dropped, as they would lower the means of all other districts.
    """
    years = [column for column in farmland.columns if column not in DISTRICT_KEYS]
    versioned_df = with_columns(records, file="struct(received_at, delivery_id)")
    latest_exprs = {
        f"last_{y}": f"max(if(array_contains(header, '{y}'), file, NULL))"
        for y in years
    }
    latest_df = prepare_lookup_join(
        versioned_df.groupBy(JOIN_KEYS).agg(
            *aliased_columns(records="count(*)", **latest_exprs)
        )
    )
    combined_df = farmland.unionByName(
        versioned_df.select(*farmland.columns, "file"), allowMissingColumns=True
    )
    value_exprs = {year: f"if(file <=> last_{year}, {year}, NULL)" for year in years}
    return combined_df.join(latest_df, JOIN_KEYS, "left").select(
        *DISTRICT_KEYS, *aliased_columns(**value_exprs)
    )


def merge_workload(
    table: StoredTable, data_dir: str, until: datetime | None = None
) -> None:
    """Incrementally merge unprocessed bookings received before ``until`` (by default, all).

    A ledger of processed workload files is stored with the totals. Only new files and those left
    partially merged by an earlier ``until`` are read. Late-arriving bookings in a new file are
    included regardless of age.

    Rewritten files, such as compaction output, also appear new but contain already merged bookings.
    The bookings in new files that predate the last watermark are therefore counted and compared
    with the number of merged bookings whose files are missing. If the counts match, they are
    skipped. If there are more, timestamps cannot identify the new ones, so this merge recomputes
    the totals from the full history. If there are fewer, it raises ``ValueError``.
    """
    manifest = table.manifest() or {"number": -1, "notes": _INITIAL_MERGE_STATE}
    state = manifest["notes"]
    batch_number = manifest["number"] + 1
    watermark = datetime.fromisoformat(state["until"])
    ledger_name = state.get("ledger")
    ledger = FileLedger(
        table.spark, data_dir, "workload", ledger_name and f"{table.path}/{ledger_name}"
    )
    cutoff_filter = _received_before_expr(max(watermark, until)) if until else "true"

    files = ledger.unsettled(watermark)
    accounted_count = ledger.accounted_rows()
    file_stats = (
        _count_bookings(ledger.read(files), watermark, cutoff_filter) if files else {}
    )
    new_files = [entry for entry in files if entry.taken is None]
    missing_count = state["bookings"] - accounted_count
    old_count = sum(
        file_stats[entry.file]["old"] for entry in new_files if entry.file in file_stats
    )
    if old_count < missing_count:
        raise ValueError(
            f"Bookings from before {watermark} have been merged but are gone"
        )
    entries = [
        {**entry.asDict(), "taken": 0, **file_stats.get(entry.file, {})}
        for entry in files
    ]
    added_count = sum(
        after["taken"] - (before.taken or 0) for before, after in zip(files, entries)
    )
    has_changes = added_count > missing_count or batch_number == 0
    if not (has_changes or new_files):
        return

    if is_full_refresh := 0 < missing_count < old_count:
        log.warning(
            "%d late bookings lie in rewritten files; totalling again",
            old_count - missing_count,
        )
        bookings_df = ledger.read(ledger.unsettled(datetime.min))
    else:
        bookings_df = ledger.read(files).filter(
            f"NOT {_received_before_expr(watermark)}"
        )
        if old_count > missing_count:
            bookings_df = bookings_df.union(
                ledger.read(new_files).filter(_received_before_expr(watermark))
            )
    upserts_df = _compute_changed_totals(
        table, work_totals(bookings_df.filter(cutoff_filter)), is_full_refresh
    )

    file_watermarks = (
        stats["newest"] + timedelta(microseconds=1) for stats in file_stats.values()
    )
    next_ledger_path = PathAllocator(table.spark).make(
        f"{table.path}/ledger-{batch_number:010d}"
    )
    ledger.write(next_ledger_path, watermark, entries)
    state = {
        "until": str(
            max([watermark, until] if until else [watermark, *file_watermarks])
        ),
        "bookings": accounted_count + added_count,
        "ledger": next_ledger_path.rpartition("/")[2],
        "merge_no": batch_number if has_changes else _last_merge_batch(manifest),
    }
    table.write(
        with_columns(upserts_df, merge_no=f"{batch_number}L"), batch_number, state
    )


def _count_bookings(
    bookings_df: DataFrame, watermark: datetime, cutoff_filter: str
) -> dict[str, dict]:
    count_exprs = {
        "old": f"count_if({_received_before_expr(watermark)})",
        "taken": f"count_if({cutoff_filter})",
    }
    aggregates = aliased_columns(**count_exprs, newest="max(received_at)")
    return {
        row.file: row.asDict()
        for row in bookings_df.groupBy("file").agg(*aggregates).collect()
    }


def _compute_changed_totals(
    table: StoredTable, totals_df: DataFrame, is_full_refresh: bool
) -> DataFrame:
    amounts_expr = f"struct({', '.join(WORK_AMOUNTS)})"
    existing_df = table.read(if_missing=totals_df.schema).select(
        *ROW_KEYS, *aliased_columns(was=amounts_expr)
    )
    df = totals_df.join(existing_df, ROW_KEYS, "left")
    if is_full_refresh:
        df = df.filter(f"was IS DISTINCT FROM {amounts_expr}")
    else:
        df = with_columns(
            df, **{name: f"{name} + nvl(was.{name}, 0)" for name in WORK_AMOUNTS}
        )
    return df.select(
        *ROW_KEYS, *WORK_AMOUNTS, *aliased_columns(previous_count="was.work_count")
    )


def _last_merge_batch(manifest: dict) -> int:
    """Return the last batch that added bookings. Later batches only recorded rewritten files."""
    return manifest["notes"].get("merge_no", manifest["number"])


def _received_before_expr(cutoff: datetime) -> str:
    return f"(received_at < TIMESTAMP_NTZ '{cutoff}')"


def read_merged_workload(table: StoredTable) -> DataFrame:
    """Read the stored totals, with each row's previous count and outcome for the last merge."""
    in_last_merge = f"merge_no = {_last_merge_batch(table.manifest())}"
    return table.read().select(
        *ROW_KEYS,
        *WORK_AMOUNTS,
        *aliased_columns(
            previous_count=f"if({in_last_merge}, previous_count, work_count)",
            outcome=f"if({in_last_merge}, nvl2(previous_count, 'updated', 'inserted'), 'kept')",
        ),
    )
