"""Reports on staffing deficits and surpluses.

By default, reports use each district's latest estimate from the raw tables. If ``analysis_dir`` is
set, they read the analysis tables published there instead.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staffgauge.domain import (
    DEFICIT,
    DISTRICT_KEYS,
    NAME_COLUMNS,
    PROFESSIONS,
    SURPLUS,
    validate_choices,
)
from staffgauge.operators import gaps, reports
from staffgauge.operators.baseline import classify_by_workload
from staffgauge.session import run_concurrently
from staffgauge.sources.datasets import read_csv, write_csv
from staffgauge.sources.tables import read_table, read_tables
from staffgauge.storage import materialize, resolve_output_folder, write_document

log = logging.getLogger(__name__)

GAP_SOURCES = ("staff", "estimates")
SIZE_SOURCES = ("district_areas", "population", "livestock")

# Default arguments for the pagination, lookup and search reports.
DEFAULT_OFFSET = 10
DEFAULT_PROVINCE = "şovrant"
DEFAULT_DISTRICT = "ÇÖRVEK"
DEFAULT_PATTERN = "il[vz]|^çal"

ANALYSIS_TYPES = {
    **dict.fromkeys(DISTRICT_KEYS, "bigint"),
    **dict.fromkeys(NAME_COLUMNS, "string"),
    **dict.fromkeys(gaps.SIZE_COLUMNS, "double"),
    **{
        f"{profession}_{field}": "string" if field == "status" else "double"
        for profession in PROFESSIONS
        for field in gaps.GAP_FIELDS
    },
}


def workload_baseline_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses per profession using a fast baseline: linear regression on workload."""
    tables = read_tables(spark, data_dir, "staff", "workload")
    return classify_by_workload(tables["staff"], tables["workload"])


def gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount, current norm, gap and status for each district and profession."""
    return _build_gap_rows(read_tables(spark, data_dir, *GAP_SOURCES))


def publish_analysis_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each district's size metrics and per-profession headcount, norm, gap and status."""
    folder = resolve_output_folder(spark, output_dir, "analysis")
    return write_analysis_tables(_analysis(spark, data_dir), folder)


def write_analysis_tables(analysis: DataFrame, folder: str) -> DataFrame:
    """Write ``combined_analysis`` and each ``<profession>_analysis`` table as CSV."""
    materialized_df = materialize(analysis)
    tables = {"combined": materialized_df}
    for profession in PROFESSIONS:
        gap_columns = (f"{profession}_{field}" for field in gaps.GAP_FIELDS)
        tables[profession] = materialized_df.select(
            *DISTRICT_KEYS, *NAME_COLUMNS, *gaps.SIZE_COLUMNS, *gap_columns
        )
    write_tasks = (
        partial(write_csv, df, f"{folder}/{name}_analysis")
        for name, df in tables.items()
    )
    run_concurrently(analysis.sparkSession, write_tasks)
    return materialized_df


def load_analysis_table(
    spark: SparkSession, folder: str, name: str = "combined"
) -> DataFrame:
    """Read a combined or per-profession table written by :func:`write_analysis_tables`."""
    validate_choices("analysis table", [name], ("combined", *PROFESSIONS))
    return read_csv(
        spark, f"{folder}/{name}_analysis", ANALYSIS_TYPES, keep_empty_text=True
    )


def status_summary(
    spark: SparkSession, data_dir: str, analysis_dir: str | None = None
) -> DataFrame:
    """Return counts and percentages of balanced, deficit, surplus and unclear districts."""
    return reports.summarize_statuses(_load_gaps(spark, data_dir, analysis_dir))


def district_page(
    spark: SparkSession,
    data_dir: str,
    profession: str | None = "veteriner",
    status: str | None = DEFICIT,
    limit: int = 50,
    offset: int = DEFAULT_OFFSET,
    analysis_dir: str | None = None,
) -> DataFrame:
    """Return a page of districts filtered by profession and status, with the total match count."""
    analysis_df = _analysis(spark, data_dir, analysis_dir)
    return reports.paginate_districts(analysis_df, profession, status, limit, offset)


def district_lookup(
    spark: SparkSession,
    data_dir: str,
    province: str = DEFAULT_PROVINCE,
    district: str = DEFAULT_DISTRICT,
    analysis_dir: str | None = None,
) -> DataFrame:
    """Look up the per-profession analysis by province and district name (case-insensitive)."""
    districts_df = _load_districts(spark, data_dir, analysis_dir)
    key_row = (
        reports.find_district(districts_df, province, district)
        .select(DISTRICT_KEYS)
        .first()
    )
    if key_row is None:
        log.warning(
            "No district is named %r in a province named %r", district, province
        )
    # Filter on literal keys so predicate pushdown lets every scan skip unrelated row groups.
    key_filter = (
        f"il_kod = {key_row.il_kod} AND ilce_kod = {key_row.ilce_kod}"
        if key_row
        else "false"
    )
    return reports.explain_statuses(
        _analysis(spark, data_dir, analysis_dir).filter(key_filter)
    )


def district_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    as_text: bool = False,
    analysis_dir: str | None = None,
) -> DataFrame:
    """Search districts by name (case-insensitive), returning the first matches and total count."""
    return reports.search_districts(
        _analysis(spark, data_dir, analysis_dir), pattern, as_text
    )


def district_documents(
    spark: SparkSession, data_dir: str, analysis_dir: str | None = None
) -> DataFrame:
    """Return each district's details as a nested JSON document for lookup by key."""
    return reports.to_json_documents(_analysis(spark, data_dir, analysis_dir))


def top_deficits(
    spark: SparkSession,
    data_dir: str,
    profession: str | None = None,
    limit: int = 10,
    analysis_dir: str | None = None,
) -> DataFrame:
    """Return the districts with the largest staffing deficits, for one profession or for each."""
    gaps_df = _load_gaps(spark, data_dir, analysis_dir)
    return reports.get_largest_gaps(gaps_df, DEFICIT, limit, profession)


def top_surpluses(
    spark: SparkSession,
    data_dir: str,
    profession: str | None = None,
    limit: int = 10,
    analysis_dir: str | None = None,
) -> DataFrame:
    """Return the districts with the largest staffing surpluses, for one profession or for each."""
    gaps_df = _load_gaps(spark, data_dir, analysis_dir)
    return reports.get_largest_gaps(gaps_df, SURPLUS, limit, profession)


def province_gap_leaders(
    spark: SparkSession, data_dir: str, limit: int = 10, analysis_dir: str | None = None
) -> DataFrame:
    """Return the top provinces by total staffing surplus and by total staffing deficit."""
    gaps_df = _load_gaps(spark, data_dir, analysis_dir)
    return reports.get_top_provinces(
        gaps_df, _load_districts(spark, data_dir, analysis_dir), limit
    )


def dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard row for each district and profession with a recorded headcount."""
    tables = read_tables(spark, data_dir, *GAP_SOURCES)
    return reports.format_dashboard_rows(_build_gap_rows(tables, only_recorded=True))


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``dashboard_snapshot.json`` with status counts, leading provinces and top points."""
    tables = read_tables(spark, data_dir, *GAP_SOURCES)
    gaps_df = materialize(_build_gap_rows(tables))
    report_dfs = (
        reports.summarize_statuses(gaps_df),
        reports.get_top_provinces(gaps_df, tables["staff"]),
        reports.get_top_gap_points(gaps_df),
    )
    status_counts, top_provinces, top_points = run_concurrently(
        spark, (df.toArrow for df in report_dfs)
    )
    snapshot = {
        "status": {row.pop("profession"): row for row in status_counts.to_pylist()},
        "provinces": _collect_rankings(top_provinces, "side"),
        "points": _collect_rankings(top_points, "profession"),
    }
    folder = resolve_output_folder(spark, output_dir, "dashboard")
    write_document(spark, f"{folder}/dashboard_snapshot.json", snapshot)
    return spark.createDataFrame(top_points)


def _build_gap_rows(
    tables: Mapping[str, DataFrame], only_recorded: bool = False
) -> DataFrame:
    predictions_df = gaps.get_latest_predictions(tables["estimates"])
    return gaps.compute_staffing_gaps(tables["staff"], predictions_df, only_recorded)


def _load_districts(
    spark: SparkSession, data_dir: str, analysis_dir: str | None
) -> DataFrame:
    if analysis_dir:
        return load_analysis_table(spark, analysis_dir)
    return read_table(spark, data_dir, "staff")


def _load_gaps(
    spark: SparkSession, data_dir: str, analysis_dir: str | None
) -> DataFrame:
    if analysis_dir:
        return gaps.unpivot_professions(load_analysis_table(spark, analysis_dir))
    return gap_table(spark, data_dir)


def _analysis(
    spark: SparkSession, data_dir: str, analysis_dir: str | None = None
) -> DataFrame:
    if analysis_dir:
        return load_analysis_table(spark, analysis_dir)
    tables = read_tables(spark, data_dir, *GAP_SOURCES, *SIZE_SOURCES)
    return gaps.build_analysis_table(
        tables, gaps.get_latest_predictions(tables["estimates"])
    )


def _collect_rankings(ranking: pa.Table, key: str) -> dict[str, list[dict]]:
    rows_by_key = defaultdict(list)
    for row in ranking.sort_by(
        [(key, "ascending"), ("rank_no", "ascending")]
    ).to_pylist():
        rows_by_key[row.pop(key)].append(row)
    return rows_by_key
