"""Test that every job with a SQL equivalent matches that SQL on both clean and dirty data."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from staffgauge.plans import (
    estimates,
    estimates_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    results,
    results_sql,
)
from staffgauge.session import run_concurrently
from staffgauge.sources.tables import SCHEMAS
from tests.support import assert_same_rows, duck, read_sample_table, write_tables

SQL_BY_JOB = {
    features.source_key_audit: features_sql.SOURCE_KEY_AUDIT,
    features.staff_numbers: features_sql.STAFF_NUMBERS,
    features.latest_adult_population: features_sql.LATEST_ADULT_POPULATION,
    features.yearly_totals: features_sql.YEARLY_TOTALS,
    features.inspection_totals: features_sql.INSPECTION_TOTALS,
    features.workload_totals: features_sql.WORKLOAD_TOTALS,
    features.district_base: features_sql.DISTRICT_BASE,
    features.model_inputs: features_sql.MODEL_INPUTS,
    features.build_feature_tables: features_sql.FEATURE_TABLES,
    features.load_profession_dataset: features_sql.LOADED_FOOD_FEATURES,
    intake.refresh_workload_totals: intake_sql.REFRESHED_WORKLOAD_TOTALS,
    preparation.impute_medians: preparation_sql.IMPUTED_FEATURES,
    preparation.clean_features: preparation_sql.CLEAN_FEATURES,
    preparation.standardize_features: preparation_sql.STANDARDIZED_FEATURES,
    preparation.feature_statistics: preparation_sql.FEATURE_STATISTICS,
    preparation.dataset_profile: preparation_sql.DATASET_PROFILE,
    estimates.regression_metrics: estimates_sql.REGRESSION_METRICS,
    estimates.metrics_by_province: estimates_sql.METRICS_BY_PROVINCE,
    estimates.residual_histogram: estimates_sql.RESIDUAL_HISTOGRAM,
    estimates.compare_scored_models: estimates_sql.SCORED_MODEL_COMPARISON,
    estimates.labelled_points: estimates_sql.LABELLED_POINTS,
    results.current_run_files: results_sql.CURRENT_RUN_FILES,
    results.collect_run_results: results_sql.RUN_RESULTS,
    results.best_model_per_profession: results_sql.BEST_MODEL_PER_PROFESSION,
    results.best_metrics: results_sql.BEST_METRICS,
    results.metric_matrix: results_sql.METRIC_MATRIX,
    results.training_curves: results_sql.TRAINING_CURVES,
    results.early_stop_points: results_sql.EARLY_STOP_POINTS,
    results.augmentation_lift: results_sql.AUGMENTATION_LIFT,
    results.augmentation_summary: results_sql.AUGMENTATION_SUMMARY,
    results.generalization_gap: results_sql.GENERALIZATION_GAP,
    results.all_runs_table: results_sql.ALL_RUNS,
    reports.workload_baseline_status: reports_sql.WORKLOAD_BASELINE_STATUS,
    reports.gap_table: reports_sql.GAP_TABLE,
    reports.publish_analysis_tables: reports_sql.ANALYSIS_TABLE,
    reports.status_summary: reports_sql.STATUS_SUMMARY,
    reports.district_page: reports_sql.DISTRICT_PAGE,
    reports.district_lookup: reports_sql.DISTRICT_LOOKUP,
    reports.district_search: reports_sql.DISTRICT_SEARCH,
    reports.top_deficits: reports_sql.TOP_DEFICITS,
    reports.top_surpluses: reports_sql.TOP_SURPLUSES,
    reports.province_gap_leaders: reports_sql.PROVINCE_GAP_LEADERS,
    reports.dashboard_rows: reports_sql.DASHBOARD_ROWS,
    reports.dashboard_snapshot: reports_sql.DASHBOARD_POINTS,
}

NON_NULL_COLUMNS = {
    "staff": {"il_kod", "ilce_kod"},
    "workload": {"received_at"},
    "estimates": {
        "estimate_id",
        "model_name",
        "model_version",
        "profession",
        "scored_at",
    },
    "run_files": {"file_id", "file_name", "study_id", "written_at"},
}
UNIQUE_KEY_TABLES = {"staff", "run_files"}


@pytest.fixture(scope="module")
def unruly_dir(tiny_dir, tmp_path_factory):
    """Write sample tables with injected nulls and skew, and return their directory.

    About a sixth of the values in nullable columns are set to null. In tables without a unique
    key, duplicates of a single row make up a third of the rows.
    """
    rng, tables = np.random.default_rng(7), {}
    for name in sorted(SCHEMAS.keys() - {"deliveries", "norm_requests"}):
        table = read_sample_table(tiny_dir, name)
        columns = {}
        for column in table.column_names:
            null_rate = 0 if column in NON_NULL_COLUMNS.get(name, ()) else 1 / 6
            columns[column] = pc.if_else(
                rng.random(len(table)) < null_rate, None, table[column]
            )
        indices = np.arange(len(table))
        if name == "estimates":
            # Rows that share an estimate_id must remain exact duplicates after injecting nulls.
            _, first_indices, inverse = np.unique(
                table["estimate_id"], return_index=True, return_inverse=True
            )
            indices = first_indices[inverse]
        if name not in UNIQUE_KEY_TABLES:
            indices = np.concatenate(
                [indices, np.full(len(indices) // 2, rng.choice(indices))]
            )
        tables[name] = pa.table(columns).take(rng.permutation(indices))
    return write_tables(tmp_path_factory.mktemp("unruly"), **tables)


@pytest.mark.parametrize("query", SQL_BY_JOB, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, unruly_dir, query):
    clean_result, dirty_result = run_concurrently(
        spark,
        [
            lambda: query(spark, data_dir).toArrow(),
            lambda: query(spark, unruly_dir).toArrow(),
        ],
    )
    assert_same_rows(clean_result, duck(data_dir, SQL_BY_JOB[query]))
    assert_same_rows(dirty_result, duck(unruly_dir, SQL_BY_JOB[query]))
