"""Tests on small synthetic tables with hand-calculated expected results."""

import json
from datetime import datetime

import pytest

from staffgauge.plans import estimates, features, preparation, reports, results
from staffgauge.sources.tables import SCHEMAS
from tests.support import INF, NAN, make_raw_table, tuples, write_tables

KEYS = "il_kod ilce_kod"
ESTIMATE_COLUMNS = (
    f"estimate_id {KEYS} model_name observed predicted scored_at place_label"
)


def table(name, columns, *rows, **defaults):
    records = (
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    )
    return make_raw_table(name, records)


def make_data_dir(tmp_path_factory, **tables):
    empty_tables = {name: make_raw_table(name, []) for name in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("tables"), **{**empty_tables, **tables})


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def collect_food_rows(df, *columns):
    return tuples(
        df.filter("profession = 'gida'").select(*columns or "*").drop("profession")
    )


@pytest.fixture(scope="module")
def region(tmp_path_factory):
    """Five districts in two provinces. Only food engineers have headcounts and estimates."""
    staff_rows = [
        (1, 11, "Ova", "Merkez", "6"),
        (1, 12, "OVA", "", "0"),
        (1, 13, None, "Kuzey-Batı", "2,25"),
        (2, 21, None, "Dağ", "4"),
        (2, 22, None, "Göl", "1d"),
    ]
    population_rows = [
        (1, 11, 2023, "Evet", 100),
        (1, 11, 2024, "Evet", None),
        (1, 11, 2024, "Hayır", 7),
    ]
    farmland_rows = [
        (1, 11, 10, 15),
        (1, 11, NAN, 5),
        (1, 12, 0, 5),
        (1, 13, 1, INF),
        (None, 11, 9, 9),
    ]
    inspection_rows = [
        (1, 11, 5),
        (1, 11, 5),
        (1, 12, None),
        (2, 11, 3),
        (9, 99, 1),
        (1, None, 8),
    ]
    workload_rows = [(1, 11, 30), (1, 12, 10), (1, 13, 10), (2, 21, 30), (2, 22, 10)]
    estimate_rows = [
        *[(2, 1, 11, "mlp", 0, 5, day(2), None)] * 2,
        (1, 1, 11, "mlp", 0, 50, day(2), None),
        (9, 1, 11, "mlp", 0, 60, day(1), None),
        (3, 1, 11, "mlp", 0, INF, day(3), None),
        (4, 1, 12, "mlp", 0, 0.125, day(1), None),
        (5, 1, 13, "resnet", 0, 4.5, day(1), None),
        (6, 2, 21, "mlp", 0, 3, day(1), None),
        (7, 1, 22, "mlp", 0, 3, day(1), None),
    ]
    area_rows = [(1, 11, "E", 50), (1, 11, "e", 0), (1, 12, "H", INF)]
    return make_data_dir(
        tmp_path_factory,
        staff=table("staff", f"{KEYS} il_adi ilce_adi gida_muhendisi", *staff_rows),
        district_areas=table(
            "district_areas", f"{KEYS} merkez_ilce_mi yuzolcum", *area_rows
        ),
        population=table(
            "population", f"{KEYS} yil gorunum_ad deger", *population_rows
        ),
        farmland=table("farmland", f"{KEYS} y2020 y2024", *farmland_rows),
        production=table("production", f"{KEYS} y2021", (2, 21, -8)).drop_columns(
            "y2020"
        ),
        inspections=table("inspections", f"{KEYS} denetim_sayisi", *inspection_rows),
        workload=table(
            "workload", f"{KEYS} islem_adeti", *workload_rows, profession="gida"
        ),
        estimates=table(
            "estimates",
            ESTIMATE_COLUMNS,
            *estimate_rows,
            profession="gida",
            model_version=1,
        ),
    )


def test_key_audit(spark, region):
    audit = {
        row[0]: row[1:] for row in features.source_key_audit(spark, region).collect()
    }
    assert audit["inspections"] == (6, 1, 2, 1, 3, 2, 3, 1, 2)
    assert audit["livestock"] == (0, 0, 0, 0, 0, 0, 5, 0, 0)


def test_inspection_totals(spark, region):
    expected = [(1, 11, 10), (1, 12, 0), (2, 11, 3), (9, 99, 1)]
    assert tuples(features.inspection_totals(spark, region)) == expected


def test_yearly_totals(spark, region):
    assert tuples(features.yearly_totals(spark, region)) == [
        ("farmland", 1, 11, 10, 0, 0, 0, 20, 6, 1),
        ("farmland", 1, 12, 0, 0, 0, 0, 5, 1, 0),
        ("farmland", 1, 13, 1, 0, 0, 0, None, None, None),
        ("production", 2, 21, None, -8, 0, 0, 0, -2, None),
    ]


def test_district_base(spark, region):
    ratio_columns = (
        "population_density",
        "farmland_per_area",
        "inspections_per_population",
    )
    base_df = features.district_base(spark, region)
    assert tuples(
        base_df.select(
            "ilce_kod", "area", "central_flag", "inspections", *ratio_columns
        )
    ) == [
        (11, 0, None, 10, None, None, 0.1),
        (11, 50, 1, 10, 2, 0.4, 0.1),
        (12, None, 0, 0, None, None, None),
        *((code, *[None] * 6) for code in (13, 21, 22)),
    ]


def test_feature_statistics(spark, region):
    stats = {
        row[0]: row[1:]
        for row in collect_food_rows(preparation.feature_statistics(spark, region))
    }
    assert stats["inspections"] == pytest.approx((5, 3, 5, None, None, 5, 10**0.5))
    assert stats["work_count"] == pytest.approx((5, 0, 10, 10, 30, 18, 96**0.5))
    assert stats["livestock_2024"] == (5, 5, 0, None, None, 0, 0)


def test_dataset_profile(spark, region):
    assert collect_food_rows(preparation.dataset_profile(spark, region)) == [
        (5, 3, 2, 1, 3, 1, 1)
    ]


def test_workload_baseline(spark, region):
    # The regression line passes through the mean headcounts: 0.75 at a workload of 10 and 5 at 30.
    [baseline] = collect_food_rows(reports.workload_baseline_status(spark, region))
    assert baseline[:3] == pytest.approx((5, 0.2125, -1.375))
    assert sum(baseline[3:]) == 5
    agriculture_df = reports.workload_baseline_status(spark, region).filter(
        "profession = 'ziraat'"
    )
    assert tuples(agriculture_df) == [("ziraat", 5, 0, 0, 5, 0, 0)]


def test_gap_table_uses_latest_finite_estimate(spark, region):
    columns = ("ilce_kod", "headcount", "prediction", "norm", "gap", "status")
    assert collect_food_rows(reports.gap_table(spark, region), *columns) == [
        (11, 6, 5, 5, 1, "norm_fazlasi"),
        (12, 0, 0.125, 1, -1, "dengede"),
        (13, 2.25, 4.5, 4, -1.75, "norm_eksigi"),
        (21, 4, 3, 3, 1, "norm_fazlasi"),
        (22, 0, None, None, None, "belirsiz"),
    ]


def test_top_surpluses_break_ties_by_code(spark, region):
    top_df = reports.top_surpluses(spark, region)
    assert collect_food_rows(top_df, "rank_no", "ilce_kod", "gap") == [
        (1, 11, 1),
        (2, 21, 1),
    ]


def test_province_gap_leaders_sum_deficits_and_surpluses_separately(spark, region):
    assert tuples(reports.province_gap_leaders(spark, region)) == [
        ("deficit", 1, 1, "OVA", 1.75, 1),
        ("surplus", 1, 1, "OVA", 1, 1),
        ("surplus", 2, 2, None, 1, 1),
    ]


def test_dashboard_rows(spark, region):
    dashboard_df = reports.dashboard_rows(spark, region).drop(
        "profession_label", *KEYS.split()
    )
    assert tuples(dashboard_df) == [
        (1, "gida", "Ova", "Merkez", 6, 5, 1, "Fazla"),
        (2, "gida", "Bilinmiyor", "Dağ", 4, 3, 1, "Fazla"),
        (3, "gida", "OVA", "Bilinmiyor", 0, 1, -1, "Dengede"),
        (4, "gida", "Bilinmiyor", "Kuzey-Batı", 2.3, 4, -1.8, "Eksik"),
    ]


def test_dashboard_snapshot(spark, region):
    assert tuples(reports.dashboard_snapshot(spark, region).drop(*KEYS.split())) == [
        ("gida", 1, "Ova-Merkez", 5, 6, 1),
        ("gida", 2, "-Dağ", 3, 4, 1),
        ("gida", 3, "OVA-", 0.12, 0, -1),
        ("gida", 4, "-Kuzey-Batı", 4.5, 2.25, -1.75),
    ]


@pytest.fixture(scope="module")
def log(tmp_path_factory):
    """Two models with identical estimates, and a third with a null key and a NaN prediction."""
    estimate_rows = [
        *[(1, 1, None, "resnet", 2, 1.5, day(1), "A-B-C")] * 2,
        (2, 1, 5, "resnet", 4, 4.5, day(1), " A "),
        (3, 1, 5, "attention", 2, 1.5, day(1), ""),
        (4, 2, 5, "attention", 4, 4.5, day(1), None),
        (5, None, 5, "mlp", 1, 3, day(1), "-B"),
        (6, 1, 5, "mlp", 1, NAN, day(1), "A–B"),
    ]
    estimates_table = table(
        "estimates",
        ESTIMATE_COLUMNS,
        *estimate_rows,
        profession="gida",
        model_version=1,
    )
    return make_data_dir(tmp_path_factory, estimates=estimates_table)


def test_metrics_by_province(spark, log):
    assert collect_food_rows(estimates.metrics_by_province(spark, log)) == [
        ("attention", 1, 1, 1, 0.5, 0),
        ("attention", 1, 2, 1, 0.5, 0),
        ("resnet", 1, 1, 2, 0.5, 0.75),
    ]


def test_compare_scored_models(spark, log):
    assert collect_food_rows(estimates.compare_scored_models(spark, log)) == [
        ("attention", 1, 0.75, 1, 1, 0, 50, 50, 0, False),
        ("mlp", 1, 0, 0, 0, 1, 0, 0, 100, False),
        ("resnet", 1, 0.75, 1, 1, 0, 50, 50, 0, True),
    ]


def test_labelled_points(spark, log):
    assert collect_food_rows(estimates.labelled_points(spark, log)) == [
        (1, "A", "B", 0.5, "dengede"),
        (2, " A ", "", -0.5, "dengede"),
        (3, "", "", 0.5, "dengede"),
        (4, None, None, -0.5, "dengede"),
        (5, "", "B", -2, "norm_eksigi"),
        (6, "A–B", "", None, "belirsiz"),
    ]


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """A study with every type of result file, and one whose only model has a negative R-squared."""
    trials = [("noise", 0.6), ("none", 0.5), ("mixup", 0.6), ("none", None)]
    runs = [
        {"profession": "gida", "augmentation": name, "r2": r2} for name, r2 in trials
    ]
    holdout_results = {
        "holdout": {"gida": {"internal_r2": 0.7, "external_r2": 0.4, "external_mae": 3}}
    }
    files = [
        (1, "gida_mlp_test_results.json", {"r2": 0.99, "mae": 0.1}),
        (1, "gida_mlp_test_results.json", {"mae": 1}),
        (1, "gida_attention_test_results.json", {"r2": 0.8, "mae": 2}),
        (1, "gida_resnet_test_results.json", {"r2": 0.8}),
        (1, "augmentation_runs.json", runs),
        (1, "external_test_results.json", holdout_results),
        (2, "ziraat_mlp_test_results.json", {"r2": -0.5}),
    ]
    rows = (
        (file_id, study_id, name, json.dumps(content))
        for file_id, (study_id, name, content) in enumerate(files)
    )
    run_files = table(
        "run_files", "file_id study_id file_name json_text", *rows, written_at=day(1)
    )
    return make_data_dir(tmp_path_factory, run_files=run_files)


def test_best_model_and_best_metrics(spark, archive):
    expected_models = [
        (1, "gida", "resnet", 0.8, None, 2),
        (2, "ziraat", "mlp", -0.5, None, 1),
    ]
    assert tuples(results.best_model_per_profession(spark, archive)) == expected_models
    assert tuples(results.best_metrics(spark, archive)) == [
        (1, 3, 0.8, 1),
        (2, 1, 0, None),
    ]


def test_metric_matrix(spark, archive):
    rows = tuples(results.metric_matrix(spark, archive))
    assert len(rows) == 12
    assert [row for row in rows if row[3:] != (0, 0, 0)] == [
        (1, "gida", "mae", 1, 0, 2),
        (1, "gida", "r2", 0, 0.8, 0.8),
        (2, "ziraat", "r2", -0.5, 0, 0),
    ]


def test_augmentation_summary(spark, archive):
    [summary] = results.augmentation_summary(spark, archive).collect()
    assert (summary.baseline.run_no, summary.best.augmentation) == (2, "noise")
    assert [run.r2 for run in summary.all_runs] == [0.6, 0.5, 0.6, None]
    assert summary.improvement_pct == pytest.approx(20)


def test_all_runs_table(spark, archive):
    columns = ("kind", "run_no", "variant_name", "r2", "mae", "internal_r2")
    assert collect_food_rows(results.all_runs_table(spark, archive), *columns) == [
        ("augmentation", 1, "noise", 0.6, None, None),
        ("augmentation", 2, "none", 0.5, None, None),
        ("augmentation", 3, "mixup", 0.6, None, None),
        ("augmentation", 4, "none", None, None, None),
        ("external", 0, "holdout", 0.4, 3, 0.7),
        ("test_results", 0, "attention", 0.8, 2, None),
        ("test_results", 0, "mlp", None, 1, None),
        ("test_results", 0, "resnet", 0.8, None, None),
    ]
