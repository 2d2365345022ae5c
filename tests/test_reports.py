"""Tests for report arguments, output files and edge cases."""

import json

import pytest

from staffgauge.operators import ranking
from staffgauge.operators.reports import (
    find_district,
    search_districts,
    summarize_statuses,
)
from staffgauge.operators.residuals import compute_residual_histogram
from staffgauge.plans import reports, reports_sql
from tests.support import assert_same_rows, duck, frame, read_json, tuples


@pytest.fixture(scope="module")
def published(spark, tiny_dir, tmp_path_factory):
    analysis_dir = str(tmp_path_factory.mktemp("analysis"))
    return analysis_dir, reports.publish_analysis_tables(spark, tiny_dir, analysis_dir)


@pytest.fixture(scope="module")
def places(spark):
    names = [("İzmir", "Çankaya"), ("IĞDIR", None), (None, "a.b"), ("izmir", "çankaya")]
    names += [("x\nçan", "")]
    rows = ((9 - code, code, *pair) for code, pair in enumerate(names))
    return frame(
        spark, "il_kod BIGINT, ilce_kod BIGINT, il_adi STRING, ilce_adi STRING", rows
    )


def test_published_tables_round_trip(spark, published):
    analysis_dir, analysis_df = published
    assert_same_rows(reports.load_analysis_table(spark, analysis_dir), analysis_df)
    food_df = reports.load_analysis_table(spark, analysis_dir, "gida")
    assert food_df.columns[-4:] == [
        "gida_headcount",
        "gida_norm",
        "gida_gap",
        "gida_status",
    ]


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (reports.status_summary, reports_sql.STATUS_SUMMARY),
        (reports.district_lookup, reports_sql.DISTRICT_LOOKUP),
        (reports.province_gap_leaders, reports_sql.PROVINCE_GAP_LEADERS),
    ],
    ids=["summary", "lookup", "leaders"],
)
def test_reports_from_published_tables_need_no_raw_tables(
    spark, tiny_dir, published, report, sql
):
    assert_same_rows(report(spark, "", analysis_dir=published[0]), duck(tiny_dir, sql))


def test_pagination_has_no_overlaps_or_gaps_at_any_offset(
    spark, published, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_ROWS_TO_SKIP", 50)
    analysis_dir, analysis_df = published
    pages = [
        reports.district_page(spark, "", "unknown", "dengede", 40, offset, analysis_dir)
        for offset in (0, 40, 80, 120)
    ]
    rows = [
        row
        for page_df in pages
        for row in tuples(page_df.select("row_no", "ilce_kod", "total_count"))
    ]
    codes = [code for _, code in tuples(analysis_df.select("il_kod", "ilce_kod"))]
    assert rows == [
        (row_number, code, 100) for row_number, code in enumerate(codes, start=1)
    ]


@pytest.mark.parametrize(
    ("report", "arguments"),
    [
        (reports.district_page, {"limit": 0}),
        (reports.district_page, {"limit": 1001}),
        (reports.district_page, {"offset": -1}),
        (reports.district_search, {"pattern": "a"}),
        (reports.district_search, {"pattern": "(a"}),
        (reports.top_deficits, {"limit": 51}),
        (reports.top_surpluses, {"profession": "tekniker"}),
    ],
)
def test_invalid_arguments_are_rejected(spark, published, report, arguments):
    with pytest.raises(ValueError):
        report(spark, "", analysis_dir=published[0], **arguments)


@pytest.mark.parametrize(
    ("pattern", "as_text", "codes"),
    [
        ("IZMıR", False, [0, 3]),
        ("iğdir", False, [1]),
        ("^ÇAN", False, [0, 3]),
        ("a.", False, [0, 2, 3, 4]),
        ("A.", True, [2]),
        ("it's", True, []),
    ],
)
def test_search_uses_turkish_case_folding(places, pattern, as_text, codes):
    hits = search_districts(places, pattern, as_text).collect()
    assert sorted(hit.ilce_kod for hit in hits) == codes
    assert all(hit.results_count == len(codes) for hit in hits)


def test_lookup_uses_locale_independent_lowercasing(places):
    assert find_district(places, "IZMIR", "ÇANKAYA").first().ilce_kod == 3
    assert find_district(places, "İZMIR", "ÇANKAYA").first().ilce_kod == 0


def test_lookup_logs_when_district_is_not_found(spark, tiny_dir, caplog):
    assert reports.district_lookup(spark, tiny_dir, "nowhere", "nothing").count() == 0
    assert "No district is named 'nothing'" in caplog.text


def test_percentages_round_half_to_even(spark):
    statuses = (
        ["belirsiz"] + ["norm_eksigi"] * 3 + ["norm_fazlasi"] * 23 + ["dengede"] * 1973
    )
    gaps_df = frame(
        spark,
        "profession STRING, status STRING",
        (("gida", status) for status in statuses),
    )
    assert summarize_statuses(gaps_df).first()[-4:] == (98.6, 0.2, 1.2, 0.0)


def test_histogram_uses_unit_range_for_constant_residuals(spark):
    residuals_df = frame(
        spark, "model STRING, residual DOUBLE", zip("aabb", [2, 2, 0, 4])
    )
    assert tuples(
        compute_residual_histogram(residuals_df, ["model"], bins=2).drop(
            "mean_residual"
        )
    ) == [
        ("a", 1, 1.5, 2, 0),
        ("a", 2, 2, 2.5, 2),
        ("b", 1, 0, 2, 1),
        ("b", 2, 2, 4, 1),
    ]


def test_district_documents_match_analysis_table(spark, tiny_dir):
    documents = dict(
        reports.district_documents(spark, tiny_dir).drop("il_kod").collect()
    )
    for row in (
        duck(tiny_dir, reports_sql.ANALYSIS_TABLE).drop_columns("il_kod").to_pylist()
    ):
        document = json.loads(documents.pop(row.pop("ilce_kod")))
        flattened = {
            name: document[name] for name in ("il_adi", "ilce_adi")
        } | document["demographics"]
        for profession, analysis in document["analysis"].items():
            assert analysis.pop("status_description")
            flattened |= {
                f"{profession}_{name}": value for name, value in analysis.items()
            }
        assert flattened == pytest.approx(row)
    assert not documents


def test_snapshot_contains_status_counts_top_provinces_and_points(
    spark, tiny_dir, tmp_path
):
    reports.dashboard_snapshot(spark, tiny_dir, str(tmp_path))
    snapshot = read_json(tmp_path, "dashboard_snapshot.json")
    for row in duck(tiny_dir, reports_sql.STATUS_SUMMARY).to_pylist():
        assert snapshot["status"][row.pop("profession")] == row
    for row in duck(tiny_dir, reports_sql.PROVINCE_GAP_LEADERS).to_pylist():
        assert snapshot["provinces"][row.pop("side")][row["rank_no"] - 1] == row
    for row in duck(tiny_dir, reports_sql.DASHBOARD_POINTS).to_pylist():
        assert snapshot["points"][row.pop("profession")][row["rank_no"] - 1] == row
