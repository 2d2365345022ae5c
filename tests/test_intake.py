"""Tests for file ingestion and downstream merges. All input files are synthetic."""

import io
import tracemalloc
import zipfile
from datetime import datetime

import pyarrow.compute as pc
import pytest

from staffgauge.domain import PROFESSIONS
from staffgauge.plans import features, importing, intake
from staffgauge.plans.features_sql import STAFF_NUMBERS, WORKLOAD_TOTALS, YEARLY_TOTALS
from staffgauge.sources import workbooks
from staffgauge.sources.datasets import write_csv
from staffgauge.sources.deliveries import intake_log, parse_deliveries
from staffgauge.sources.tables import read_table
from staffgauge.sources.workbooks import UnreadableWorkbookError, read_first_sheet
from tests.support import (
    assert_same_rows,
    duck,
    make_raw_table,
    read_sample_table,
    tuples,
    write_tables,
)

RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
FINITE_YEARS = "CASE WHEN isfinite(COLUMNS('^y2')) THEN COLUMNS('^y2') END"


def make_workbook(rows_xml, shared=""):
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml, after a draft sheet."""
    sheets = (
        '<sheets><sheet name="Data" r:id="b"/><sheet name="Draft" r:id="a"/></sheets>'
    )
    parts = {
        "_rels/.rels": f'<R><L Id="w" Type="{RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></R>',
        "xl/workbook.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": f"""<R>
            <L Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <L Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <L Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/></R>""",
        "xl/strings.xml": f"<sst {SPREADSHEET_XMLNS}>{shared}</sst>",
        "xl/worksheets/sheet1.xml": "not read",
        "xl/worksheets/sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def texts(*values):
    return "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)


POPULATION_WORKBOOK = make_workbook(
    f"""<row>{texts("deger", "ilce_kod", "il_kod", "yil", "gorunum_ad")}</row>
    <row><c><v>1.5E3</v></c><c><v>7</v></c>{texts(" 45.0")}
        <c><v>2024</v></c><c t="s"><v>0</v></c></row>
    <row r="3"><c r="A3"/></row>
    <row r="5"><c r="B5"><v>8</v></c><c r="C5"><v>45</v></c><c r="D5"><v>2024.5</v></c></row>
    <row><c t="b"><v>1</v></c>{texts("9", "45", "9999999999", " x ")}</row>
    <row>{texts("1,5", "9.5", "45")}</row>""",
    shared="<si><r><t>Reşit: </t></r><r><t>Evet</t></r><rPh><t>reading aid</t></rPh></si>",
)


def delivered(folder, *files, **tables):
    """Write a data folder from (id, topic, payload[, arrival day]) deliveries and extra tables."""
    records = (
        {
            "delivery_id": delivery_id,
            "topic": topic,
            "file_name": "file",
            "received_at": datetime(2024, 1, *(day or [1])),
            "payload": payload.encode() if isinstance(payload, str) else payload,
        }
        for delivery_id, topic, payload, *day in files
    )
    return write_tables(
        folder, deliveries=make_raw_table("deliveries", records), **tables
    )


def test_reads_staff_files_with_mixed_encodings_and_schemas(spark, tmp_path):
    first_csv = 'ilce_kod,IL,İl,il_kod,gida_muhendisi\r\n\r\n7,x,Iğdır,045,"1,5"\r\n8,x,,45.0,1d\r\n'
    second_csv = '"il_kod",ilce_kod,ilce_adi\n1,2\n1,2," a\n""b"""\n1,2.5,c\n1,2,c,d\n1,3,"cut sh'
    input_dir = delivered(
        tmp_path,
        (1, "staff", first_csv.encode("cp1254") + b"9,x,\x81,45,2"),
        (2, "staff", second_csv.encode("utf-8-sig")),
        (3, "staff", "il_kod\n1\n"),
        (4, "staff", None),
        (5, "farmland", "il_kod,ilce_kod\n1,2\n"),
    )
    staff_df = intake.read_staff_files(spark, input_dir, str(tmp_path / "out"))
    assert tuples(staff_df.select(*staff_df.columns[:6], "gida_muhendisi")) == [
        (1, 1, 45, 7, "Iğdır", None, 1.5),
        (1, 2, 45, 8, None, None, None),
        (1, 3, 45, 9, "\N{REPLACEMENT CHARACTER}", None, 2.0),
        (2, 2, 1, 2, None, ' a\n"b"', None),
        (2, 5, 1, 3, None, "cut sh", None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine/staff"))
    assert tuples(quarantine_df.select("delivery_id", "record_no", "reason")) == [
        (2, 1, "too few cells"),
        (2, 3, "no valid key"),
        (2, 4, "too many cells"),
        (3, 1, "no valid key"),
    ]
    assert_same_rows(
        intake.delivery_rejections(spark, input_dir), quarantine_df.drop("cells")
    )


def test_farmland_year_columns_are_resolved_per_file(spark, tmp_path):
    input_dir = delivered(
        tmp_path,
        (
            1,
            "farmland",
            'il_kod,ilce_kod,y2021,y2024\n1,2,60, 150 \n1,2,40,"1,5"\n1,3,0,9\n',
        ),
        (2, "farmland", "il_kod,ilce_kod,y2020,y2021,y2024\n1,2,,100,300\n"),
        (3, "farmland", "y2023,y2020,il_kod,ilce_kod\n,8,1,2\n"),
        (4, "farmland", "il_kod,ilce_kod,y2019\n1,2,5\n"),
    )
    assert tuples(intake.read_farmland_files(spark, input_dir)) == [
        (1, 1, 2, 2, 2024, 150, 125, 0.5),
        (1, 1, 3, 1, 2024, 9, 4.5, 0),
        (2, 1, 2, 1, 2024, 300, 400 / 3, 0),
        (3, 1, 2, 1, 2023, 0, 4, 0),
        (4, 1, 2, 1, None, None, None, 0),
    ]


def test_reads_workbooks_from_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.xlsx").write_bytes(POPULATION_WORKBOOK)
    (tmp_path / "in/cut.xlsx").write_bytes(POPULATION_WORKBOOK[:-50])
    df = intake.read_population_workbooks(
        spark, "", str(tmp_path), folder=str(tmp_path / "in")
    )
    assert tuples(df.drop("delivery_id")) == [
        (2, 45, 7, 2024, "Reşit: Evet", 1500),
        (5, 45, 8, None, None, None),
        (6, 45, 9, None, " x ", None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine/population"))
    reasons_df = quarantine_df.selectExpr(
        "substring_index(file_name, '/', -1)", "record_no", "reason"
    )
    assert tuples(reasons_df) == [
        ("cut.xlsx", None, "unreadable file"),
        ("good.xlsx", 7, "no valid key"),
    ]


def test_corrupt_workbook_reads_correctly_or_raises_unreadable_error():
    expected = list(read_first_sheet(POPULATION_WORKBOOK))
    for offset in range(len(POPULATION_WORKBOOK)):
        corrupted = (
            POPULATION_WORKBOOK[:offset]
            + bytes([POPULATION_WORKBOOK[offset] ^ 0xFF])
            + POPULATION_WORKBOOK[offset + 1 :]
        )
        try:
            rows = read_first_sheet(corrupted)
        except UnreadableWorkbookError:
            continue
        assert list(rows) == expected


def test_large_sheet_is_streamed_and_trailing_corruption_raises_eagerly(monkeypatch):
    monkeypatch.setattr(workbooks, "MAX_HELD_ROWS", 100)
    rows_xml = "".join(
        f"<row>{texts(row_number, 'x' * 200)}</row>" for row_number in range(1, 20_001)
    )
    payload = make_workbook(rows_xml)
    tracemalloc.start()
    match_count = sum(
        cells[1] == str(row_number) for row_number, cells in read_first_sheet(payload)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert match_count == 20_000 and peak_bytes < len(rows_xml) / 4
    for malformed_row in ("<row>", '<row><c t="s"><v>9</v></c></row>', '<row r="7"/>'):
        with pytest.raises(UnreadableWorkbookError):
            read_first_sheet(make_workbook(rows_xml + malformed_row))


def test_every_delivery_is_logged(spark, tmp_path):
    input_dir = delivered(
        tmp_path,
        (1, "STAFF", None),
        (2, "staff", b""),
        (3, "population", "not a workbook"),
        (4, "population", POPULATION_WORKBOOK),
        (5, "farmland", b"il_kod,ilce_kod,land_use\n1,2,ba\xf0\n\nx,2,a\n"),
        (6, "staff", "\n"),
        (
            7,
            "staff",
            "il_kod,ilce_kod,ilce_adi\n"
            + f"1,2,{'x' * 200_000}\n"
            + "1,2,a\n" * 25_000,
        ),
    )
    assert tuples(
        intake_log(parse_deliveries(read_table(spark, input_dir, "deliveries")))
    ) == [
        (1, "STAFF", "ignored", None, 0, 0),
        (2, "staff", "empty", None, 0, 0),
        (3, "population", "unreadable", None, 0, 0),
        (4, "population", "loaded", None, 3, 1),
        (5, "farmland", "loaded", "windows-1254", 1, 1),
        (6, "staff", "loaded", "utf-8", 0, 0),
        (7, "staff", "loaded", "utf-8", 25_001, 0),
    ]


FOOD_STAFF_HEADER = "il_kod,ilce_kod,gida_muhendisi\n"
CORRECTIONS = [
    (1, "staff", FOOD_STAFF_HEADER + "1,2,7\n1,2,\n", 3),
    (2, "staff", FOOD_STAFF_HEADER + "1,2,8\n5,6,1\n", 2),
    (3, "staff", FOOD_STAFF_HEADER + "5,6,2\n", 2),
]


@pytest.mark.parametrize(
    "runs", [[[0, 1, 2]], [[0], [1], [2, 0]]], ids=["at once", "in batches"]
)
def test_staff_merge_is_independent_of_batching(spark, tmp_path, runs):
    district = {
        "il_kod": 1,
        "ilce_kod": 2,
        "veteriner_hekim": "3",
        "gida_muhendisi": "4",
    }
    for run_index, file_indices in enumerate(runs):
        files = (CORRECTIONS[i] for i in file_indices)
        input_dir = delivered(
            tmp_path / str(run_index), *files, staff=make_raw_table("staff", [district])
        )
        merged_df = intake.merge_staff_deliveries(
            spark, input_dir, str(tmp_path / "out")
        )
    assert tuples(merged_df.drop("staff_age", "staff_efficiency")) == [
        ("gida", 1, 2, None, "updated", 1),
        ("gida", 5, 6, 2, "inserted", 3),
        ("veteriner", 1, 2, 3, "kept", None),
        ("ziraat", 1, 2, None, "kept", None),
    ]


def test_incremental_workload_refresh_counts_each_record_once(
    spark, tiny_dir, tmp_path
):
    before_cutoff = pc.field("received_at") < datetime(2024, 12, 20)
    initial_workload = read_sample_table(tiny_dir, "workload").filter(before_cutoff)
    output_dir = str(tmp_path / "out")
    intake.refresh_workload_totals(
        spark, write_tables(tmp_path / "raw", workload=initial_workload), output_dir
    )
    refreshed = intake.refresh_workload_totals(spark, tiny_dir, output_dir).toArrow()
    expected = duck(tiny_dir, WORKLOAD_TOTALS).drop_columns("entries")
    assert_same_rows(refreshed.select(expected.column_names), expected)
    assert_same_rows(
        intake.refresh_workload_totals(spark, tiny_dir, output_dir), refreshed
    )


def test_late_arriving_records_are_not_lost_or_double_counted(spark, tmp_path):
    records = []

    def append_and_refresh(*new_records):
        for district, work_count, month, day in new_records:
            key = {"il_kod": 1, "ilce_kod": district, "profession": "gida"}
            records.append(
                {
                    **key,
                    "islem_adeti": work_count,
                    "received_at": datetime(2024, month, day),
                }
            )
        input_dir = write_tables(
            tmp_path / str(len(records)), workload=make_raw_table("workload", records)
        )
        totals_df = intake.refresh_workload_totals(
            spark, input_dir, str(tmp_path / "out")
        )
        return tuples(
            totals_df.select("ilce_kod", "work_count", "previous_count", "outcome")
        )

    unchanged_row = (2, 5, 5, "kept")
    assert append_and_refresh((1, 1, 3, 1), (2, 5, 3, 1), (1, 10, 12, 5)) == [
        (1, 11, 1, "updated"),
        unchanged_row,
    ]
    totals_with_late_records = append_and_refresh((1, 100, 12, 5), (1, 1000, 6, 1))
    assert (
        totals_with_late_records
        == append_and_refresh()
        == [(1, 1111, 11, "updated"), unchanged_row]
    )
    assert append_and_refresh((1, 10_000, 12, 6)) == [
        (1, 11_111, 1111, "updated"),
        unchanged_row,
    ]
    del records[0]
    with pytest.raises(ValueError, match="are gone"):
        append_and_refresh()


def test_import_cleans_deduplicates_and_quarantines(spark, tmp_path):
    timestamps = [
        "2024-03-09 07:00:00",
        "2024-02-30 09:00:00",
        "2024-03-09",
        "2024-03-09T07:00:00",
    ]
    workload_csv = "worked_at,ilce_kod,il_kod,islem_adeti\n" + "".join(
        f"{t},7,1,2.0\n" for t in timestamps
    )
    latest_staff_csv = (
        'il_kod,ilce_kod,il_adi,gida_muhendisi\n1,7,old,1\n1,7,Muğla," 2,5"\n1,x,a,1\n'
    )
    files = [
        ("staff", 2, latest_staff_csv),
        ("staff", 1, "ilce_kod,il_kod,il\n7,2,a\n008,1.0,b\n9\n"),
        (
            "district_areas",
            1,
            'il_kod,ilce_kod,yuzolcum,clerk\n1,7,"12,5",a\n1,7,12.5,b\n',
        ),
        ("workload", 3, workload_csv),
        *(
            ("population", 1, "cut short"),
            ("farmland", 1, ""),
            ("Staff", 1, "il_kod\n1\n"),
        ),
    ]
    exports = (
        {
            "export_id": export_id,
            "table_name": table,
            "profession": "gida",
            "received_at": datetime(2024, 1, day),
            "payload": text.encode("windows-1254"),
        }
        for export_id, (table, day, text) in enumerate(files)
    )
    input_dir = write_tables(
        tmp_path / "raw", exports=make_raw_table("exports", exports)
    )
    imported_df = importing.import_tables(spark, input_dir, str(tmp_path / "out"))
    non_null_values = [
        tuple(value for value in row if value is not None)
        for row in tuples(imported_df)
    ]
    received_at = datetime(2024, 1, 3)
    assert non_null_values == [
        ("district_areas", 2, 1, 1, 7),
        ("district_areas", 2, 2, 1, 7, 12.5),
        ("staff", 0, 2, 1, 7, "Muğla", " 2,5"),
        ("staff", 1, 2, 1, 8),
        ("workload", 3, 1, 1, 7, "gida", 2, datetime(2024, 3, 9, 7), received_at),
        *(
            ("workload", 3, record_no, 1, 7, "gida", 2, received_at)
            for record_no in (2, 3, 4)
        ),
    ]
    assert tuples(spark.read.parquet(str(tmp_path / "out/quarantine/records"))) == [
        ("staff", 0, 1, "superseded"),
        ("staff", 0, 3, "no valid key"),
        ("staff", 1, 1, "superseded"),
        ("staff", 1, 3, "too few cells"),
    ]
    rejected_files_df = spark.read.parquet(str(tmp_path / "out/quarantine/files"))
    assert [row[-1] for row in tuples(rejected_files_df)] == [
        "unreadable",
        "empty",
        "unrecognized",
    ]
    assert features.build_feature_tables(spark, str(tmp_path / "out")).count() == 9


def test_imports_exported_files_as_raw_tables(spark, tiny_dir, tmp_path):
    exports_dir = tmp_path / "exports"
    raw_dir = str(tmp_path / "raw")
    for table in (
        "staff",
        "district_areas",
        "farmland",
        "production",
        "livestock",
        "inspections",
    ):
        write_csv(read_table(spark, tiny_dir, table), str(exports_dir / f"{table}.csv"))
    (exports_dir / "population.xlsx").write_bytes(POPULATION_WORKBOOK)
    for name in PROFESSIONS:
        workload_csv = (
            'il_kod,ilce_kod,islem_adeti,islem_suresi\n"45.0","007",3,\n"x","7",1,1\n'
        )
        (exports_dir / f"workload_{name}.csv").write_text(workload_csv)

    imported_df = importing.import_tables(spark, "", raw_dir, folder=str(exports_dir))
    rejected_df = spark.read.parquet(f"{raw_dir}/quarantine/records")
    assert [
        df.filter("table_name = 'workload'").count()
        for df in (imported_df, rejected_df)
    ] == [3, 3]
    assert_same_rows(
        features.staff_numbers(spark, raw_dir), duck(tiny_dir, STAFF_NUMBERS)
    )
    # Infinite values in an export do not parse as numbers, so they are imported as null.
    finite_tables = {
        table: duck(tiny_dir, f"SELECT il_kod, ilce_kod, {FINITE_YEARS} FROM {table}")
        for table in ("farmland", "production", "livestock")
    }
    expected = duck(
        write_tables(tmp_path / "finite", tiny_dir, **finite_tables), YEARLY_TOTALS
    )
    assert_same_rows(features.yearly_totals(spark, raw_dir), expected)
    assert tuples(features.latest_adult_population(spark, raw_dir)) == [
        (45, 7, 2024, 1500)
    ]
    assert set(tuples(features.workload_totals(spark, raw_dir))) == {
        (name, 45, 7, 3, 0, 1) for name in PROFESSIONS
    }
