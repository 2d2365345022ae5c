"""Check ingestion of the sample deliveries against a sequential pure-Python reference."""

import csv
import html
import io
import re
import zipfile
from collections import defaultdict
from statistics import fmean

import pyarrow as pa
import pyarrow.compute as pc

from staffgauge.domain import DISTRICT_KEYS, PROFESSIONS, STAFF_COLUMNS, YEARS
from staffgauge.plans import intake
from staffgauge.plans.features_sql import STAFF_NUMBERS
from tests.support import assert_same_rows, duck, read_sample_table


def read_topic_payloads(data_dir, topic):
    files = (
        read_sample_table(data_dir, "deliveries")
        .filter(pc.field("topic") == topic)
        .to_pylist()
    )
    files.sort(key=lambda file: (file["received_at"], file["delivery_id"]))
    return [(file["delivery_id"], file["payload"]) for file in files if file["payload"]]


def number(text):
    return (
        float(text)
        if re.fullmatch(r" *[+-]?\d+(\.\d*)?([eE][+-]?\d+)? *", text or "")
        else None
    )


def whole(text):
    return (
        int(value)
        if (value := number(text)) is not None and value.is_integer()
        else None
    )


def parse_staff_number(cells, column):
    return number(cells.get(column, "").replace(",", "."))


def read_csv_records(data_dir, topic):
    """Yield (delivery ID, record number, keys, cells) for each valid record, oldest first."""
    for delivery_id, payload in read_topic_payloads(data_dir, topic):
        try:
            text = payload.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = payload.decode("cp1254", "replace")
        for record_no, cells in enumerate(
            csv.DictReader(io.StringIO(text, newline="")), start=1
        ):
            keys = tuple(whole(cells.get(key)) for key in DISTRICT_KEYS)
            if None not in (*cells, *cells.values(), *keys):
                yield delivery_id, record_no, keys, cells


def parse_sheet_rows(payload):
    """Return (row number, cells by header name) pairs, using regexes instead of an XML parser."""
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    cell_pattern = r'(?s)<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>'
    rows = defaultdict(dict)
    for column, row_no, attrs, content in re.findall(
        cell_pattern, parts[f"xl/{sheet_path}"]
    ):
        content = shared_strings[int(content[3:-4])] if '"s"' in attrs else content
        rows[int(row_no)][column] = html.unescape(re.sub("<.*?>", "", content))
    header = rows.pop(1)
    return [
        (row_no, {header[col]: text for col, text in cells.items()})
        for row_no, cells in rows.items()
    ]


def assert_rows(actual_df, expected_rows):
    assert_same_rows(
        actual_df, pa.table(list(map(list, zip(*expected_rows))), actual_df.columns)
    )


def test_staff_files(spark, data_dir):
    expected = []
    for delivery_id, record_no, keys, cells in read_csv_records(data_dir, "staff"):
        province = next(
            (cells[name] for name in ("il_adi", "il", "İl", "IL") if name in cells), ""
        )
        names = province or None, cells.get("ilce_adi") or None
        measures = (parse_staff_number(cells, column) for column in STAFF_COLUMNS)
        expected.append((delivery_id, record_no, *keys, *names, *measures))
    assert_rows(intake.read_staff_files(spark, data_dir), expected)


def test_farmland_files(spark, data_dir):
    grouped_records, expected = defaultdict(list), []
    for delivery_id, _, keys, cells in read_csv_records(data_dir, "farmland"):
        grouped_records[delivery_id, *keys].append(cells)
    for group_key, records in grouped_records.items():
        years = [year for year in YEARS if f"y{year}" in records[0]]
        sums = {
            year: sum(number(cells[f"y{year}"]) or 0.0 for cells in records)
            for year in years
        }
        baseline = sums.get(2020, sums.get(2021))
        trend = sums[2024] / baseline - 1 if baseline and 2024 in sums else 0.0
        stats = (
            (years[-1], sums[years[-1]], fmean(sums.values())) if years else (None,) * 3
        )
        expected.append((*group_key, len(records), *stats, trend))
    assert_rows(intake.read_farmland_files(spark, data_dir), expected)


def test_population_workbooks(spark, data_dir):
    expected = []
    for delivery_id, payload in read_topic_payloads(data_dir, "population"):
        for row_no, cells in (
            parse_sheet_rows(payload) if zipfile.is_zipfile(io.BytesIO(payload)) else ()
        ):
            *keys, year = (
                whole(cells.get(column)) for column in (*DISTRICT_KEYS, "yil")
            )
            if None not in keys:
                label = cells.get("gorunum_ad") or None
                population = number(cells.get("deger"))
                expected.append((delivery_id, row_no, *keys, year, label, population))
    assert_rows(intake.read_population_workbooks(spark, data_dir), expected)


def test_staff_merge(spark, data_dir):
    existing_rows = [
        tuple(row.values()) for row in duck(data_dir, STAFF_NUMBERS).to_pylist()
    ]
    staff_by_key = {row[:3]: (*row[3:], "kept", None) for row in existing_rows}
    existing_keys = set(staff_by_key)
    for delivery_id, _, keys, cells in read_csv_records(data_dir, "staff"):
        for profession, spec in PROFESSIONS.items():
            if spec.staff_columns["headcount"] in cells:
                measures = (
                    parse_staff_number(cells, column)
                    for column in spec.staff_columns.values()
                )
                outcome = (
                    "updated" if (profession, *keys) in existing_keys else "inserted"
                )
                staff_by_key[profession, *keys] = (*measures, outcome, delivery_id)
    expected = [(*key, *row) for key, row in staff_by_key.items()]
    assert_rows(intake.merge_staff_deliveries(spark, data_dir), expected)
