"""Tests for raw tables, CSV datasets, stored tables and the shared folder."""

import logging
from types import SimpleNamespace

import pyarrow as pa
import pytest

from staffgauge.plans import features
from staffgauge.sources import stored_table
from staffgauge.sources.datasets import read_csv, write_csv
from staffgauge.sources.stored_table import StoredTable
from staffgauge.sources.tables import SchemaError, read_table
from staffgauge.storage import resolve_output_folder, get_shared_folder
from tests.support import (
    assert_same_rows,
    frame,
    read_sample_table,
    tuples,
    write_tables,
)

NAMES = [
    "Şanlı",
    " pad ",
    'a "b", c',
    "a\r\nb",
    "a\rb",
    "a\nb",
    "\\",
    "Ã¼",
    "x" * 5000,
    "",
    None,
]


@pytest.mark.parametrize("marked", [True, False])
def test_csv_round_trip(spark, tmp_path, marked):
    records = [
        (2**40 + i, name, 0.1 * 10.0**-i if i else None) for i, name in enumerate(NAMES)
    ]
    df = frame(spark, "code BIGINT, name STRING, size DOUBLE", records)
    write_csv(df.limit(1), str(tmp_path / "set"))
    write_csv(df, str(tmp_path / "set"), byte_order_mark=marked)
    header = b"\xef\xbb\xbf" * marked + b"code,name,size\n"
    assert all(
        file.read_bytes().startswith(header) for file in tmp_path.glob("set/*.csv")
    )
    loaded_df = read_csv(
        spark, str(tmp_path / "set"), dict(df.dtypes), keep_empty_text=True
    )
    assert_same_rows(loaded_df, df, tolerance=0)


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("il_kod,ilce_kod\n1,20\n")
    (tmp_path / "b.csv").write_text("ilce_kod,il_kod\n30,1\n")
    with pytest.raises(ValueError, match="headers of .*a.csv and .*b.csv differ"):
        read_csv(spark, str(tmp_path), {"il_kod": "bigint", "ilce_kod": "bigint"})


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for existing_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(existing_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_loader_prefers_processed_folder_and_reads_mixed_encodings(spark, tmp_path):
    processed_dir = "data/processed/gida_features"
    files = {
        "gida_features/old.csv": "il_adi,il_kod,other\nstale,9,\n".encode(),
        f"{processed_dir}/a.csv": "il_adi,il_kod,other\nIğdır €,1,\n".encode("cp1254"),
        f"{processed_dir}/b.csv": '"il_adi",il_kod,other\r\nŞİ,x,\r\n'.encode(
            "utf-8-sig"
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    loaded_df = features.load_feature_table(spark, str(tmp_path), "gida")
    assert tuples(loaded_df) == [(None, "Şİ"), (1, "Iğdır €")]
    with pytest.raises(FileNotFoundError, match="No feature table for ziraat"):
        features.load_feature_table(spark, str(tmp_path), "ziraat")
    with pytest.raises(ValueError, match="Unknown profession"):
        features.load_feature_table(spark, str(tmp_path), "tekniker")


def test_read_table_enforces_schema(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        inspections=pa.table({"il_kod": [1], "denetim_sayisi": ["3"]}),
        farmland=pa.table(
            {"y2024": [5], "ilce_kod": pa.array([2], pa.int32()), "il_kod": [1]}
        ),
    )
    with pytest.raises(
        SchemaError, match="no column ilce_kod and stores denetim_sayisi as string"
    ):
        read_table(spark, input_dir, "inspections")
    expected_dtypes = [
        ("il_kod", "bigint"),
        ("ilce_kod", "bigint"),
        ("y2024", "double"),
    ]
    assert read_table(spark, input_dir, "farmland").dtypes == expected_dtypes


def test_feature_job_skips_missing_columns(spark, tiny_dir, tmp_path, caplog):
    staff = read_sample_table(tiny_dir, "staff")
    input_dir = write_tables(
        tmp_path / "raw",
        like=tiny_dir,
        staff=staff.drop_columns(
            [name for name in staff.column_names if "verimi" in name]
        ),
        farmland=read_sample_table(tiny_dir, "farmland").drop_columns("y2020"),
        livestock=read_sample_table(tiny_dir, "livestock").drop_columns("y2024"),
    )
    with caplog.at_level(logging.INFO, "staffgauge"):
        table = features.build_feature_tables(
            spark, input_dir, str(tmp_path / "out")
        ).toPandas()
        inputs_df = features.model_inputs(spark, input_dir)
    missing_columns = {"farmland_2020", "livestock_2024", "staff_efficiency"}
    assert missing_columns.isdisjoint([*table.columns, *inputs_df.columns])
    assert f"veteriner: {len(table) // 3} rows, 38 columns" in caplog.text
    assert "gida uses 32 features" in caplog.text

    row = table.dropna().query("farmland_2021 > 0").iloc[0]
    assert row.farmland_trend == pytest.approx(
        row.farmland_2024 / row.farmland_2021 - 1
    )
    assert row.livestock_per_area == pytest.approx(row.livestock_2023 / row.area)
    assert features.load_feature_tables(spark, str(tmp_path / "out")).count() == len(
        table
    )


def make_batch(spark, *rows):
    return frame(spark, "key INT, value STRING", rows)


def get_input_folders(table):
    return {file.split("/")[-2] for file in table.read().inputFiles()}


def test_stored_table_upserts_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "PARTS_PER_MERGE", 3)
    table = StoredTable(spark, str(tmp_path), ["key"])
    for key in range(4):
        table.write(make_batch(spark, (key, f"added {key}"), (9, f"changed {key}")))
    assert tuples(table.read()) == [
        *((n, f"added {n}") for n in range(4)),
        (9, "changed 3"),
    ]
    assert sorted(name[:15] for name in get_input_folders(table)) == [
        f"rows-{n:010d}" for n in (2, 3)
    ]


def test_stored_table_preserves_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "PARTS_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path), ["key"], "value IS NULL")
    expected = {}
    changes = [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (3, None),
        (1, None),
        (4, "d"),
        (3, "e"),
        (2, None),
    ]
    for key, value in changes:
        table.write(make_batch(spark, (key, value)))
        expected[key] = value
        reader = StoredTable(spark, str(tmp_path))
        assert tuples(reader.read()) == sorted(
            row for row in expected.items() if row[1]
        )
    assert spark.read.parquet(*table.read().inputFiles()).count() == 2


def test_retention_limits_folder_count_and_keeps_preexisting_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "VERSIONS_KEPT", 2)
    StoredTable(spark, str(tmp_path)).write(make_batch(spark, (0, "a")))
    preexisting_paths = set(tmp_path.iterdir())
    table = StoredTable(spark, str(tmp_path))
    for key in range(1, 42):
        table.write(make_batch(spark, (key, "a")))
    assert tuples(table.read()) == [(key, "a") for key in range(42)]
    assert len(get_input_folders(table)) == 7
    assert (
        len(list(tmp_path.glob("rows-*"))),
        len(list(tmp_path.glob("manifest-*"))),
    ) == (8, 3)
    assert preexisting_paths <= set(tmp_path.iterdir())


def test_stored_table_writes_are_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    written = [
        table.write(make_batch(spark, (1, "a")), batch_id) for batch_id in (0, 1, 1, 0)
    ]
    assert written == [True, True, False, False]
    assert tuples(table.read()) == [(1, "a"), (1, "a")]


def test_stored_table_ignores_uncommitted_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.write(make_batch(spark, (1, "whole")))
    # Simulate an interrupted write: orphaned batch files and a truncated manifest.
    make_batch(spark, (1, "half"), (2, "half")).write.parquet(
        str(tmp_path / "batch-0000000001")
    )
    (tmp_path / "manifest-0000000001").write_text('{"number": 1, "fol')
    assert tuples(table.read()) == [(1, "whole")]
    table.write(make_batch(spark, (1, "again")))
    assert tuples(table.read()) == [(1, "again")]


def unconfigured_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_each_run_gets_unique_output_path_under_shared_folder(spark):
    first, second = (resolve_output_folder(spark, None, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_unless_session_is_local():
    assert get_shared_folder(unconfigured_session("local[2]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(unconfigured_session(master))
