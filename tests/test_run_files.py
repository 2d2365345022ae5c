"""Tests for malformed and edge-case result files. All JSON inputs here are synthetic."""

import json
import random
from datetime import datetime

import pyarrow as pa
import pytest

from staffgauge.functions.json_values import parse_single_json
from staffgauge.plans import results, results_sql
from tests.support import (
    assert_same_rows,
    duck,
    evaluate,
    make_raw_table,
    tuples,
    write_tables,
)

TEST_RESULTS_FILE = "gida_mlp_test_results.json"


def write_studies(folder, file_name, *texts):
    """Write a data directory with one `file_name` run file per text, using study IDs from 0."""
    return versions(
        folder, *((study_id, file_name, 1, text) for study_id, text in enumerate(texts))
    )


def versions(folder, *files):
    records = (
        {
            "file_id": file_id,
            "study_id": study_id,
            "file_name": file_name,
            "written_at": datetime(2024, 1, day),
            "json_text": text,
        }
        for file_id, (study_id, file_name, day, text) in enumerate(files)
    )
    return write_tables(folder, run_files=make_raw_table("run_files", records))


def test_only_a_single_complete_json_object_is_readable(spark, tmp_path):
    valid = [
        "{}",
        ' \n{"a": NaN, "b": [-Infinity]}\n',
        '{"a": "}],\\""}',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": 1,}',
    ]
    invalid += ["[]", "null"]
    folder = write_studies(tmp_path, TEST_RESULTS_FILE, *valid, *invalid)
    files_df = results.current_run_files(spark, folder, str(tmp_path / "out"))
    expected = [True] * len(valid) + [False] * len(invalid)
    assert tuples(files_df.select("study_id", "readable")) == list(enumerate(expected))
    assert spark.read.parquet(str(tmp_path / "out/unreadable_files")).count() == len(
        invalid
    )


def test_json_validation_works_with_default_session_config(spark, tmp_path):
    injections = [
        '{"r2":0.9}],"x":[1',
        '{"r2":0.9}],"complete":true} junk',
        '{"r2":0.9},"x"] junk',
    ]
    folder = write_studies(
        tmp_path,
        TEST_RESULTS_FILE,
        '{"r2":0.5,"r2":0.6,"num_samples":12.7}',
        *injections,
    )
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    actual_df = results.collect_run_results(default_session, folder).select(
        "study_id", "r2", "num_samples"
    )
    assert tuples(actual_df) == [(0, 0.6, None)]
    assert default_session.conf.getAll == spark.newSession().conf.getAll


def test_duplicate_keys_keep_last_value_at_every_depth(spark):
    rng = random.Random(0)

    def generate_json(depth):
        kind = rng.randrange(4) if depth else 0
        size = rng.randrange(5)
        if kind == 0:
            return rng.choice([str(rng.randrange(99)), "null", '"a"', r'"}{\"a\":\\"'])
        if kind == 1:
            return f"[{','.join(generate_json(depth - 1) for _ in range(size))}]"
        keys = rng.choices(['"a":', '"b" \n:', r'"a":', '"":'], k=size)
        return f"{{{', '.join(key + generate_json(depth - 1) for key in keys)}}}"

    def keep_original_keys(pairs):
        return {key: value for key, value in pairs if len(key) < 2}

    texts = [f'{{"a": 0, "a": {generate_json(4)}}}' for _ in range(300)]
    texts.append("{" + ",".join(f'"a": {i}' for i in range(20_000)) + "}")
    actual = evaluate(spark, f"to_json({parse_single_json('x')})", "STRING", texts)
    parsed = [json.loads(text, object_pairs_hook=keep_original_keys) for text in actual]
    assert parsed == list(map(json.loads, texts))


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_validation_of_mutated_json_matches_strict_parser(spark, tmp_path):
    text = '{"r2": -1.5e-1, "a": [NaN, true, null, {"b": "x\\"y"}], "mae": 20}'
    mutated_texts = [
        text[:pos] + inserted + text[pos + num_removed :]
        for pos in range(len(text) + 1)
        for num_removed in (0, 1, len(text))
        for inserted in ("", *'{}[],:"\\0-.e \n')
    ]
    files_df = results.current_run_files(
        spark, write_studies(tmp_path, TEST_RESULTS_FILE, *mutated_texts)
    )
    readable_by_text = {
        mutated_texts[row.study_id]: row.readable for row in files_df.collect()
    }
    assert readable_by_text == {text: is_json_object(text) for text in mutated_texts}


def test_latest_file_version_takes_precedence_even_if_malformed(spark, tmp_path):
    folder = versions(
        tmp_path,
        (1, TEST_RESULTS_FILE, 2, "{"),
        (1, TEST_RESULTS_FILE, 1, '{"r2": 0.9}'),
        (2, TEST_RESULTS_FILE, 1, '{"r2": 0.9}'),
        (2, TEST_RESULTS_FILE, 1, '{"r2": 0.1}'),
        (2, f"{TEST_RESULTS_FILE}.bak", 5, '{"r2": 1}'),
        (2, TEST_RESULTS_FILE.upper(), 5, '{"r2": 1}'),
    )
    assert tuples(
        results.collect_run_results(spark, folder).select("study_id", "r2")
    ) == [(2, 0.1)]


def test_non_numeric_json_values_are_treated_as_missing(spark, tmp_path):
    text = """{"mae": "0.5", "rmse": true, "r2": 1, "mape": 1e999, "num_samples": 12.0,
               "classification_counts": {"dengede": 7, "norm_eksigi": [1]}, "model": "other"}"""
    (tmp_path / "17").mkdir()
    (tmp_path / "17" / TEST_RESULTS_FILE).write_text(text)
    expected = (17, "gida", "mlp", None, None, 1.0, None, 12, 0, 0, 7, "excellent")
    assert tuples(results.collect_run_results(spark, "", folder=str(tmp_path))) == [
        expected
    ]


def test_training_curves_align_arrays_of_unequal_length(spark, tmp_path):
    text = '{"val_loss": [NaN, 4, "3", 4, 2], "lr": [1, 1, 1, 1, 1, 1], "val_mae": 5}'
    curves_df = results.training_curves(
        spark, write_studies(tmp_path, "gida_mlp_history.json", text, "{}")
    )
    assert tuples(
        curves_df.select("epoch", "val_loss", "val_mae", "best_val_loss", "improved")
    ) == [
        (1, None, None, None, False),
        (2, 4, None, 4, True),
        (3, None, None, 4, False),
        (4, 4, None, 4, False),
        (5, 2, None, 2, True),
        (6, None, None, 2, False),
    ]


def test_early_stopping_ignores_epochs_after_stop(spark, tmp_path):
    losses = ["[5, 4, 4, 6, 3]", "[null, NaN, 1]", "[3, 2, 2]", "[]"]
    folder = write_studies(
        tmp_path, "gida_mlp_history.json", *(f'{{"val_loss": {v}}}' for v in losses)
    )
    stop_points_df = results.early_stop_points(spark, folder, patience=2).drop(
        "profession", "model_name"
    )
    assert tuples(stop_points_df) == [
        (0, 5, 4, True, 2, 4),
        (1, 3, 2, True, None, None),
        (2, 3, 3, False, 2, 2),
    ]


def test_lift_is_measured_against_the_first_baseline(spark, tmp_path):
    text = """[7, {"profession": 1},
        {"profession": "a", "augmentation": "noise", "r2": 0.25},
        {"profession": "a", "augmentation": "none", "r2": -0.5},
        {"profession": "b", "augmentation": "none", "r2": null},
        {"profession": "b", "augmentation": "none", "r2": 0.5},
        {"profession": "c", "augmentation": "none", "r2": 0}]"""
    lift_df = results.augmentation_lift(
        spark, write_studies(tmp_path, "augmentation_runs.json", text)
    )
    assert tuples(lift_df.select("run_no", "baseline_r2", "r2_lift", "lift_pct")) == [
        (3, -0.5, 0.75, -150),
        (4, -0.5, 0, 0),
        (5, None, None, None),
        (6, None, None, None),
        (7, 0, 0, None),
    ]


def test_non_object_holdout_entries_are_ignored(spark, tmp_path):
    text = """{"holdout": {"gida": {}, "ziraat": 0.5, "other": {},
                           "veteriner": {"internal_r2": 0.9, "external_r2": 0.7}},
               "province_based": []}"""
    gaps_df = results.generalization_gap(
        spark, write_studies(tmp_path, "external_test_results.json", text)
    )
    assert tuples(
        gaps_df.select("profession", "r2_gap", "internal_band", "external_band")
    ) == [
        ("gida", None, "poor", "poor"),
        ("veteriner", pytest.approx(-0.2), "excellent", "good"),
    ]


def test_study_documents_contain_all_runs(spark, data_dir):
    actual_runs = [
        {"study_id": study_id, "kind": kind, **run}
        for study_id, document in results.study_documents(spark, data_dir).collect()
        for kind, runs in json.loads(document).items()
        for run in runs
    ]
    expected = duck(data_dir, results_sql.ALL_RUNS)
    assert_same_rows(pa.Table.from_pylist(actual_runs, expected.schema), expected)
