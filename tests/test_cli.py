"""Tests for the command-line interface."""

import pandas as pd
import pytest

from staffgauge import cli
from tests.support import read_json


def test_job_discovery_excludes_helper_functions():
    commands = cli.discover_jobs().keys()
    assert {
        "gap-table",
        "evaluate-models",
        "holdout-studies",
        "stream-file-intake",
    } <= commands
    assert commands.isdisjoint({"read-sources", "training-sets", "load-feature-table"})


def test_every_command_supports_help(capsys):
    parser = cli.build_parser()
    for command in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
    assert "--patience" in capsys.readouterr().out


def test_report_is_printed_and_saved(spark, tiny_dir, tmp_path, capsys):
    output_path = str(tmp_path / "top")
    cli.main(
        [
            "top-surpluses",
            tiny_dir,
            "--profession=gida",
            "--limit=2",
            "--save-as",
            output_path,
        ]
    )
    assert "rank_no" in capsys.readouterr().out
    assert list(pd.read_parquet(output_path)["profession"]) == ["gida", "gida"]


def test_settings_are_exposed_as_cli_options(spark, tiny_dir, tmp_path):
    cli.main(
        ["train-norm-model", tiny_dir, "--output-dir", str(tmp_path), "--rounds", "3"]
    )
    assert read_json(tmp_path, "veteriner_splines_results.json")["rounds_trained"] == 3


def test_invalid_argument_exits_with_error_message(spark, tiny_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["train-norm-model", tiny_dir, "--family", "transformer"])
    assert "Unknown model 'transformer'" in capsys.readouterr().err
