"""Tests for running the corpus jobs from the CLI."""

from staffgauge import cli
from staffgauge.llm import jobs


def test_jobs_are_exposed_as_cli_commands(spark, tiny_dir, tmp_path, capsys):
    assert len(cli.discover_jobs([jobs])) == 13
    cli.main(["token-frames", tiny_dir, "--output-dir", str(tmp_path)], [jobs])
    assert "ids_crc32" in capsys.readouterr().out
    assert (tmp_path / "manifest.json").exists()
