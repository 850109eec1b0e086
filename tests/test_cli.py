"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callgauge import cli
from callgauge.registry import QUERIES
from tests.support import TODAY, make_report, rows_of, write_tables


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    rows = [make_report(), make_report(statuscode="500")]
    location = write_tables(tmp_path / "in", reports_clients=rows)
    return lambda command: cli.main([*command.split(), "--input", location])


def test_help_and_readme_list_every_query():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in QUERIES if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_passes_options_to_query_and_saves_result(spark, run, tmp_path):
    run(
        f"availability_daily --last-day {TODAY} --up-percent 50 --save {tmp_path}/out --format csv"
    )
    saved_df = spark.read.csv(f"{tmp_path}/out", header=True)
    assert rows_of(saved_df, "volume", "disp_dia") == [("2", "1.0")]


def test_follow_processes_all_available_stream_data(run, tmp_path, capsys):
    run(f"follow valid_calls --output {tmp_path}/state --max-files 10")
    assert f"|{TODAY}|B|2|2|" in capsys.readouterr().out.replace(" ", "")
