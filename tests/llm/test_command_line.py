"""Tests for the corpus query CLI."""

from callgauge import cli
from callgauge.llm.__main__ import PARSER
from tests.support import rows_of


def test_passes_options_to_query_and_saves_result(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        f"shard_assignment --input {sample} --shards 2 --save {tmp_path}/out".split(),
        PARSER,
    )
    assert set(rows_of(spark.read.parquet(f"{tmp_path}/out"), "shard")) == {(0,), (1,)}
