"""Test atomic upserts and lossless CSV round trips."""

import csv
import itertools
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from callgauge.sinks import versioned
from callgauge.sinks.commits import CommitLog
from callgauge.sinks.extracts import read_extracts, write_extracts
from callgauge.sinks.versioned import VersionedTable
from tests.support import crash_before_publishing, rows_of

SCHEMA = "day int, key string, n bigint"
KEYS = ["day", "key"]


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, col("day"))


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_new_table_is_empty(reopen):
    assert reopen().read().columns == ["day", "key", "n"]
    assert rows_of(reopen().read()) == []


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, tmp_path, reopen, counts
):
    reader = reopen()
    reopen().upsert(counts((1, "a", 1), (None, None, 1), (None, "b", 1)), KEYS)
    snapshot_df = reader.read()
    unaffected_files = reader.read(["1"]).inputFiles()

    reopen().upsert(counts((None, None, 7), (2, "c", 1)), KEYS)

    assert rows_of(reader.read()) == [
        (1, "a", 1),
        (2, "c", 1),
        (None, "b", 1),
        (None, None, 7),
    ]
    assert reader.read(["1"]).inputFiles() == unaffected_files
    assert rows_of(snapshot_df, "n") == [(1,)] * 3
    superseded = CommitLog(spark, str(tmp_path)).superseded_paths()
    assert [Path(path).name for path in superseded] == ["part=none"]


def test_accumulate_applies_each_batch_exactly_once_in_any_order(reopen, counts):
    for batch_id in (0, 1, 3, 1, 2, 0, 3):
        reopen().accumulate(counts((1, "a", 10**batch_id)), KEYS, batch_id)
    assert rows_of(reopen().read()) == [(1, "a", 1111)]
    assert not reopen().has_batch(4)


def test_groups_and_whole_partitions_can_be_deleted(reopen, counts):
    table = reopen()
    table.upsert(counts((1, "a", 1), (2, "a", 1), (2, "b", 1)), KEYS)
    table.accumulate(counts((1, "a", -1)), KEYS, 0, keep=col("n") > 0)
    table.replace_groups(counts((2, "a", 0)), KEYS, counts())
    assert rows_of(table.read()) == [(2, "b", 1)]


def test_crash_before_commit_preserves_previous_version(reopen, counts):
    reopen().accumulate(counts((1, "a", 1)), KEYS, 0)
    with crash_before_publishing():
        reopen().accumulate(counts((1, "a", 1)), KEYS, 1)
    assert rows_of(reopen().read()) == [(1, "a", 1)]

    reopen().accumulate(counts((1, "a", 1)), KEYS, 1)
    assert rows_of(reopen().read()) == [(1, "a", 2)]


def test_concurrent_write_conflict_fails_the_later_commit(reopen, counts):
    def merge_after_concurrent_commit(existing_df):
        reopen().upsert(counts((1, "faster", 1)), KEYS)
        return existing_df.unionByName(counts((1, "slower", 1)))

    with pytest.raises(FileExistsError):
        reopen().rewrite(["1"], merge_after_concurrent_commit)
    assert rows_of(reopen().read(), "key") == [("faster",)]


def test_appends_are_compacted_when_partition_exceeds_folder_limit(
    reopen, counts, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 2)
    table = reopen()
    for batch_id in (0, 1, 1, 2):
        table.append(counts((1, "a", batch_id)), batch_id)
    assert rows_of(table.read(), "n") == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1


def test_csv_extract_round_trips_special_characters(spark, tmp_path):
    special_chars = ' \t\r\n\x00\ufeff",\\#N\U0001f600'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    timestamps = itertools.cycle(
        [None, datetime.min, datetime.max, datetime(2025, 3, 9, 2, 30, 0, 10)]
    )
    rows = [
        (text, "bank", ts, text) for text, ts in zip([None, "null", *texts], timestamps)
    ]
    schema = "first string, orgid string, ts timestamp_ntz, last string"
    df = spark.createDataFrame(rows, schema)

    write_extracts(df, str(tmp_path), "orgid")

    assert rows_of(read_extracts(spark, str(tmp_path), df.schema)) == rows_of(df)
    (csv_path,) = tmp_path.glob("recipient=bank/*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        stdlib_csv_values = sorted(row["last"] for row in csv.DictReader(csv_file))
    assert stdlib_csv_values == sorted(last or "" for *_, last in rows)
