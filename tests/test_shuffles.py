"""Test on synthetic reports that rows are shuffled once and skewed keys cause no oversized task."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, repeat, when

from callgauge.jobs import store
from callgauge.jobs.store import deduplicate_reports
from callgauge.operators import percentiles
from callgauge.operators.joins import split_skewed_keys
from callgauge.plans.latency.evidence import latency_p95_rule_comparison
from callgauge.plans.reporting.pairing import pair_reconciliation
from callgauge.registry import get_sql_definition
from tests.support import (
    NOON,
    assert_same_table,
    make_report,
    rows_of,
    run_sql,
    write_tables,
)

# A task size small enough that a key with a few dozen rows counts as skewed.
SMALL_TASK_BYTES = 64 * 1024


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle records written by each stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    counts.extend(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def assert_matches_sql(spark: SparkSession, query, location: str) -> None:
    assert_same_table(
        query(spark, location), run_sql(location, get_sql_definition(query))
    )


def test_detects_skewed_keys_by_bytes_and_scales_task_count_with_input(spark):
    row_id = col("id")
    key = when(row_id >= 2000, row_id).when(row_id < 5, -1)
    text = repeat(lit("x"), when(row_id < 5, 5000).otherwise(1))
    df = spark.range(20_000).select(key.alias("key"), text.alias("text"))

    non_skewed_df, skewed_df, num_tasks = split_skewed_keys(
        df, ["key"], SMALL_TASK_BYTES
    )

    assert rows_of(non_skewed_df.union(skewed_df)) == rows_of(df)
    assert set(rows_of(non_skewed_df, "key")).isdisjoint(rows_of(skewed_df, "key"))
    assert {(None,), (-1,)} <= set(rows_of(skewed_df, "key"))
    assert skewed_df.count() < 2100
    assert (
        split_skewed_keys(df.union(df), ["key"], SMALL_TASK_BYTES)[2]
        >= 2 * num_tasks - 1
        > 1
    )


def test_deduplication_shuffles_once_and_writes_one_file_per_day(spark, tmp_path):
    rows = [
        make_report(ts=NOON + timedelta(hours=hours), processtimespan=latency)
        for latency in range(30)
        for hours in range(100)
    ]
    location = write_tables(tmp_path / "in", reports_clients=rows)
    with shuffled_rows(spark) as shuffle_counts:
        deduplicated_df = deduplicate_reports(spark, location, str(tmp_path))
    assert sum(shuffle_counts) < 1.1 * len(rows)
    assert rows_of(deduplicated_df, "copies") == [(1,)] * len(rows)
    assert len(deduplicated_df.inputFiles()) == len(
        {row["ts_to_date_gmt"] for row in rows}
    )


def test_skewed_duplicates_are_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_TASK_BYTES", SMALL_TASK_BYTES)
    location = write_tables(tmp_path, reports_clients=[make_report()] * 3000)
    with shuffled_rows(spark) as shuffle_counts:
        deduplicated_df = deduplicate_reports(spark, location)
    assert sum(shuffle_counts) < 10
    assert rows_of(deduplicated_df, "copies") == [(3000,)]


@pytest.mark.parametrize("gap", [timedelta(0), timedelta(seconds=1)])
def test_skewed_timestamp_or_day_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch, gap
):
    monkeypatch.setattr(store, "_TASK_BYTES", SMALL_TASK_BYTES)
    rows = [make_report(ts=NOON + n * gap, processtimespan=n) for n in range(3000)]
    deduplicate_reports(
        spark, write_tables(tmp_path / "in", reports_clients=rows), str(tmp_path)
    )
    files = tmp_path.glob("distinct_reports/*/*.parquet")
    rows_per_file = [pq.read_metadata(file).num_rows for file in files]
    assert sum(rows_per_file) == 3000
    assert max(rows_per_file) < 600


@pytest.mark.parametrize("task_bytes", [8, SMALL_TASK_BYTES, 1 << 30])
def test_deduplication_is_null_safe_across_skew_thresholds(
    spark, tmp_path, monkeypatch, task_bytes
):
    monkeypatch.setattr(store, "_TASK_BYTES", task_bytes)
    variants = [make_report(**{column: None}) for column in make_report()]
    variants += [make_report(endpoint=path) for path in ("", "/CARDS", "/cards ")]
    arrivals = (None, NOON + timedelta(days=1), NOON, NOON)
    rows = [
        {**variant, "arrived_at": arrival}
        for arrival in arrivals
        for variant in variants
    ]
    rows += [dict.fromkeys(make_report())] * 2
    location = write_tables(tmp_path, reports_clients=rows, reports_security=rows[::3])
    assert_matches_sql(spark, deduplicate_reports, location)


def test_reconciliation_shuffles_one_row_per_connection(spark, tmp_path):
    rows = [
        make_report(clientorgid=client, role=role, processtimespan=latency + overhead)
        for latency in range(1, 501)
        for client in "ACD"
        for role, overhead in (("CLIENT", 7), ("SERVER", 0))
    ]
    location = write_tables(tmp_path, reports_clients=rows)
    with shuffled_rows(spark) as shuffle_counts:
        actual = rows_of(
            pair_reconciliation(spark, location), "server_median_ms", "latency_gap_ms"
        )
    assert sum(shuffle_counts) < 10
    assert actual == [(250, 7)] * 3


def test_skewed_connection_values_are_counted_instead_of_collected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(percentiles, "_TASK_BYTES", SMALL_TASK_BYTES)
    rows = [make_report(processtimespan=n % 7) for n in range(3000)] + [
        make_report(clientorgid="C")
    ]
    location = write_tables(tmp_path, reports_clients=rows)
    with patch.object(
        percentiles, "_list_subsets", wraps=percentiles._list_subsets
    ) as list_subsets_spy:
        assert_matches_sql(spark, pair_reconciliation, location)
    assert rows_of(list_subsets_spy.call_args.args[0], "clientorgid") == [("C",)]


@pytest.mark.parametrize("task_bytes", [8, 1 << 30])
def test_reconciliation_handles_nulls_duplicates_and_one_sided_connections(
    spark, tmp_path, monkeypatch, task_bytes
):
    monkeypatch.setattr(percentiles, "_TASK_BYTES", task_bytes)
    rows = [make_report(**{column: None}) for column in make_report()] * 2
    rows += [
        make_report(role="SERVER", processtimespan=latency)
        for latency in (0, 3, 9, 2**40, 2**41)
    ]
    rows += [
        make_report(role="SERVER", clientorgid="", processtimespan=latency)
        for latency in (None, 0, -1)
    ]
    location = write_tables(tmp_path, reports_clients=rows, reports_payments=rows[::2])
    assert_matches_sql(spark, pair_reconciliation, location)


def test_rule_comparison_shuffles_one_row_per_api(spark, tmp_path):
    rows = [
        make_report(
            serverorgid=server,
            processtimespan=latency,
            statuscode="423" if latency > 900 else "200",
        )
        for latency in range(1, 1001)
        for server in "BCD"
    ]
    location = write_tables(tmp_path, reports_clients=rows)
    with shuffled_rows(spark) as shuffle_counts:
        comparison_df = latency_p95_rule_comparison(spark, location)
        actual = rows_of(
            comparison_df, "qtd", "p95", "qtd_old", "p95_old", "difference"
        )
    assert sum(shuffle_counts) < 10
    assert actual == [(1000, 950, 900, 855, 95)] * 3


@pytest.mark.parametrize("task_bytes", [8, SMALL_TASK_BYTES, 1 << 30])
def test_rule_comparison_handles_nulls_duplicates_and_apis_with_only_status_423(
    spark, tmp_path, monkeypatch, task_bytes
):
    monkeypatch.setattr(percentiles, "_TASK_BYTES", task_bytes)
    rows = [make_report(**{column: None}) for column in make_report()] * 2
    rows += [
        make_report(endpoint="", statuscode="423"),
        make_report(endpoint="/idle", statuscode="429"),
    ]
    rows += [
        make_report(
            endpoint="/slow", statuscode=code, processtimespan=2**40 + step * int(code)
        )
        for step in range(75)
        for code in ("200", "423", "529")
    ]
    location = write_tables(tmp_path, reports_clients=rows)
    assert_matches_sql(spark, latency_p95_rule_comparison, location)
