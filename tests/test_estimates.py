"""Tests that approximate aggregates stay within their stated error bounds."""

import math
import random
from collections import Counter

import pytest

from callgauge.jobs.latency_history import latency_summary_rollup
from callgauge.plans.latency.daily import (
    estimate_p95,
    latency_p95_clients_approx,
    latency_p95_opendata_approx,
)
from callgauge.plans.quality.audit import audit_sample
from callgauge.plans.volume.products import distinct_usage_approx
from callgauge.sources.schemas import API_KEYS, DAY_COLUMN
from callgauge.streaming.aggregates import stream_p95_hourly
from tests.support import (
    IS_CALL,
    TWO_SIDED_CALLS,
    index_by_key,
    collect_records,
    make_report,
    make_reports_df,
    run_sql,
)

IS_TIMED = """
    status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0 AND isfinite(processtimespan::DOUBLE)
"""
LEGACY_FILTER = (
    "statuscode != '423' AND ts_to_date_gmt BETWEEN '2025-03-01' AND '2025-09-30'"
)
SORTED_TIMES = "list_sort(list(processtimespan)) AS times"


def percentile_bounds(
    sorted_values: list, low_percentile: int, high_percentile: int
) -> tuple:
    size = len(sorted_values)
    return (
        sorted_values[max(size * low_percentile // 100, 1) - 1],
        sorted_values[-(-size * high_percentile // 100) - 1],
    )


def assert_p95_within_one_percent_of_ranks(
    result_df, exact_table, keys, max_value=math.inf
):
    actual = index_by_key(result_df, *keys)
    expected = index_by_key(exact_table, *keys)
    assert actual.keys() == expected.keys() and actual
    for key, group in expected.items():
        low, high = (
            math.floor(latency + 0.5)
            for latency in percentile_bounds(group["times"], 94, 96)
        )
        estimate = actual[key]["p95_ms"]
        assert actual[key]["requests_count"] == len(group["times"])
        assert high > max_value if estimate is None else low <= estimate <= high


def test_open_data_p95(spark, location):
    exact_sql = f"""
        SELECT ts_to_date_gmt AS ts_to_date, organisationid AS serverorgid, endpoint, httpmethod,
            {SORTED_TIMES}
        FROM reports_opendata WHERE {IS_TIMED} AND {LEGACY_FILTER} GROUP BY ALL
    """
    result_df = latency_p95_opendata_approx(spark, location)
    assert_p95_within_one_percent_of_ranks(
        result_df, run_sql(location, exact_sql), (DAY_COLUMN, *API_KEYS), 2**31 - 1
    )


def test_customer_data_p95(spark, location):
    exact_sql = f"""
        SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, {SORTED_TIMES}
        FROM reports_clients WHERE {IS_CALL} AND {IS_TIMED} AND {LEGACY_FILTER} GROUP BY ALL
    """
    result_df = latency_p95_clients_approx(spark, location)
    assert_p95_within_one_percent_of_ranks(
        result_df, run_sql(location, exact_sql), (DAY_COLUMN, *API_KEYS)
    )


def test_p95_of_large_group_merged_across_partitions(spark):
    latencies = random.Random(1).sample(range(1, 60_001), 60_000)
    reports_df = make_reports_df(
        spark, [make_report(processtimespan=latency) for latency in latencies]
    ).repartition(40)
    assert estimate_p95(reports_df).first()["p95_ms"] == pytest.approx(57_000, abs=60)


def test_streaming_hourly_p95(spark, location):
    exact_sql = f"""
        SELECT serverorgid, date_trunc('hour', ts) AS hour_start, {SORTED_TIMES}
        FROM reports_security WHERE {IS_CALL} AND {IS_TIMED} AND ts IS NOT NULL GROUP BY ALL
    """
    result_df = stream_p95_hourly(spark, location)
    keys = ("serverorgid", "hour_start")
    assert_p95_within_one_percent_of_ranks(
        result_df, run_sql(location, exact_sql), keys
    )


def test_percentiles_from_stored_summaries(spark, location):
    exact_sql = f"""
        SELECT serverorgid, period, date_trunc(period, ts_to_date_gmt)::DATE AS period_start,
            {SORTED_TIMES}
        FROM (SELECT *, unnest(['week', 'month']) AS period FROM reports_clients)
        WHERE {IS_CALL} AND {IS_TIMED} AND ts_to_date_gmt IS NOT NULL GROUP BY ALL
    """
    keys = ("serverorgid", "period", "period_start")
    actual = index_by_key(latency_summary_rollup(spark, location), *keys)
    expected = index_by_key(run_sql(location, exact_sql), *keys)
    assert actual.keys() == expected.keys()
    for key, group in expected.items():
        assert actual[key]["qtd"] == len(group["times"])
        for percentile in (50, 95):
            low, high = percentile_bounds(group["times"], percentile, percentile)
            assert 0.9925 * low <= actual[key][f"p{percentile}_ms"] <= 1.0075 * high


def test_approx_distinct_client_server_pairs(spark, location):
    exact_sql = f"""
        SELECT product, date_trunc('month', ts_to_date_gmt)::DATE AS month_start, count(*) AS calls,
            count(DISTINCT (clientorgid, serverorgid)) AS pairs,
            count(DISTINCT (clientorgid, serverorgid, ts_to_date_gmt)) AS pair_days
        FROM {TWO_SIDED_CALLS} JOIN api_endpoints USING (endpoint)
        WHERE clientorgid IS NOT NULL AND serverorgid IS NOT NULL AND ts_to_date_gmt IS NOT NULL
        GROUP BY product, ROLLUP (month_start)
    """
    actual = index_by_key(
        distinct_usage_approx(spark, location), "product", "month_start"
    )
    expected = index_by_key(run_sql(location, exact_sql), "product", "month_start")
    assert actual.keys() == expected.keys()
    for key, group in expected.items():
        assert actual[key]["calls"] == group["calls"]
        for column in ("pairs", "pair_days"):
            assert actual[key][column] == pytest.approx(group[column], rel=0.03, abs=1)


def test_audit_sample_contains_source_reports_from_every_stratum(spark, location):
    population_sql = """
        SELECT if(role = 'CLIENT', clientorgid, serverorgid) AS orgid,
            * EXCLUDE (processtimespan, ts_to_date_gmt)
        FROM reports_clients
    """
    reports = collect_records(run_sql(location, population_sql))
    sampled = index_by_key(
        audit_sample(spark, location), "orgid", "status", "draw_number"
    )

    def to_multiset(rows) -> Counter:
        return Counter(tuple(row[column] for column in reports[0]) for row in rows)

    stratum_sizes = Counter((row["orgid"], row["status"]) for row in reports)
    assert {key: row["stratum_rows"] for key, row in sampled.items()} == {
        (*stratum, draw_number): size
        for stratum, size in stratum_sizes.items()
        for draw_number in range(1, min(size, 20) + 1)
    }
    assert to_multiset(sampled.values()) <= to_multiset(reports)
