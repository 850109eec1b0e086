"""Tests for the indicators, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from callgauge.plans.availability.daily import (
    measure_minute_availability,
    measure_availability,
)
from callgauge.plans.availability.outages import find_outages
from callgauge.plans.availability.trends import measure_error_budget_usage
from callgauge.plans.latency.daily import estimate_p95, measure_p95
from callgauge.plans.latency.trends import find_change_points, fit_latency_to_load
from callgauge.plans.overload.daily import measure_overload
from callgauge.plans.overview.scorecard import institution_scorecard
from callgauge.plans.volume.daily import (
    count_by_side,
    count_served_calls,
    count_valid_calls,
)
from callgauge.sources.schemas import DAY_COLUMN, OPENDATA
from callgauge.sources.tables import with_local_day
from tests.support import (
    NOON,
    TODAY,
    make_opendata_report,
    make_report,
    make_reports_df,
    rows_of,
    write_tables,
)

MORNING_DEADLINE = datetime(2025, 9, 11, 11, 0)
WEEKS_LATER = NOON + timedelta(days=18)


def make_minute_reports(offset_minutes: int, **calls_by_code: int) -> list[dict]:
    ts = NOON + timedelta(minutes=offset_minutes)
    return [
        make_report(ts=ts, statuscode=code.removeprefix("c"))
        for code, call_count in calls_by_code.items()
        for _ in range(call_count)
    ]


def test_availability_counts_only_minutes_with_valid_calls(spark):
    at_threshold = make_minute_reports(0, c200=19, c500=1)
    below_threshold = make_minute_reports(1, c200=9, c408=1)
    client_errors = make_minute_reports(2, c422=1, c404=5)
    excluded = make_minute_reports(3, c404=2)
    reports_df = make_reports_df(
        spark, at_threshold + below_threshold + client_errors + excluded
    )
    metric_columns = ("minutes_disponible", "total_minutes", "volume", "disp_dia")
    assert rows_of(measure_availability(reports_df), *metric_columns) == [
        (2, 3, 31, 2 / 3)
    ]
    assert rows_of(measure_availability(reports_df, up_percent=90), "disp_dia") == [
        (1.0,)
    ]


def test_minute_timestamp_is_preserved_in_dst_gap(spark):
    reports_df = make_reports_df(
        spark, [make_report(ts=datetime(2025, 3, 9, 2, 30, 59, 999_999))]
    )
    assert rows_of(measure_minute_availability(reports_df), "minute_ts") == [
        ("2025-03-09 02:30:00",)
    ]


def test_outage_spans_midnight_but_ends_at_idle_minute(spark):
    midnight = 12 * 60
    offsets = (midnight - 1, midnight, midnight + 2)
    reports_df = make_reports_df(
        spark,
        [row for offset in offsets for row in make_minute_reports(offset, c503=2)],
    )
    assert rows_of(find_outages(reports_df), "down_minutes", "failed_calls") == [
        (1, 2),
        (2, 4),
    ]


def test_error_budget_is_exhausted_when_downtime_first_exceeds_it(spark):
    minutes_per_day = 24 * 60
    up_rows = [
        row for offset in range(1, 18) for row in make_minute_reports(offset, c200=1)
    ]
    down_rows = [
        row
        for offset in (0, minutes_per_day, 3 * minutes_per_day)
        for row in make_minute_reports(offset, c500=1)
    ]
    budget_df = measure_error_budget_usage(
        make_reports_df(spark, up_rows + down_rows), target_per_mille=900
    )
    assert rows_of(budget_df, "budget_minutes", "down_minutes", "exhausted_on") == [
        (2, 3, TODAY + timedelta(days=3))
    ]


def test_each_indicator_applies_its_own_status_filter(spark):
    statuses = ("PAIRED", "UNPAIRED", "PAIRED_INCONSISTENT", "DISCARDED", None)
    reports_df = make_reports_df(
        spark,
        [
            make_report(role=role, status=status, endpoint=f"{role} {status}")
            for role in ("CLIENT", "SERVER", "client", None)
            for status in statuses
        ],
    )

    def collect_endpoints(df) -> set[str]:
        return {endpoint for (endpoint,) in rows_of(df, "endpoint")}

    paired_or_unpaired = {"CLIENT PAIRED", "CLIENT UNPAIRED", "SERVER UNPAIRED"}
    consistent = paired_or_unpaired | {"CLIENT DISCARDED"}
    all_calls = consistent | {"CLIENT PAIRED_INCONSISTENT", "CLIENT None"}
    assert (
        collect_endpoints(measure_overload(reports_df, ["endpoint"]))
        == paired_or_unpaired
    )
    assert (
        collect_endpoints(measure_availability(reports_df))
        == collect_endpoints(measure_p95(reports_df))
        == consistent
    )
    assert (
        collect_endpoints(count_by_side(reports_df))
        == collect_endpoints(count_valid_calls(reports_df))
        == all_calls
    )


def test_p95_uses_nearest_rank_with_half_up_rounding(spark):
    rank_by_size = {1: 1, 2: 2, 10: 10, 11: 10, 30: 29, 50: 48}
    reports = [
        make_report(endpoint=f"/{size}", processtimespan=latency)
        for size in rank_by_size
        for latency in range(1, size + 1)
    ]
    p95_df = measure_p95(make_reports_df(spark, reports))
    assert dict(rows_of(p95_df, "qtd", "posicao_p95_nearest_rank")) == rank_by_size
    assert dict(rows_of(p95_df, "qtd", "p95")) == rank_by_size


def test_fractional_latencies_are_filtered_before_rounding(spark):
    latencies = {
        "tiny": 0.3,
        "half": 2.5,
        "huge": 3e9,
        "zero": 0.0,
        "unknown": float("nan"),
    }
    rows = [
        make_opendata_report(endpoint=name, processtimespan=latency)
        for name, latency in latencies.items()
    ]
    reports_df = make_reports_df(spark, rows, OPENDATA)
    exact = dict(rows_of(measure_p95(reports_df), "endpoint", "p95"))
    estimated = dict(rows_of(estimate_p95(reports_df, "int"), "endpoint", "p95_ms"))
    assert exact == {"tiny": 0, "half": 3, "huge": 3_000_000_000}
    assert estimated == {"tiny": 0, "half": 3, "huge": None}


def test_open_data_utc_and_local_dates_differ_after_utc_midnight(spark):
    reports_df = make_reports_df(
        spark, [make_opendata_report(ts_to_date=datetime(2025, 9, 11, 1))], OPENDATA
    )
    assert rows_of(count_valid_calls(reports_df), DAY_COLUMN, "clientorgid") == [
        (date(2025, 9, 11), None)
    ]
    assert rows_of(count_served_calls(with_local_day(reports_df)), DAY_COLUMN) == [
        (TODAY,)
    ]


def test_self_call_counts_as_both_client_and_server_volume(spark):
    volume_df = count_by_side(make_reports_df(spark, [make_report(clientorgid="B")]))
    assert rows_of(
        volume_df, "volume_as_server", "volume_as_client", "volume_total"
    ) == [(1, 1, 2)]


def test_change_point_is_at_latency_step_or_earliest_split_of_flat_series(spark):
    reports = [
        make_report(
            endpoint=endpoint, ts=NOON + timedelta(days=day), processtimespan=latency
        )
        for day in range(20)
        for endpoint, latency in (("/flat", 70), ("/step", 100 if day < 11 else 400))
    ]
    change_points_df = find_change_points(make_reports_df(spark, reports))
    assert rows_of(
        change_points_df, "endpoint", "change_day", "before_ms", "after_ms"
    ) == [
        ("/flat", TODAY + timedelta(days=7), pytest.approx(70), pytest.approx(70)),
        ("/step", TODAY + timedelta(days=11), pytest.approx(100), pytest.approx(400)),
    ]


def test_latency_proportional_to_load_has_slope_one(spark):
    reports = [
        make_report(ts=NOON + timedelta(minutes=load), processtimespan=load)
        for load in (1, 2, 5)
        for _ in range(load)
    ]
    fit_df = fit_latency_to_load(
        make_reports_df(spark, [*reports, make_report(serverorgid="one load")])
    )
    assert rows_of(fit_df) == [
        ("B", 8, pytest.approx(1), 0.0),
        ("one load", 1, None, None),
    ]


def test_scorecard_preserves_large_p95_precision_and_includes_idle_institutions(
    spark, tmp_path
):
    location = write_tables(
        tmp_path,
        reports_clients=[make_report(processtimespan=2**53 + 1)],
        reports_opendata=[make_opendata_report(statuscode="529")],
        institutions=[{"orgid": orgid} for orgid in ("A", "B", "idle")],
    )
    assert rows_of(
        institution_scorecard(spark, location).drop("month_start", "org_name")
    ) == [
        ("A", 1, None, None, None, 1.0),
        ("B", 1, 1.0, 2**53 + 1, 0.5, None),
        ("idle", 0, None, None, None, None),
    ]
