"""Test the models against brute-force references, held-out data and synthetic patterns."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, when

from callgauge.models.attribution import (
    attribute_inconsistency,
    inconsistency_attribution,
)
from callgauge.models.clusters import client_traffic_clusters, cluster_connections
from callgauge.models.forecast import forecast_volume, volume_forecast
from callgauge.models.incidents import group_incidents, incident_grouping
from callgauge.models.lateness import late_report_model, predict_late_shares
from callgauge.operators import joins
from callgauge.sources.schemas import DAY_COLUMN, RATED_SOURCES, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports
from tests.support import (
    NOON,
    TODAY,
    TWO_SIDED_CALLS,
    TWO_SIDED_REPORTS,
    assert_same_table,
    index_by_key,
    collect_records,
    make_report,
    make_reports_df,
    rows_of,
    run_sql,
)


class TestLateness:
    DAYS = """
        SELECT ts_to_date_gmt AS ts_to_date, if(role = 'CLIENT', clientorgid, serverorgid) AS orgid,
            count(*) AS reports,
            count(*) - count(*) FILTER (arrived_at <= ts_to_date_gmt + INTERVAL 35 HOUR)
                AS late_reports
        FROM (FROM reports_clients UNION ALL FROM reports_payments)
        WHERE ts_to_date_gmt {} '2025-10-01' GROUP BY ALL
    """

    def test_outperforms_global_rate_baseline_on_held_out_days(self, spark, sample):
        train_pdf = run_sql(sample, self.DAYS.format("<")).to_pandas()
        scored_pdf = late_report_model(spark, sample).toArrow().to_pandas()

        def weighted_sse(predicted) -> float:
            return (
                scored_pdf.reports
                * (predicted - scored_pdf.late_reports / scored_pdf.reports) ** 2
            ).sum()

        global_rate = train_pdf.late_reports.sum() / train_pdf.reports.sum()
        assert weighted_sse(scored_pdf.predicted_late_rate) < 0.7 * weighted_sse(
            global_rate
        )

    def test_counts_match_sql_and_predictions_are_valid_probabilities(
        self, spark, awkward
    ):
        result_df = late_report_model(spark, awkward)
        expected = run_sql(awkward, self.DAYS.format(">="))
        assert_same_table(result_df.drop("predicted_late_rate"), expected)
        assert all(
            0 <= rate <= 1 for (rate,) in rows_of(result_df, "predicted_late_rate")
        )

    def test_held_out_arrival_times_do_not_leak_into_predictions(self, spark, awkward):
        reports_df = read_reports(spark, awkward, RATED_SOURCES)
        masked_df = reports_df.withColumn(
            "arrived_at", when(col(DAY_COLUMN) < "2025-10-01", col("arrived_at"))
        )
        full_predictions_df, masked_predictions_df = (
            predict_late_shares(df, "2025-10-01").drop("late_reports")
            for df in (reports_df, masked_df)
        )
        assert_same_table(masked_predictions_df, full_predictions_df.toArrow())

    def test_unseen_reporter_falls_back_to_global_rate(self, spark):
        tomorrow = NOON + timedelta(days=1)
        rows = [make_report()] * 3 + [
            make_report(arrived_at=None),
            make_report(clientorgid="new", ts=tomorrow),
        ]
        predictions_df = predict_late_shares(
            make_reports_df(spark, rows), tomorrow.date()
        )
        assert rows_of(predictions_df, "orgid", "predicted_late_rate") == [
            ("new", 0.25)
        ]


class TestForecast:
    FIRST_DAY = date(2025, 11, 3)

    def test_outperforms_seasonal_naive_baseline(self, spark, sample):
        daily_calls_sql = f"""
            SELECT serverorgid, ts_to_date_gmt - DATE '2025-11-03', count(*) FROM {TWO_SIDED_CALLS}
            WHERE serverorgid IS NOT NULL AND ts_to_date_gmt IS NOT NULL GROUP BY ALL
        """
        calls = Counter(
            {
                (server, day): n
                for server, day, n in rows_of(run_sql(sample, daily_calls_sql))
            }
        )
        results = {
            (server, (day - self.FIRST_DAY).days): (actual, forecast)
            for server, day, actual, forecast in rows_of(volume_forecast(spark, sample))
        }

        servers = {server for server, day in calls if day < 0}
        assert {key: actual for key, (actual, _) in results.items()} == {
            (server, day): calls[server, day] for server in servers for day in range(28)
        }
        actual, forecast = np.array(list(results.values())).T
        last_week = np.array([calls[server, day % 7 - 7] for server, day in results])
        assert forecast.min() >= 0
        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)
        assert ((forecast - actual) ** 2).sum() < 0.9 * (
            (last_week - actual) ** 2
        ).sum()

    def test_future_calls_do_not_leak_into_forecast(self, spark, awkward):
        reports_df = read_reports(spark, awkward, TWO_SIDED_SOURCES)
        full_forecast_df, history_only_forecast_df = (
            forecast_volume(df, self.FIRST_DAY).drop("actual_calls")
            for df in (
                reports_df,
                reports_df.where(col(DAY_COLUMN) < self.FIRST_DAY.isoformat()),
            )
        )
        assert_same_table(history_only_forecast_df, full_forecast_df.toArrow())

    @pytest.mark.parametrize("servers", [1, 20])
    def test_weekly_seasonality_is_robust_to_one_traffic_spike(self, spark, servers):
        def baseline_calls(days_ago: int) -> int:
            return 2 if (TODAY - timedelta(days=days_ago)).weekday() > 4 else 20

        rows = [
            make_report(ts=NOON - timedelta(days=days_ago))
            for days_ago in range(1, 141)
            for _ in range(5000 if days_ago == 70 else baseline_calls(days_ago))
        ]
        server_ids = explode(lit([f"server {number}" for number in range(servers)]))
        reports_df = make_reports_df(spark, rows).withColumn("serverorgid", server_ids)

        forecast = rows_of(
            forecast_volume(reports_df, TODAY, 7), DAY_COLUMN, "forecast_calls"
        )

        assert len(forecast) == 7 * servers
        for day, calls in forecast:
            assert calls == pytest.approx(baseline_calls((TODAY - day).days), rel=0.15)

    def test_uses_history_older_than_a_year_and_stays_positive_after_inactivity(
        self, spark
    ):
        def forecast_total(*periods: range) -> float:
            rows = [
                make_report(ts=NOON - timedelta(days=days_ago))
                for period in periods
                for days_ago in period
            ]
            forecast_df = forecast_volume(make_reports_df(spark, rows), TODAY)
            return sum(calls for (calls,) in rows_of(forecast_df, "forecast_calls"))

        baseline_total = forecast_total(range(1, 500))
        assert baseline_total == pytest.approx(28)
        assert forecast_total(range(1, 500), range(400, 500)) < 0.99 * baseline_total
        assert 5 < forecast_total(range(190, 310)) < 28


class TestAttribution:
    def test_matches_reference_implementation(self, spark, location):
        pairs_sql = f"""
            SELECT clientorgid, serverorgid, status = 'PAIRED_INCONSISTENT' FROM {TWO_SIDED_REPORTS}
            WHERE role = 'CLIENT' AND status IN ('PAIRED', 'PAIRED_INCONSISTENT')
                AND clientorgid IS NOT NULL AND serverorgid IS NOT NULL
        """
        pairs = [
            ((client, "CLIENT"), (server, "SERVER"), is_inconsistent)
            for client, server, is_inconsistent in rows_of(run_sql(location, pairs_sql))
        ]
        global_rate = sum(is_inconsistent for *_, is_inconsistent in pairs) / len(pairs)
        pair_counts = Counter(side for *sides, _ in pairs for side in sides)
        inconsistent_counts = Counter(
            side
            for *sides, is_inconsistent in pairs
            for side in sides
            if is_inconsistent
        )
        factors = dict.fromkeys(pair_counts, 1.0)
        for side_index, peer_index in [(0, 1), (1, 0)] * 20:
            exposure = Counter()
            for pair in pairs:
                exposure[pair[side_index]] += factors[pair[peer_index]]
            for side, total in exposure.items():
                factors[side] = (inconsistent_counts[side] + 1) / (
                    global_rate * total + 1
                )

        actual = {
            row[:2]: row[2:]
            for row in rows_of(inconsistency_attribution(spark, location))
        }
        assert actual == {
            side: (
                pair_counts[side],
                inconsistent_counts[side],
                pytest.approx(factor, rel=1e-9),
            )
            for side, factor in factors.items()
        }

    def test_all_factors_are_one_without_inconsistent_pairs(self, spark):
        factors_df = attribute_inconsistency(
            make_reports_df(spark, [make_report()] * 3), sweeps=1
        )
        assert rows_of(factors_df) == [
            ("A", "CLIENT", 3, 0, 1.0),
            ("B", "SERVER", 3, 0, 1.0),
        ]


class TestClusters:
    def test_profiles_match_sql_and_are_assigned_to_nearest_centroid(
        self, spark, location
    ):
        hours_sql = f"""
            SELECT clientorgid, serverorgid, list(hour(ts - INTERVAL 3 HOUR)) AS hours
            FROM {TWO_SIDED_CALLS}
            WHERE clientorgid IS NOT NULL AND serverorgid IS NOT NULL AND ts IS NOT NULL
            GROUP BY ALL
        """
        expected = index_by_key(
            run_sql(location, hours_sql), "clientorgid", "serverorgid"
        )
        actual = index_by_key(
            client_traffic_clusters(spark, location), "clientorgid", "serverorgid"
        )
        assert actual.keys() == expected.keys()
        hourly_counts = np.array(
            [np.bincount(expected[key]["hours"], minlength=24) for key in actual]
        )
        calls, profiles, clusters, distances = (
            np.array([row[name] for row in actual.values()])
            for name in ("calls", "profile", "cluster", "squared_distance")
        )

        assert np.allclose(profiles * calls[:, None], hourly_counts)
        assert set(clusters) == {0, 1, 2, 3}
        centroids = np.array(
            [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        centroid_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assert np.allclose(
            distances, centroid_distances[np.arange(len(actual)), clusters]
        )
        assert np.allclose(distances, centroid_distances.min(axis=1))

    @pytest.mark.parametrize("distinct", [1, 2, 4])
    def test_up_to_k_distinct_profiles_get_separate_clusters(self, spark, distinct):
        rows = [
            make_report(clientorgid=f"{hour}-{copy}", ts=NOON + timedelta(hours=hour))
            for hour in range(distinct)
            for copy in range(1 if hour else 50)
        ]
        clusters_df = cluster_connections(make_reports_df(spark, rows))
        assert set(rows_of(clusters_df, "cluster", "squared_distance")) == {
            (cluster, 0.0) for cluster in range(distinct)
        }


def make_call_burst(server: str, offset_minutes: int, **overrides) -> list[dict]:
    """Build ten call reports for `server`, starting `offset_minutes` after noon."""
    start = NOON + timedelta(minutes=offset_minutes)
    return [
        make_report(
            serverorgid=server, ts=start + timedelta(seconds=second), **overrides
        )
        for second in range(10)
    ]


class TestIncidents:
    def test_detects_injected_incidents_and_their_origins(self, spark):
        servers = ("core", "shop", "app", "x", "y", "z", "busy", "slow")
        rows = [
            row
            for server in servers
            for hour in range(9)
            for row in make_call_burst(server, -60 * hour)
        ]
        # A one-hour outage cascades to the server's client, then to that client's client.
        for minute in range(100, 160, 10):
            rows += make_call_burst(
                "core", minute, statuscode="503", clientorgid="shop"
            )
        rows += make_call_burst("shop", 121, statuscode="500", clientorgid="app")
        rows += make_call_burst("app", 126, processtimespan=5000)
        # A concurrent overload that is unrelated to the cascade.
        rows += make_call_burst("busy", 150, statuscode="529")
        # Three servers with no calls between them fail within minutes of each other.
        for minute, server in enumerate("yxz", start=603):
            rows += make_call_burst(server, minute, statuscode="408")
        rows += make_call_burst("slow", 900, processtimespan=2000)
        # Noise: a single failed call with outlier latency among healthy calls.
        rows += (
            make_call_burst("x", 1200)
            + make_call_burst("x", 1200, statuscode="500", processtimespan=10**12)[:1]
        )

        incidents_df = group_incidents(make_reports_df(spark, rows))

        assert rows_of(
            incidents_df, "origin_orgid", "origin_symptom", "pattern", "orgids"
        ) == [
            ("busy", "overload", "local", ["busy"]),
            ("core", "outage", "cascade", ["app", "core", "shop"]),
            ("slow", "slowdown", "local", ["slow"]),
            ("y", "outage", "shared", ["x", "y", "z"]),
        ]
        cascade = index_by_key(incidents_df, "origin_orgid")["core",]
        assert cascade["started_at"] == NOON + timedelta(minutes=100)
        assert cascade["ended_at"] == NOON + timedelta(minutes=155)
        assert (cascade["symptoms"], cascade["failed_calls"]) == (
            ["outage", "slowdown"],
            70,
        )

    def test_merges_episodes_of_one_server_across_sources(self, spark):
        clients_df = make_reports_df(spark, make_call_burst("B", 7, statuscode="529"))
        payments_df = make_reports_df(
            spark, make_call_burst("B", 1, statuscode="500"), "payments"
        )
        incidents_df = group_incidents(clients_df.unionByName(payments_df))
        assert rows_of(
            incidents_df, "origin_source", "sources", "symptoms", "calls"
        ) == [("payments", ["clients", "payments"], ["outage", "overload"], 20)]

    def test_hour_below_availability_threshold_is_an_incident(self, spark):
        def make_minute_calls(minute: int) -> list[dict]:
            return (
                make_call_burst("B", minute)
                + make_call_burst("B", minute)[:7]
                + make_call_burst("B", minute, **failure_fields)[:3]
            )

        failure_fields = {"statuscode": "500"}
        reports_df = make_reports_df(
            spark, [row for minute in range(60) for row in make_minute_calls(minute)]
        )
        actual = rows_of(
            group_incidents(reports_df), "started_at", "ended_at", "failed_calls"
        )
        assert actual == [(NOON, NOON + timedelta(hours=1), 180)]
        assert group_incidents(reports_df, up_percent=85).isEmpty()

    def test_detects_every_day_of_a_three_week_slowdown(self, spark, configure):
        configure(joins.BROADCAST_BYTES_SETTING, 0)
        configure(joins.SLICE_ROWS_SETTING, 1)
        slow_days = range(-9, 12)
        rows = [
            row
            for day in range(-60, 20)
            for minute in (1440 * day, 1440 * day + 5)
            for row in make_call_burst(
                "B", minute, processtimespan=400 if day in slow_days else 100
            )
        ]
        actual = rows_of(
            group_incidents(make_reports_df(spark, rows)),
            "started_at",
            "origin_symptom",
        )
        assert sorted(actual) == [
            (NOON + timedelta(days=day), "slowdown") for day in slow_days
        ]

    def test_incident_invariants_hold_on_dirty_data(self, spark, awkward):
        incidents = collect_records(incident_grouping(spark, awkward))
        assert incidents
        for incident in incidents:
            assert incident["started_at"] < incident["ended_at"]
            assert incident["origin_orgid"] in incident["orgids"]
            assert incident["origin_symptom"] in incident["symptoms"]
            assert (incident["pattern"] == "local") == (incident["episodes"] == 1)
            assert (
                incident["failed_calls"] + incident["overloaded_calls"]
                <= incident["calls"]
            )
