"""Registry of the queries and streams that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from callgauge.jobs import (
    extracts,
    indicators,
    ingest,
    late_reports,
    latency_history,
    report_history,
    store,
    versions,
)
from callgauge.models import attribution, clusters, forecast, incidents, lateness
from callgauge.plans.availability import daily as availability
from callgauge.plans.availability import failures, outages
from callgauge.plans.availability import trends as availability_trends
from callgauge.plans.latency import daily as latency
from callgauge.plans.latency import evidence
from callgauge.plans.latency import monthly as monthly_latency
from callgauge.plans.latency import trends as latency_trends
from callgauge.plans.overload import capacity
from callgauge.plans.overload import daily as overload
from callgauge.plans.overview import scorecard
from callgauge.plans.quality import audit, discrepancies
from callgauge.plans.reporting import gaps, pairing, timeliness
from callgauge.plans.volume import daily as volume
from callgauge.plans.volume import monthly as monthly_volume
from callgauge.plans.volume import outliers, products
from callgauge.streaming import aggregates as live_aggregates
from callgauge.streaming import availability as live_availability
from callgauge.streaming import pairing as live_pairing
from callgauge.streaming import volume as live_volume
from callgauge.streaming.base import Stream

# A query takes a SparkSession, a data location and optional parameters.
Query = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "availability": (
        availability.availability_daily,
        availability.availability_minutes,
        availability.product_availability,
        availability_trends.availability_monthly_ranking,
        availability_trends.availability_trailing,
        availability_trends.error_budget_monthly,
        outages.outage_episodes,
        outages.outage_client_impact,
        outages.shared_outage_minutes,
        failures.failure_explanations,
    ),
    "latency": (
        latency.latency_p95_exact_daily,
        latency.latency_p95_exact_one_api,
        latency.latency_p95_opendata_exact,
        latency.latency_p95_opendata_approx,
        latency.latency_p95_clients_approx,
        evidence.latency_p95_for_requests,
        evidence.latency_p95_rule_comparison,
        evidence.slow_calls,
        monthly_latency.product_latency_percentiles,
        monthly_latency.latency_limit_breaches,
        latency_trends.latency_change_points,
        latency_trends.latency_load_fit,
    ),
    "volume": (
        volume.volume_by_side,
        volume.volume_opendata,
        volume.valid_calls_daily,
        monthly_volume.volume_month_over_month,
        monthly_volume.top_clients_per_server,
        monthly_volume.status_code_mix,
        products.product_volume_rollup,
        products.api_version_adoption,
        products.distinct_usage_approx,
        outliers.volume_anomalies,
        outliers.heavy_routes_approx,
    ),
    "overload": (
        overload.overload_rate_daily,
        capacity.overload_by_load,
        capacity.peak_load_daily,
    ),
    "quality": (
        audit.report_quality_audit,
        audit.audit_sample,
        audit.endpoint_template_matching,
        discrepancies.indicator_exclusions,
        discrepancies.opendata_day_reconciliation,
    ),
    "overview": (scorecard.institution_scorecard,),
    "models": (
        lateness.late_report_model,
        forecast.volume_forecast,
        attribution.inconsistency_attribution,
        clusters.client_traffic_clusters,
        incidents.incident_grouping,
    ),
    "replays": (
        live_aggregates.stream_valid_calls,
        live_aggregates.stream_report_rate,
        live_aggregates.stream_overload_windows,
        live_aggregates.stream_p95_hourly,
        live_availability.stream_availability,
        live_availability.stream_availability_changes,
        live_volume.stream_daily_close,
        live_volume.stream_distinct_volume,
        live_pairing.stream_pairing_status,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}

STREAMS: dict[str, type[Stream]] = {
    "valid_calls": live_aggregates.ValidCallsStream,
    "report_rate": live_aggregates.ReportRateStream,
    "overload_windows": live_aggregates.OverloadWindowsStream,
    "p95_hourly": live_aggregates.HourlyLatencyStream,
    "availability": live_availability.AvailabilityStream,
    "availability_changes": live_availability.AvailabilityAlertStream,
    "daily_close": live_volume.DailyCloseStream,
    "distinct_volume": live_volume.DistinctVolumeStream,
    "pairing_status": live_pairing.PairingStatusStream,
}


def get_sql_definition(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query with default parameters, or None if missing."""
    package = inspect.getmodule(query).__package__
    sql_file = resources.files(package) / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
