"""Checks on the upstream step that pairs the client and server reports of a call."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count_if, least, size, when

from callgauge.functions import rules
from callgauge.functions.arithmetic import null_as_false, ratio, sum_where
from callgauge.functions.clock import Day, DayWindow, month_start
from callgauge.operators.percentiles import exact_percentiles
from callgauge.operators.timeline import distance_to_nearest
from callgauge.sources.schemas import DAY_COLUMN, RATED_SOURCES, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports

_CONNECTION_DAY_KEYS = ("source", DAY_COLUMN, "serverorgid", "clientorgid")
_ROUTE_KEYS = ("source", "serverorgid", "clientorgid", "endpoint", "httpmethod")


def reconcile_pairs(reports: DataFrame) -> DataFrame:
    """Compare each side's paired count and median latency per source, day, server and client."""
    paired = reports.filter(
        rules.has_status(rules.PAIRED) & rules.has_role(rules.CLIENT, rules.SERVER)
    )
    latency = when(col("processtimespan") > 0, col("processtimespan"))
    role_filters = {
        "client": rules.has_role(rules.CLIENT),
        "server": rules.has_role(rules.SERVER),
    }
    return exact_percentiles(
        paired, _CONNECTION_DAY_KEYS, latency, {"median_ms": 50}, role_filters
    ).select(
        *_CONNECTION_DAY_KEYS,
        col("client_row_count").alias("client_reports"),
        col("server_row_count").alias("server_reports"),
        (col("client_row_count") - col("server_row_count")).alias("count_gap"),
        "client_median_ms",
        "server_median_ms",
        (col("client_median_ms") - col("server_median_ms")).alias("latency_gap_ms"),
    )


def find_near_matches(
    reports: DataFrame, tolerance: timedelta = timedelta(seconds=2)
) -> DataFrame:
    """Count unpaired reports by the status of their nearest candidate match.

    A candidate is an unpaired or discarded report from the counterparty on the same route, at most
    `tolerance` away in time. Ties go to the discarded report. A report with a null route key or
    timestamp has no candidate.
    """
    roles = (rules.CLIENT, rules.SERVER)
    statuses = (rules.UNPAIRED, rules.DISCARDED)
    has_route_keys = size(array_compact(array(*_ROUTE_KEYS))) == len(_ROUTE_KEYS)
    counts_by_ts = (
        reports.filter(rules.has_role(*roles) & rules.has_status(*statuses))
        .groupBy(
            *_ROUTE_KEYS,
            DAY_COLUMN,
            "role",
            "status",
            when(has_route_keys, col("ts")).alias("ts"),
        )
        .count()
    )
    candidate_filters = {
        f"to_{role}_{status}": rules.has_role(role) & rules.has_status(status)
        for role in roles
        for status in statuses
    }
    distances = distance_to_nearest(
        counts_by_ts, _ROUTE_KEYS, "ts", candidate_filters, tolerance
    )

    def get_candidate_distance(status: str) -> Column:
        to_server, to_client = (col(f"to_{role}_{status}") for role in reversed(roles))
        return when(rules.has_role(rules.CLIENT), to_server).otherwise(to_client)

    min_distance = least(*(get_candidate_distance(status) for status in statuses))
    nearest_is_discarded = null_as_false(
        get_candidate_distance(rules.DISCARDED) == min_distance
    )
    unpaired = distances.filter(rules.has_status(rules.UNPAIRED))
    return unpaired.groupBy(*_CONNECTION_DAY_KEYS, "role").agg(
        F.sum("count").alias("unpaired"),
        sum_where(nearest_is_discarded, "count").alias("near_discarded"),
        sum_where(min_distance.isNotNull() & ~nearest_is_discarded, "count").alias(
            "near_unpaired"
        ),
        sum_where(min_distance.isNull(), "count").alias("no_candidate"),
    )


def compare_failure_rates(reports: DataFrame) -> DataFrame:
    """Compare client-reported and server-reported failure rates per month and server.

    Unlike availability, this uses both reports of a call and includes inconsistent ones, since
    those are where the sides disagree. A positive `understated_by` means that the server reports
    a lower failure rate than its clients.
    """
    eligible_reports = reports.filter(
        rules.has_role(rules.CLIENT, rules.SERVER)
        & rules.has_status(rules.PAIRED, rules.UNPAIRED, rules.INCONSISTENT)
        & rules.is_valid()
    )

    def count_reports(role: str) -> Column:
        return count_if(rules.has_role(role))

    def failure_rate(role: str) -> Column:
        return ratio(
            count_if(rules.has_role(role) & rules.is_failure()), count_reports(role)
        )

    return eligible_reports.groupBy(month_start(DAY_COLUMN), "serverorgid").agg(
        count_reports(rules.CLIENT).alias("client_reports"),
        count_reports(rules.SERVER).alias("server_reports"),
        failure_rate(rules.CLIENT).alias("client_failure_rate"),
        failure_rate(rules.SERVER).alias("server_failure_rate"),
        (failure_rate(rules.CLIENT) - failure_rate(rules.SERVER)).alias(
            "understated_by"
        ),
    )


def pair_reconciliation(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Reconcile client and server report counts and latency for paired calls."""
    return reconcile_pairs(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    )


def unpaired_near_matches(
    spark: SparkSession,
    location: str,
    reach_seconds: float = 2.0,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Distinguish unpaired reports with a near match from those whose counterpart was never sent.

    Also searches one extra day on each side of the date range for candidates.
    """
    date_range = DayWindow.of(first_day, last_day)
    read_range = date_range.widened(1, 1)
    reports = read_reports(
        spark, location, RATED_SOURCES, read_range.first, read_range.last
    )
    return date_range.restrict(
        find_near_matches(reports, timedelta(seconds=reach_seconds)), DAY_COLUMN
    )


def failure_rate_by_side(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Compare failure rates by side to detect servers that underreport failures."""
    return compare_failure_rates(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    )
