"""Outage detection from down minutes: duration, client impact and concurrent outages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, sort_array, when

from callgauge.functions import rules
from callgauge.functions.arithmetic import sum_where
from callgauge.functions.clock import Day, DayWindow, from_minute_index
from callgauge.operators.joins import join_lookup
from callgauge.operators.series import label_runs
from callgauge.plans.availability.daily import count_calls_per_minute
from callgauge.sources.schemas import API_KEYS, CLIENTS, DAY_COLUMN, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize


def _count_timestamped_calls_per_minute(
    reports_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return count_calls_per_minute(reports_df.filter(col("ts").isNotNull()), keys)


def _failure_count() -> Column:
    return col("total_requests") - col("successes")


def find_outages(reports_df: DataFrame) -> DataFrame:
    """Return one row per API and run of consecutive down minutes.

    An up or idle minute ends a run; midnight does not.
    """
    down_minutes_df = _count_timestamped_calls_per_minute(reports_df, API_KEYS).filter(
        ~rules.is_up()
    )
    outage_groups = label_runs(down_minutes_df, API_KEYS, "minute").groupBy(
        *API_KEYS, "run"
    )
    return outage_groups.agg(
        from_minute_index(F.min("minute")).alias("started_at"),
        from_minute_index(F.max("minute") + 1).alias("ended_at"),
        count("*").alias("down_minutes"),
        F.sum("total_requests").alias("total_requests"),
        F.sum(_failure_count()).alias("failed_calls"),
    ).drop("run")


def measure_client_impact(reports_df: DataFrame) -> DataFrame:
    """Count the calls made while their API was down, per day, server and client.

    Clients with no such calls on a day are excluded.
    """
    connection_keys = (DAY_COLUMN, "serverorgid", "clientorgid")
    api_minute_keys = (*API_KEYS, "minute")
    per_client_df = materialize(
        _count_timestamped_calls_per_minute(
            reports_df, [*API_KEYS, DAY_COLUMN, "clientorgid"]
        )
    )
    down_minutes_df = (
        per_client_df.groupBy(*api_minute_keys)
        .agg(*(F.sum(name).alias(name) for name in ("successes", "total_requests")))
        .filter(~rules.is_up())
        .select(*api_minute_keys, col("minute").alias("down_minute"))
    )
    # A connection's calls outside down minutes are all grouped under a null `down_minute`.
    per_minute_df = (
        join_lookup(
            per_client_df, materialize(down_minutes_df), api_minute_keys, "left"
        )
        .groupBy(*connection_keys, "down_minute")
        .agg(
            F.sum("total_requests").alias("calls"),
            F.sum(_failure_count()).alias("failures"),
        )
    )
    is_exposed = col("down_minute").isNotNull()
    per_day_df = per_minute_df.groupBy(*connection_keys).agg(
        F.sum("calls").alias("calls"),
        sum_where(is_exposed, "calls").alias("exposed_calls"),
        sum_where(is_exposed, "failures").alias("failed_calls"),
        count_if(is_exposed).alias("minutes_hit"),
    )
    return per_day_df.filter(col("exposed_calls") > 0)


def find_concurrent_outage_minutes(
    reports_df: DataFrame, min_servers: int = 2
) -> DataFrame:
    """Find minutes with at least `min_servers` servers down, each evaluated across all its APIs."""
    per_server_df = _count_timestamped_calls_per_minute(
        reports_df.filter(col("serverorgid").isNotNull()), ["serverorgid"]
    )
    is_down = ~rules.is_up()
    per_minute_df = per_server_df.groupBy(
        from_minute_index("minute").alias("minute_start")
    ).agg(
        count("*").alias("servers_seen"),
        count_if(is_down).alias("servers_down"),
        sort_array(collect_list(when(is_down, col("serverorgid")))).alias(
            "down_orgids"
        ),
        sum_where(is_down, _failure_count()).alias("failed_calls"),
    )
    return per_minute_df.filter(col("servers_down") >= min_servers)


def outage_episodes(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the outages of each customer-data API, with their start, end, duration and call counts.

    An outage that crosses a boundary of the date range is truncated there.
    """
    return find_outages(read_reports(spark, location, [CLIENTS], first_day, last_day))


def outage_client_impact(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the impact of each server's downtime on its clients.

    Reads one extra day on each side of the date range, as a minute's reports may be stored under
    either of two adjacent days.
    """
    date_range = DayWindow.of(first_day, last_day)
    read_range = date_range.widened(1, 1)
    reports_df = read_reports(
        spark, location, [CLIENTS], read_range.first, read_range.last
    )
    return date_range.restrict(measure_client_impact(reports_df), DAY_COLUMN)


def shared_outage_minutes(
    spark: SparkSession,
    location: str,
    min_servers: int = 2,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return minutes in which several institutions were down at once, suggesting a common cause."""
    reports_df = read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    return find_concurrent_outage_minutes(reports_df, min_servers)
