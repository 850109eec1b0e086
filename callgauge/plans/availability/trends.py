"""Availability trends: monthly rankings, rolling averages and error budgets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_date, when

from callgauge.functions.arithmetic import integer_divide
from callgauge.functions.clock import Day, DayWindow, month_start
from callgauge.operators.groups import with_rank
from callgauge.plans.availability.daily import (
    API_DAY_KEYS,
    count_calls_per_minute,
    aggregate_minute_counts,
    measure_availability,
)
from callgauge.sources.schemas import API_KEYS, CLIENTS, DAY_COLUMN
from callgauge.sources.tables import read_reports


def rank_among_peers(reports_df: DataFrame) -> DataFrame:
    """Rank each API's monthly availability among the servers of the same endpoint and method.

    Ties share a rank.
    """
    monthly_df = aggregate_minute_counts(
        count_calls_per_minute(reports_df, API_DAY_KEYS),
        [month_start(DAY_COLUMN), *API_KEYS],
    ).drop("volume")
    ranked_df = with_rank(
        monthly_df, ["month_start", "endpoint", "httpmethod"], "disp_dia"
    )
    return ranked_df.withColumnsRenamed(
        {"disp_dia": "availability", "group_size": "peers", "rank": "peer_rank"}
    )


def compute_rolling_availability(reports_df: DataFrame, days: int = 90) -> DataFrame:
    """Compute daily availability per API and its unweighted mean over the last `days` calendar days."""
    daily_df = measure_availability(reports_df.dropna(subset=[DAY_COLUMN]))
    trailing_window = (
        Window.partitionBy(*API_KEYS)
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(1 - days, 0)
    )
    return daily_df.select(
        *API_DAY_KEYS,
        "disp_dia",
        count("*").over(trailing_window).alias("days_seen"),
        avg("disp_dia").over(trailing_window).alias(f"disp_{days}d"),
    )


def measure_error_budget_usage(
    reports_df: DataFrame, target_per_mille: int = 995
) -> DataFrame:
    """Compute the error budget and actual downtime in minutes, per month and API.

    `exhausted_on` is the day cumulative downtime first exceeded the budget, or null if it never did.
    """
    keys = ("month_start", *API_KEYS)
    daily_df = measure_availability(reports_df.dropna(subset=[DAY_COLUMN])).select(
        "*",
        month_start(DAY_COLUMN),
        (col("total_minutes") - col("minutes_disponible")).alias("down"),
    )
    month_window = Window.partitionBy(*keys)
    scaled_budget = F.sum("total_minutes").over(month_window) * (
        1000 - target_per_mille
    )
    cumulative_df = daily_df.withColumns(
        {
            "budget": integer_divide(scaled_budget, 1000),
            "spent": F.sum("down").over(month_window.orderBy(DAY_COLUMN)),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("total_minutes").alias("total_minutes"),
        F.max("budget").alias("budget_minutes"),
        F.sum("down").alias("down_minutes"),
        F.min(when(col("spent") > col("budget"), col(DAY_COLUMN))).alias(
            "exhausted_on"
        ),
    )


def availability_monthly_ranking(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Rank the institutions that serve the same endpoint and method by monthly availability."""
    return rank_among_peers(
        read_reports(spark, location, [CLIENTS], first_day, last_day)
    )


def availability_trailing(
    spark: SparkSession,
    location: str,
    days: int = 90,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the moving average of each API's daily availability.

    Also reads enough days before the date range to cover the lookback period.
    """
    date_range = DayWindow.of(first_day, last_day)
    read_range = date_range.widened(days - 1)
    reports_df = read_reports(
        spark, location, [CLIENTS], read_range.first, read_range.last
    )
    return date_range.restrict(
        compute_rolling_availability(reports_df, days), DAY_COLUMN
    )


def error_budget_monthly(
    spark: SparkSession,
    location: str,
    target_per_mille: int = 995,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each API's monthly error budget usage and the day the budget was exhausted."""
    reports_df = read_reports(spark, location, [CLIENTS], first_day, last_day)
    return measure_error_budget_usage(reports_df, target_per_mille)
