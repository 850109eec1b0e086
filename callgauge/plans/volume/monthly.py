"""Monthly breakdowns of traffic per institution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, row_number, when

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import (
    Day,
    DayWindow,
    to_month_index,
    month_start,
    from_month_index,
)
from callgauge.operators.groups import with_share
from callgauge.operators.series import fill_gaps
from callgauge.plans.volume.daily import explode_calls_by_side
from callgauge.sources.schemas import ALL_SOURCES, DAY_COLUMN, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize


def measure_growth(reports: DataFrame) -> DataFrame:
    """Compute month-over-month growth in calls per institution and side.

    Missing months are zero-filled over the date range of the whole dataset, so traffic that stops
    has a growth of -1. Growth is null when the previous month has no calls.
    """
    keys = ("orgid", "side")
    monthly = materialize(
        explode_calls_by_side(reports.dropna(subset=[DAY_COLUMN]))
        .groupBy(*keys, to_month_index(DAY_COLUMN).alias("month"))
        .agg(count("*").alias("calls"))
    )
    first_month, last_month = (
        monthly.select(agg("month")).scalar() for agg in (F.min, F.max)
    )
    filled = fill_gaps(monthly, keys, "month", "calls", last_month, first_month)
    previous_calls = lag("calls").over(Window.partitionBy(*keys).orderBy("month"))
    return filled.select(
        *keys,
        from_month_index("month").alias("month_start"),
        "calls",
        previous_calls.alias("previous_calls"),
        ratio(col("calls") - previous_calls, previous_calls).alias("growth"),
    )


def rank_clients(reports: DataFrame, top: int = 5) -> DataFrame:
    """Return the `top` clients by call count per server and month, breaking ties by lowest ID.

    `share` is the fraction of all the server's calls from known clients. `refused_calls` counts
    throttled calls.
    """
    keys = ["month_start", "serverorgid"]
    client_counts = (
        reports.filter(rules.is_call())
        .dropna(subset=["serverorgid", "clientorgid", DAY_COLUMN])
        .groupBy(month_start(DAY_COLUMN), "serverorgid", "clientorgid")
        .agg(
            count("*").alias("calls"),
            count_if(col("statuscode").isin(*rules.THROTTLED_CODES)).alias(
                "refused_calls"
            ),
        )
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("calls"), "clientorgid")
    ranked = with_share(client_counts, keys, "calls").select(
        *keys,
        row_number().over(rank_window).alias("client_rank"),
        "clientorgid",
        "calls",
        "share",
        "refused_calls",
    )
    return ranked.filter(col("client_rank") <= top)


def count_calls_by_status_code(reports: DataFrame) -> DataFrame:
    """Count calls per source, month, server and status code, with the code's availability class."""
    keys = ("source", "month_start", "serverorgid")
    code_counts = (
        reports.filter(rules.is_call())
        .groupBy("source", month_start(DAY_COLUMN), "serverorgid", "statuscode")
        .agg(count("*").alias("calls"))
    )
    code_class = when(rules.is_success(), "success").when(rules.is_failure(), "failure")
    return with_share(code_counts, keys, "calls").select(
        *keys,
        "statuscode",
        code_class.otherwise("ignored").alias("code_class"),
        "calls",
        "share",
    )


def volume_month_over_month(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the monthly growth of each institution's traffic as server and as client.

    The date range is expanded to whole months, and the preceding month is read for comparison.
    """
    window = DayWindow.of(first_day, last_day).whole_months()
    read_window = window.widened(1).whole_months()
    reports = read_reports(
        spark, location, TWO_SIDED_SOURCES, read_window.first, read_window.last
    )
    return window.restrict(measure_growth(reports), "month_start")


def top_clients_per_server(
    spark: SparkSession,
    location: str,
    top: int = 5,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each server's top clients by monthly volume, with their throttled call counts."""
    return rank_clients(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day), top
    )


def status_code_mix(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the monthly distribution of status codes per server and source."""
    reports = read_reports(
        spark, location, ALL_SOURCES, first_day, last_day, local_days=True
    )
    return count_calls_by_status_code(reports)
