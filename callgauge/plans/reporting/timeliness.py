"""Report timeliness: deadlines, completeness over time and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    posexplode,
    when,
)

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, local_day, month_start
from callgauge.operators.percentiles import exact_percentiles
from callgauge.sources.schemas import DAY_COLUMN, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports


def count_reports_by_deadline(reports: DataFrame) -> DataFrame:
    """Count reports by status per source, day, reporter and the two deadline flags (1 = met)."""
    return reports.groupBy(
        "source",
        DAY_COLUMN,
        rules.reporter_org_id(),
        rules.arrived_by_morning().cast("int").alias("eight_hour"),
        rules.arrived_in_period().cast("int").alias("seven_days"),
    ).agg(
        count("*").alias("reports"),
        count_if(rules.has_status(rules.PAIRED)).alias("paired_count"),
        count_if(rules.has_status(rules.UNPAIRED)).alias("unpaired_self_count"),
        count_if(rules.has_status(rules.INCONSISTENT)).alias("inconsisten_count"),
    )


def measure_completeness(reports: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Compute the fraction of reports received within 0 to `max_lag_days` days.

    Returns one row per source, day and lag.
    """
    lags = reports.dropna(subset=[DAY_COLUMN]).select(
        "source", DAY_COLUMN, datediff(local_day("arrived_at"), DAY_COLUMN).alias("lag")
    )
    cumulative_counts = (count_if(col("lag") <= lag) for lag in range(max_lag_days + 1))
    daily_counts = lags.groupBy("source", DAY_COLUMN).agg(
        count("*").alias("total_reports"), array(*cumulative_counts).alias("arrived")
    )
    return daily_counts.select(
        "*", posexplode("arrived").alias("lag_days", "arrived_reports")
    ).select(
        "source",
        DAY_COLUMN,
        "lag_days",
        "total_reports",
        "arrived_reports",
        ratio("arrived_reports", "total_reports").alias("completeness"),
    )


def measure_delays(reports: DataFrame) -> DataFrame:
    """Compute exact call-to-arrival delay percentiles in whole minutes per month and reporter.

    `timed_reports` excludes reports with a null timestamp or an arrival time before the call.
    """
    delay_minutes = (
        (col("arrived_at") - col("ts")).cast("interval minute").cast("bigint")
    )
    delays = reports.select(
        month_start(DAY_COLUMN),
        rules.reporter_org_id(),
        when(col("arrived_at") >= col("ts"), delay_minutes).alias("delay"),
    )
    percentiles = {"p50_minutes": 50, "p95_minutes": 95, "p99_minutes": 99}
    stats = exact_percentiles(delays, ["month_start", "orgid"], "delay", percentiles)
    return stats.withColumnsRenamed(
        {"row_count": "reports", "value_count": "timed_reports"}
    )


def report_deadline_counts(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each institution's daily report counts by deadline met and pairing status."""
    return count_reports_by_deadline(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    )


def arrival_completeness(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each day's completeness over the next week, showing when metrics become reliable."""
    return measure_completeness(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    )


def report_delay_percentiles(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each institution's reporting delay percentiles, showing its deadline headroom."""
    return measure_delays(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    )
