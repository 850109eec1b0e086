"""Overload metric: the fraction of valid calls that returned HTTP 529."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_if

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day
from callgauge.sources.schemas import ALL_SOURCES, DAY_COLUMN
from callgauge.sources.tables import read_reports


def with_overload_share(counts: DataFrame) -> DataFrame:
    """Add `percentual_529`, the overload rate as a fraction from 0 to 1."""
    return counts.withColumn("percentual_529", ratio("volume_529", "volume_total"))


def measure_overload(reports: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute the overload response count, valid call count and overload rate per key."""
    valid_calls = reports.filter(rules.passes_all_rules(rules.overload_rules()))
    counts = valid_calls.groupBy(*keys).agg(
        count_if(rules.is_overload()).alias("volume_529"),
        count("*").alias("volume_total"),
    )
    return with_overload_share(counts)


def overload_rate_daily(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-08-01",
    last_day: Day = "2025-09-30",
) -> DataFrame:
    """Return the daily overload rate per institution across all sources, sorted by key."""
    reports = read_reports(spark, location, ALL_SOURCES, first_day, last_day)
    daily_rates = measure_overload(
        reports, [col("serverorgid").alias("orgid"), DAY_COLUMN]
    )
    return daily_rates.orderBy(asc_nulls_last("orgid"), DAY_COLUMN)
