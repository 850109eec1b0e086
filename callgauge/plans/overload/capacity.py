"""Load metrics for capacity planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from callgauge.functions import rules
from callgauge.functions.clock import Day, DayWindow, to_minute_index
from callgauge.operators.timeline import find_sliding_window_peaks
from callgauge.plans.overload.daily import measure_overload, with_overload_share
from callgauge.sources.schemas import DAY_COLUMN, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports


def find_peaks(reports: DataFrame) -> DataFrame:
    """Find the peak call counts over 1s and 60s sliding windows per server and day.

    `peak_at` is the time of the 60s peak. A window belongs to the day of the call it ends on and
    may extend into the previous day.
    """
    calls = reports.filter(rules.is_call() & col("ts").isNotNull()).withColumn(
        "calls", lit(1)
    )
    window_seconds = {"peak_1s": 1, "peak_60s": 60}
    peaks = find_sliding_window_peaks(
        calls, ["serverorgid"], DAY_COLUMN, "ts", "calls", window_seconds
    )
    return peaks.select(
        "serverorgid",
        DAY_COLUMN,
        "calls",
        *window_seconds,
        col("peak_60s_at").alias("peak_at")
    )


def measure_overload_by_load_band(reports: DataFrame) -> DataFrame:
    """Compute the overload rate per server and load band.

    `load_band` is the number of valid calls per minute, rounded down to a power of two.
    """
    timestamped_reports = reports.filter(col("ts").isNotNull())
    minute_counts = measure_overload(
        timestamped_reports, ["serverorgid", to_minute_index("ts")]
    )
    highest_bit = length(F.bin("volume_total")) - 1
    load_band = F.pow(2, highest_bit).cast("bigint").alias("load_band")
    band_counts = minute_counts.groupBy("serverorgid", load_band).agg(
        count("*").alias("total_minutes"),
        F.sum("volume_529").alias("volume_529"),
        F.sum("volume_total").alias("volume_total"),
    )
    return with_overload_share(band_counts)


def peak_load_daily(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each server's daily peak traffic over 1s and 60s sliding windows.

    Reads one extra day on each side of the date range to cover windows that cross its boundaries.
    """
    date_range = DayWindow.of(first_day, last_day)
    read_range = date_range.widened(1, 1)
    reports = read_reports(
        spark, location, TWO_SIDED_SOURCES, read_range.first, read_range.last
    )
    return date_range.restrict(find_peaks(reports), DAY_COLUMN)


def overload_by_load(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each server's overload rate by load band, showing where overload begins."""
    return measure_overload_by_load_band(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    )
