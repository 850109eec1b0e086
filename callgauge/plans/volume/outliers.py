"""Detection of daily volume anomalies and high-traffic routes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    element_at,
    greatest,
    lag,
    lit,
    sort_array,
    transform,
    unix_date,
    when,
)

from callgauge.functions import rules
from callgauge.functions.clock import Day, DayWindow
from callgauge.operators.series import fill_gaps
from callgauge.sources.schemas import (
    ALL_SOURCES,
    API_KEYS,
    DAY_COLUMN,
    TWO_SIDED_SOURCES,
)
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize


def count_daily_server_calls(reports: DataFrame) -> DataFrame:
    """Count calls per known server and `day`, expressed as days since the Unix epoch."""
    return (
        reports.filter(rules.is_call())
        .dropna(subset=["serverorgid", DAY_COLUMN])
        .groupBy("serverorgid", unix_date(DAY_COLUMN).alias("day"))
        .agg(count("*").alias("calls"))
    )


def flag_volume_outliers(
    reports: DataFrame, weeks: int = 7, tolerance: int = 5
) -> DataFrame:
    """Compare each server's daily calls with the same weekday of the previous `weeks` weeks.

    `baseline` is the median of those counts and `spread` is their median absolute deviation (MAD).
    A day is flagged high or low when it deviates from the baseline by more than
    `tolerance * max(spread, 1)`. Missing days are zero-filled, so a server whose traffic stops is
    also flagged.
    """
    daily = materialize(count_daily_server_calls(reports))
    last_day = daily.select(F.max("day")).scalar()
    series = fill_gaps(daily, ["serverorgid"], "day", "calls", last_day)
    window = Window.partitionBy("serverorgid").orderBy("day")
    lags = array(*(lag("calls", 7 * week).over(window) for week in range(1, weeks + 1)))

    def median(values: Column | str) -> Column:
        return sort_array(values)[(weeks - 1) // 2]

    def abs_deviation(calls: Column) -> Column:
        return F.abs(calls - col("baseline"))

    with_baseline = (
        series.withColumn("earlier", lags)
        .filter(element_at("earlier", -1).isNotNull())
        .withColumn("baseline", median("earlier"))
        .withColumn("spread", median(transform("earlier", abs_deviation)))
    )
    delta = col("calls") - col("baseline")
    margin = tolerance * greatest("spread", lit(1))
    direction = (
        when(delta > margin, "high").when(-delta > margin, "low").otherwise("normal")
    )
    return with_baseline.select(
        "serverorgid",
        date_from_unix_date("day").alias(DAY_COLUMN),
        "calls",
        "baseline",
        "spread",
        direction.alias("direction"),
    )


def find_heavy_routes(reports: DataFrame, min_per_mille: int = 2) -> DataFrame:
    """Return the server APIs that receive at least `min_per_mille` thousandths of all calls.

    The counts are exact despite the `calls_estimate` name. Partial aggregation reduces hot keys
    to one row per task before the shuffle, and the long tail of rare paths is evenly distributed.
    This is cheaper than the second scan a frequent-items sketch needs to count its candidates.
    """
    calls = reports.filter(rules.is_call())
    route_counts = materialize(
        calls.groupBy(*API_KEYS).agg(count("*").alias("calls_estimate"))
    )
    total_calls = route_counts.select(F.sum("calls_estimate")).scalar()
    is_heavy_hitter = col("calls_estimate") * 1000 >= col("total_calls") * min_per_mille
    return route_counts.withColumn("total_calls", total_calls).filter(is_heavy_hitter)


def volume_anomalies(
    spark: SparkSession,
    location: str,
    weeks: int = 7,
    tolerance: int = 5,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Flag spikes and drops in each server's daily traffic relative to previous weeks.

    The read includes a lookback of `weeks + 1` weeks. Each server's time series starts at its
    first call in the data read.
    """
    window = DayWindow.of(first_day, last_day)
    read_window = window.widened(7 * (weeks + 1))
    reports = read_reports(
        spark, location, TWO_SIDED_SOURCES, read_window.first, read_window.last
    )
    return window.restrict(flag_volume_outliers(reports, weeks, tolerance), DAY_COLUMN)


def heavy_routes_approx(
    spark: SparkSession,
    location: str,
    min_per_mille: int = 2,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the server APIs that account for a large share of total traffic."""
    reports = read_reports(spark, location, ALL_SOURCES, first_day, last_day)
    return find_heavy_routes(reports, min_per_mille)
