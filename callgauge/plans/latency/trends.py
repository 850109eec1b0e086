"""Latency trends: change point detection and regression on load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, least, log, min_by, when

from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, to_minute_index
from callgauge.operators.percentiles import exact_percentiles
from callgauge.plans.latency.daily import DAY_API_KEYS, filter_timed_calls
from callgauge.sources.schemas import API_KEYS, CLIENTS, DAY_COLUMN
from callgauge.sources.tables import read_reports

# Tolerance for floating-point comparisons.
_EPSILON = 1e-9


def find_change_points(reports: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the best single change point in each API's daily log median latency.

    Both segments need at least `min_days` measured days; shorter series produce no row. Minimising
    the squared error is equivalent to maximising the between-segment sum of squares, which
    cumulative sums give for all splits in one pass. Ties go to the earliest split.
    """
    calls = filter_timed_calls(reports).dropna(subset=[DAY_COLUMN])
    medians = exact_percentiles(calls, DAY_API_KEYS, "processtimespan", {"median": 50})
    api_window = Window.partitionBy(*API_KEYS)
    preceding_window = api_window.orderBy(DAY_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = medians.select(
        *API_KEYS,
        count("*").over(api_window).alias("days_measured"),
        col(DAY_COLUMN).alias("change_day"),
        count("*").over(preceding_window).alias("days_before"),
        F.sum(log("median")).over(preceding_window).alias("sum_before"),
        F.sum(log("median")).over(api_window).alias("sum_all"),
    )

    days_before = col("days_before")
    days_after = col("days_measured") - days_before
    mean_before = col("sum_before") / days_before
    mean_after = (col("sum_all") - col("sum_before")) / days_after
    gain = (
        days_before
        * days_after
        / col("days_measured")
        * F.pow(mean_after - mean_before, 2)
    )
    scored_splits = (
        splits.filter(least(days_before, days_after) >= max(min_days, 1))
        .withColumn("gain", gain)
        .withColumn("best_gain", F.max("gain").over(api_window))
    )
    best_splits = scored_splits.filter(col("gain") >= col("best_gain") - _EPSILON)
    return best_splits.groupBy(*API_KEYS, "days_measured").agg(
        F.min("change_day").alias("change_day"),
        exp(min_by(mean_before, days_before)).alias("before_ms"),
        exp(min_by(mean_after, days_before)).alias("after_ms"),
    )


def fit_latency_to_load(reports: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log latency on log calls per minute for each server.

    Calls at the same load share an x value, so the fit needs only a count and a sum per load.
    A server with n calls has fewer than sqrt(2n) distinct loads. With only one, the slope and
    intercept are null.
    """
    minute_stats = (
        filter_timed_calls(reports)
        .filter(col("ts").isNotNull())
        .groupBy("serverorgid", to_minute_index("ts"))
        .agg(count("*").alias("load"), F.sum(log("processtimespan")).alias("sum_y"))
    )
    load_stats = minute_stats.groupBy("serverorgid", "load").agg(
        F.sum("load").alias("calls"), F.sum("sum_y").alias("sum_y")
    )

    server_window = Window.partitionBy("serverorgid")
    weight, x = col("calls"), log("load")
    with_means = load_stats.withColumns(
        {
            "mean_x": F.sum(weight * x).over(server_window)
            / F.sum(weight).over(server_window),
            "mean_y": F.sum("sum_y").over(server_window)
            / F.sum(weight).over(server_window),
        }
    )
    dx = x - col("mean_x")
    dy = col("sum_y") / weight - col("mean_y")
    slope = when(
        count("*") > 1, ratio(F.sum(weight * dx * dy), F.sum(weight * dx * dx))
    )
    return with_means.groupBy("serverorgid").agg(
        F.sum(weight).alias("qtd"),
        _round_near_zero(slope).alias("slope"),
        _round_near_zero(F.max("mean_y") - slope * F.max("mean_x")).alias("intercept"),
    )


def _round_near_zero(value: Column) -> Column:
    return when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def latency_change_points(
    spark: SparkSession,
    location: str,
    min_days: int = 7,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the strongest change point in each API's median latency, e.g. after a release."""
    reports = read_reports(spark, location, [CLIENTS], first_day, last_day)
    return find_change_points(reports, min_days)


def latency_load_fit(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Estimate how each server's latency scales with calls per minute."""
    return fit_latency_to_load(
        read_reports(spark, location, [CLIENTS], first_day, last_day)
    )
