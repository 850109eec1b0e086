"""Top-down forecasting of daily call volume per server.

A single server's series is too bursty to show trend or weekly seasonality, but the total over all
servers shows both. The total is therefore forecast as a weekday profile times a linear trend, then
allocated to servers by traffic share. All history is used, with recent days weighted most.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    pmod,
    sequence,
)

from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, as_date
from callgauge.operators.series import fill_gaps
from callgauge.plans.volume.outliers import count_daily_server_calls
from callgauge.sources.schemas import DAY_COLUMN, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize

_TREND_HALF_LIFE_DAYS = 91
_SHARE_HALF_LIFE_DAYS = 42
# Cap daily volume at these multiples of the 95th percentile so one spike cannot skew the trend.
_SERVER_SPIKE_FACTOR = 3.0
_TOTAL_SPIKE_FACTOR = 1.5
# Floor a declining trend at this fraction of the long-run level or the level on the latest days
# with traffic, whichever is lower, so a temporary dip is not extrapolated to zero.
_FLOOR_SHARE = 2 / 3
_FLOOR_DAYS = 28


def forecast_volume(reports: DataFrame, first_day: Day, days: int = 28) -> DataFrame:
    """Return forecast and actual calls for `days` days from `first_day`.

    Only servers seen before `first_day` are included.
    """
    start = (as_date(first_day) - date(1970, 1, 1)).days
    counts = materialize(
        count_daily_server_calls(reports).withColumn("day", col("day") - start)
    )
    past_counts = counts.filter(col("day") < 0)
    history = materialize(_build_damped_history(past_counts))

    horizon = explode(sequence(lit(0), lit(days - 1)))
    servers = (
        past_counts.select("serverorgid")
        .distinct()
        .join(_compute_server_shares(history), "serverorgid", "left")
    )
    server_days = servers.withColumn("day", horizon).join(
        counts, ["serverorgid", "day"], "left"
    )
    forecast = greatest(col("share") * _forecast_total(col("day"), history), lit(0.0))
    return server_days.select(
        "serverorgid",
        date_from_unix_date(col("day") + start).alias(DAY_COLUMN),
        coalesce("calls", lit(0)).alias("actual_calls"),
        forecast.alias("forecast_calls"),
    )


def _build_damped_history(past_counts: DataFrame) -> DataFrame:
    """Build each server's daily series from its first call onwards, with spikes capped.

    Days on which all servers were idle are excluded. Small servers get most of their traffic in
    rare bursts, so the cap is never below the median daily total across all servers.
    """
    series = fill_gaps(past_counts, ["serverorgid"], "day", "calls", last=lit(-1))
    series = series.join(_compute_daily_totals(past_counts), "day", "left_semi")
    p95_calls = percentile("calls", 0.95).over(Window.partitionBy("serverorgid"))
    with_ceiling = series.withColumn("ceiling", _SERVER_SPIKE_FACTOR * p95_calls)
    median_total = _compute_daily_totals(past_counts).select(median("total")).scalar()
    capped_calls = least("calls", greatest("ceiling", median_total))
    return with_ceiling.select("serverorgid", "day", capped_calls.alias("calls"))


def _compute_daily_totals(history: DataFrame) -> DataFrame:
    return history.groupBy("day").agg(F.sum("calls").alias("total"))


def _compute_damped_totals(history: DataFrame) -> DataFrame:
    """Return each day's capped `total` and `damping`, the ratio of capped to uncapped total."""
    ceiling = (
        _compute_daily_totals(history)
        .select(_TOTAL_SPIKE_FACTOR * percentile("total", 0.95))
        .scalar()
    )
    capped_totals = _compute_daily_totals(history).withColumn(
        "damped", least("total", ceiling)
    )
    damping = ratio("damped", "total").alias("damping")
    return capped_totals.select("day", col("damped").alias("total"), damping)


def _compute_server_shares(history: DataFrame) -> DataFrame:
    decay_weight = F.pow(2.0, col("day") / _SHARE_HALF_LIFE_DAYS)
    weighted_calls = F.sum(decay_weight * col("damping") * col("calls"))
    share = ratio(weighted_calls, F.sum(decay_weight * col("total"))).alias("share")
    return (
        history.join(_compute_damped_totals(history), "day")
        .groupBy("serverorgid")
        .agg(share)
    )


def _forecast_total(day: Column, history: DataFrame) -> Column:
    """Forecast the total across all servers, fitting on the driver with one total per day."""
    totals_by_day = dict(
        _compute_damped_totals(history).select("day", "total").collect()
    )
    days = np.arange(min(totals_by_day, default=-1), 0)
    totals = np.array([totals_by_day.get(offset, 0.0) for offset in days])
    weekday_groups = (totals[days % 7 == weekday] for weekday in range(7))
    profile = np.array(
        [group.mean() if len(group) else totals.mean() for group in weekday_groups]
    )
    is_active = profile[days % 7] > 0
    days, levels = days[is_active], totals[is_active] / profile[days[is_active] % 7]
    weekday_mean = lit(profile.tolist())[pmod(day, 7)]
    if len(days) < 2:
        return weekday_mean
    decay_weights = np.exp2((days - days[-1]) / _TREND_HALF_LIFE_DAYS)
    slope, intercept = np.polyfit(days, levels, 1, w=np.sqrt(decay_weights)).tolist()
    floor = _FLOOR_SHARE * min(levels[levels > 0][-_FLOOR_DAYS:].mean().item(), 1.0)
    return weekday_mean * greatest(intercept + slope * day, lit(floor))


def volume_forecast(
    spark: SparkSession, location: str, first_day: Day = "2025-11-03", days: int = 28
) -> DataFrame:
    """Return each server's forecast and actual daily calls over the forecast horizon."""
    last_day = as_date(first_day) + timedelta(days=days - 1)
    reports = read_reports(spark, location, TWO_SIDED_SOURCES, last_day=last_day)
    return forecast_volume(reports, first_day, days)
