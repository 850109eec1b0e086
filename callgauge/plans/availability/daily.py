"""The availability metric: the fraction of an API's minutes with traffic in which it was up."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, to_minute_index, from_minute_index
from callgauge.sources.schemas import (
    API_KEYS,
    CATALOGUE,
    CLIENTS,
    DAY_COLUMN,
    TWO_SIDED_SOURCES,
)
from callgauge.sources.tables import read_reports, read_table

API_DAY_KEYS = (*API_KEYS, DAY_COLUMN)


def count_calls_per_minute(
    reports_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count valid calls (`total_requests`) and `successes` per key and `minute`, plus `extra_aggs`.

    Calls without a timestamp share one null minute. Grouping by minute first distributes even the
    busiest API across the cluster.
    """
    valid_df = reports_df.filter(rules.passes_all_rules(rules.availability_rules()))
    return valid_df.groupBy(*keys, to_minute_index("ts").alias("minute")).agg(
        count_if(rules.is_success()).alias("successes"),
        count("*").alias("total_requests"),
        *extra_aggs,
    )


def aggregate_minute_counts(
    per_minute_df: DataFrame,
    keys: Sequence[Column | str],
    *extra_aggs: Column,
    up_percent: int = rules.UP_THRESHOLD_PERCENT,
) -> DataFrame:
    """Compute up minutes, minutes with traffic, valid calls and availability (`disp_dia`) per key."""
    totals_df = per_minute_df.groupBy(*keys).agg(
        count_if(rules.is_up(up_percent)).alias("minutes_disponible"),
        count("*").alias("total_minutes"),
        F.sum("total_requests").alias("volume"),
        *extra_aggs,
    )
    return _with_availability(totals_df)


def _with_availability(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "disp_dia", ratio("minutes_disponible", "total_minutes")
    )


def measure_availability(
    reports_df: DataFrame, up_percent: int = rules.UP_THRESHOLD_PERCENT
) -> DataFrame:
    """Compute availability per API and day. Idle minutes count as neither up nor down."""
    return aggregate_minute_counts(
        count_calls_per_minute(reports_df, API_DAY_KEYS),
        API_DAY_KEYS,
        up_percent=up_percent,
    )


def measure_minute_availability(
    reports_df: DataFrame, up_percent: int = rules.UP_THRESHOLD_PERCENT
) -> DataFrame:
    """Return call counts and up/down status for every minute with traffic, per API and day."""
    return count_calls_per_minute(reports_df, API_DAY_KEYS).select(
        *API_DAY_KEYS,
        from_minute_index("minute").cast("string").alias("minute_ts"),
        col("successes").cast("double").alias("sucess"),
        "total_requests",
        rules.is_up(up_percent).alias("is_up"),
    )


def measure_product_availability(
    reports_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Compute availability per server, product and day; unmatched endpoints get a null product."""
    products_df = catalogue_df.select("endpoint", "product")
    per_api_df = measure_availability(reports_df).join(products_df, "endpoint", "left")
    sums = (
        F.sum(name).alias(name)
        for name in ("minutes_disponible", "total_minutes", "volume")
    )
    return _with_availability(
        per_api_df.groupBy("serverorgid", "product", DAY_COLUMN).agg(*sums)
    )


def availability_daily(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-08-01",
    last_day: Day = "2025-10-31",
    up_percent: int = rules.UP_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the daily availability of each customer-data API."""
    reports_df = read_reports(spark, location, [CLIENTS], first_day, last_day)
    return measure_availability(reports_df, up_percent)


def availability_minutes(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the per-minute breakdown of daily availability."""
    return measure_minute_availability(
        read_reports(spark, location, [CLIENTS], first_day, last_day)
    )


def product_availability(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return daily availability per institution and product, over the minutes of all its APIs."""
    reports_df = read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    return measure_product_availability(
        reports_df, read_table(spark, location, CATALOGUE)
    )
