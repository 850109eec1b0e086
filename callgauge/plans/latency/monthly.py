"""Monthly latency metrics based on the products and limits in the API catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

from callgauge.functions.arithmetic import sum_where
from callgauge.functions.clock import Day, month_start
from callgauge.operators.joins import join_lookup
from callgauge.operators.percentiles import exact_percentiles
from callgauge.operators.series import label_runs
from callgauge.plans.latency.daily import DAY_API_KEYS, measure_p95, filter_timed_calls
from callgauge.sources.schemas import (
    API_KEYS,
    CATALOGUE,
    CLIENTS,
    DAY_COLUMN,
    TWO_SIDED_SOURCES,
)
from callgauge.sources.tables import read_reports, read_table


def measure_product_percentiles(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute exact p50, p95 and p99 per month and product (null for uncatalogued endpoints)."""
    calls = filter_timed_calls(reports).select(
        month_start(DAY_COLUMN), "endpoint", "processtimespan"
    )
    enriched = join_lookup(
        calls, catalogue.select("endpoint", "product"), ["endpoint"], "left"
    )
    percentiles = {"p50": 50, "p95": 95, "p99": 99}
    stats = exact_percentiles(
        enriched, ["month_start", "product"], "processtimespan", percentiles
    )
    return stats.drop("row_count").withColumnRenamed("value_count", "qtd")


def count_limit_breaches(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute days measured, days in breach and the longest breach run per month and API.

    Only APIs with a p95 limit are included. A day without timed calls ends a run.
    """
    limits = catalogue.select("endpoint", "p95_limit_ms").dropna()
    reports_with_limits = join_lookup(
        reports.dropna(subset=[DAY_COLUMN]), limits, ["endpoint"]
    )
    daily_p95 = measure_p95(
        reports_with_limits, [*DAY_API_KEYS, "p95_limit_ms"]
    ).select(
        "*", month_start(DAY_COLUMN), (col("p95") > col("p95_limit_ms")).alias("over")
    )
    keys = ("month_start", *API_KEYS, "p95_limit_ms")
    runs = (
        label_runs(daily_p95, [*keys, "over"], unix_date(DAY_COLUMN))
        .groupBy(*keys, "over", "run")
        .count()
    )
    return runs.groupBy(*keys).agg(
        F.sum("count").alias("days_measured"),
        sum_where(col("over"), "count").alias("days_over"),
        F.max(when(col("over"), col("count")).otherwise(0)).alias("longest_run"),
    )


def product_latency_percentiles(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the exact monthly p50, p95 and p99 latency per product across all institutions."""
    reports = read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    return measure_product_percentiles(reports, read_table(spark, location, CATALOGUE))


def latency_limit_breaches(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each API's monthly count and longest run of days above its latency limit."""
    reports = read_reports(spark, location, [CLIENTS], first_day, last_day)
    return count_limit_breaches(reports, read_table(spark, location, CATALOGUE))
