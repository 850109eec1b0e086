"""Supporting evidence for institutions that dispute a latency metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from callgauge.functions import rules
from callgauge.functions.clock import Day
from callgauge.operators.joins import fits_broadcast, join_lookup
from callgauge.operators.percentiles import exact_percentiles
from callgauge.plans.latency.daily import DAY_API_KEYS, measure_p95, filter_timed_calls
from callgauge.sources.schemas import API_KEYS, CLIENTS, DAY_COLUMN, LOOKUP_REQUESTS
from callgauge.sources.tables import read_reports, read_table


def get_p95_for_requests(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the daily p95 within each request's date range, or one zero-count row if none match.

    The scan is pruned to the overall date range of the requests, and each API's calls are ranked
    only within the span of its own requests. Each daily p95 is computed once, even when requests
    overlap.
    """
    lookups = requests.withColumnsRenamed(
        dict(zip(("orgid", "ndpnt", "mthd"), API_KEYS))
    )
    in_range = col(DAY_COLUMN).between(col("init_date"), col("final_date"))
    date_bounds = [
        F.min("init_date").alias("init_date"),
        F.max("final_date").alias("final_date"),
    ]
    valid_lookups = lookups.dropna(subset=API_KEYS).filter(
        col("init_date") <= col("final_date")
    )
    min_date, max_date = valid_lookups.agg(
        *(bound.cast("string") for bound in date_bounds)
    ).first()
    if min_date:
        reports = reports.filter(col(DAY_COLUMN).between(lit(min_date), lit(max_date)))
    matched_reports = join_lookup(
        reports,
        valid_lookups.groupBy(*API_KEYS).agg(*date_bounds),
        API_KEYS,
        "left_semi",
        in_range,
    )
    daily_p95 = measure_p95(matched_reports)
    return join_lookup(lookups, daily_p95, API_KEYS, "left", in_range).select(
        "request_id",
        DAY_COLUMN,
        coalesce("qtd", lit(0)).alias("qtd"),
        "posicao_p95_nearest_rank",
        "p95",
    )


def find_slow_calls(reports: DataFrame) -> DataFrame:
    """Return the timed calls whose latency exceeds the p95 for their API and day."""
    # No call can exceed a p95 that is also the maximum. Dropping those groups removes the long
    # tail of low-traffic endpoints and makes the lookup table much smaller.
    candidates = measure_p95(reports).filter(
        col("posicao_p95_nearest_rank") < col("qtd")
    )
    thresholds = candidates.select(*DAY_API_KEYS, "p95")
    calls = filter_timed_calls(reports).select(
        *DAY_API_KEYS, "clientorgid", "ts", "statuscode", "processtimespan"
    )
    exceeds_p95 = col("processtimespan") > col("p95")
    if not fits_broadcast(thresholds):
        # The join needs a shuffle, so pre-filter to calls above their API's lowest daily p95.
        min_thresholds = thresholds.groupBy(*API_KEYS).agg(F.min("p95").alias("p95"))
        calls = join_lookup(calls, min_thresholds, API_KEYS, "left_semi", exceeds_p95)
    return join_lookup(calls, thresholds, DAY_API_KEYS, condition=exceeds_p95)


def compare_code_lists(reports: DataFrame) -> DataFrame:
    """Compare the exact daily p95 per API under the current and legacy status code exclusions."""
    legacy_filter = ~col("statuscode").isin(*rules.LOCKED_OR_THROTTLED_CODES)
    filters = {"current": lit(True), "older": legacy_filter}
    stats = exact_percentiles(
        filter_timed_calls(reports),
        DAY_API_KEYS,
        "processtimespan",
        {"p95": 95},
        filters,
    )
    comparison = stats.select(
        *DAY_API_KEYS,
        col("current_value_count").alias("qtd"),
        col("current_p95").alias("p95"),
        col("older_value_count").alias("qtd_old"),
        col("older_p95").alias("p95_old"),
    )
    return comparison.withColumn("difference", col("p95") - col("p95_old"))


def latency_p95_for_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily p95 for the API and date range of each lookup request."""
    requests = read_table(spark, location, LOOKUP_REQUESTS)
    return get_p95_for_requests(read_reports(spark, location, [CLIENTS]), requests)


def slow_calls(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the customer-data calls that were slower than their API's daily p95."""
    return find_slow_calls(
        read_reports(spark, location, [CLIENTS], first_day, last_day)
    )


def latency_p95_rule_comparison(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the change in each daily p95 when HTTP 423 responses are included."""
    return compare_code_lists(
        read_reports(spark, location, [CLIENTS], first_day, last_day)
    )
