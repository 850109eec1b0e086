"""Latency metric: exact and approximate daily p95 response time per API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, percentile_approx

from callgauge.functions import rules
from callgauge.functions.clock import Day
from callgauge.operators.percentiles import exact_percentiles, nearest_rank
from callgauge.sources.schemas import API_KEYS, CLIENTS, DAY_COLUMN, OPENDATA
from callgauge.sources.tables import read_reports

DAY_API_KEYS = (DAY_COLUMN, *API_KEYS)

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def filter_timed_calls(
    reports: DataFrame, excluded_codes: Sequence[str] = rules.THROTTLED_CODES
) -> DataFrame:
    """Return the calls that pass the latency rules."""
    return reports.filter(rules.passes_all_rules(rules.latency_rules(excluded_codes)))


def measure_p95(reports: DataFrame, keys: Sequence[str] = DAY_API_KEYS) -> DataFrame:
    """Compute the timed call count (`qtd`), p95 rank and exact p95 per key.

    Fractional response times are rounded to the nearest millisecond, so 0.3 is included as 0.
    Values that overflow a bigint are excluded.
    """
    latency_ms = col("processtimespan")
    if dict(reports.dtypes)["processtimespan"] != "bigint":
        latency_ms = F.round(latency_ms).try_cast("bigint")
    stats = exact_percentiles(
        filter_timed_calls(reports), keys, latency_ms, {"p95": 95}
    )
    call_count = col("value_count")
    p95_rank = nearest_rank(call_count, 95).alias("posicao_p95_nearest_rank")
    return stats.filter(call_count > 0).select(
        *keys, call_count.alias("qtd"), p95_rank, "p95"
    )


def estimate_p95(reports: DataFrame, result_type: str = "bigint") -> DataFrame:
    """Compute the timed call count and approximate p95 per day and API.

    Uses the legacy status code exclusions. The p95 is rounded to whole milliseconds and is null
    if it overflows `result_type`.
    """
    calls = filter_timed_calls(reports, rules.LOCKED_OR_THROTTLED_CODES)
    # Spark orders NaN above infinity, so this filter drops both.
    finite_calls = calls.filter(col("processtimespan") < float("inf"))
    approx_p95 = percentile_approx("processtimespan", 0.95, SKETCH_ACCURACY)
    return finite_calls.groupBy(*DAY_API_KEYS).agg(
        count("*").alias("requests_count"),
        F.round(approx_p95).try_cast(result_type).alias("p95_ms"),
    )


def _sort_by_keys(df: DataFrame) -> DataFrame:
    return df.orderBy(*(asc_nulls_last(key) for key in DAY_API_KEYS))


def latency_p95_exact_daily(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the exact daily p95 latency per customer-data API, sorted by key."""
    reports = read_reports(spark, location, [CLIENTS], first_day, last_day)
    return _sort_by_keys(measure_p95(reports.dropna(subset=[DAY_COLUMN])))


def latency_p95_exact_one_api(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-07-02",
    last_day: Day = "2025-07-02",
    orgid: str = "3ba6bc4b-0013-47df-ac5b-b50d0d4e3f5f",
    endpoint: str = "/share/wallets/v1/purses/{purseId}/movements",
    method: str = "GET",
) -> DataFrame:
    """Return the exact daily p95 latency for one institution, endpoint and HTTP method."""
    reports = read_reports(spark, location, [CLIENTS], first_day, last_day)
    for column, value in zip(API_KEYS, (orgid, endpoint, method)):
        reports = reports.filter(col(column) == value)
    return _sort_by_keys(measure_p95(reports))


def latency_p95_opendata_exact(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the exact p95 latency per open-data API and local date, sorted by key."""
    reports = read_reports(
        spark, location, [OPENDATA], first_day, last_day, local_days=True
    )
    return _sort_by_keys(measure_p95(reports.dropna(subset=[DAY_COLUMN])))


def latency_p95_opendata_approx(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-03-01",
    last_day: Day = "2025-09-30",
) -> DataFrame:
    """Return the approximate p95 latency per open-data API and local date."""
    reports = read_reports(
        spark, location, [OPENDATA], first_day, last_day, local_days=True
    )
    return estimate_p95(reports, "int")


def latency_p95_clients_approx(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-03-01",
    last_day: Day = "2025-09-30",
) -> DataFrame:
    """Return the approximate daily p95 per customer-data API, using the legacy code exclusions."""
    return estimate_p95(read_reports(spark, location, [CLIENTS], first_day, last_day))
