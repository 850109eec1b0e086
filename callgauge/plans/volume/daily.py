"""Volume metrics: calls by side, open-data calls, and valid calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit

from callgauge.functions import rules
from callgauge.functions.clock import Day
from callgauge.sources.schemas import ALL_SOURCES, CLIENTS, DAY_COLUMN, OPENDATA
from callgauge.sources.tables import read_reports

VOLUME_KEYS = ("orgid", "endpoint", "httpmethod", DAY_COLUMN)
VALID_CALL_KEYS = (DAY_COLUMN, "serverorgid", "clientorgid", "endpoint", "httpmethod")


def explode_calls_by_side(reports: DataFrame) -> DataFrame:
    """Explode each call into server and client rows with `side` and `orgid`, in a single scan."""
    sides = explode(lit([rules.SERVER, rules.CLIENT]))
    exploded = reports.filter(rules.is_call()).withColumn("side", sides)
    return exploded.withColumn("orgid", rules.party_org_id(col("side") == rules.CLIENT))


def count_by_side(
    reports: DataFrame, keys: Sequence[Column | str] = VOLUME_KEYS
) -> DataFrame:
    """Count calls as server, as client and in total per key. `keys` may reference `orgid`."""
    return (
        explode_calls_by_side(reports)
        .groupBy(*keys)
        .agg(
            count_if(col("side") == rules.SERVER).alias("volume_as_server"),
            count_if(col("side") == rules.CLIENT).alias("volume_as_client"),
            count("*").alias("volume_total"),
        )
    )


def count_served_calls(reports: DataFrame) -> DataFrame:
    """Count calls served for sources with anonymous clients; `volume_as_client` is always 0."""
    calls = reports.filter(rules.is_call()).withColumnRenamed("serverorgid", "orgid")
    return calls.groupBy(*VOLUME_KEYS).agg(
        count("*").alias("volume_as_server"),
        lit(0).cast("bigint").alias("volume_as_client"),
    )


def count_valid_calls(
    reports: DataFrame, keys: Sequence[Column | str] = VALID_CALL_KEYS
) -> DataFrame:
    """Count all calls (`total_requisicoes`) and valid calls (`requisicoes_validas`) per key."""
    return (
        reports.filter(rules.is_call())
        .groupBy(*keys)
        .agg(
            count("*").alias("total_requisicoes"),
            count_if(rules.is_valid()).alias("requisicoes_validas"),
        )
    )


def volume_by_side(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-09-01",
    last_day: Day = "2025-09-30",
) -> DataFrame:
    """Return daily customer-data call counts per institution and API, as server and as client."""
    return count_by_side(read_reports(spark, location, [CLIENTS], first_day, last_day))


def volume_opendata(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-03-01",
    last_day: Day = "2025-09-30",
) -> DataFrame:
    """Return the number of open-data calls served per institution, API and local date."""
    reports = read_reports(
        spark, location, [OPENDATA], first_day, last_day, local_days=True
    )
    return count_served_calls(reports)


def valid_calls_daily(
    spark: SparkSession,
    location: str,
    first_day: Day = "2025-06-01",
    last_day: Day = "2025-06-30",
) -> DataFrame:
    """Return daily total and valid call counts per server, client and API across all sources."""
    return count_valid_calls(
        read_reports(spark, location, ALL_SOURCES, first_day, last_day)
    )
