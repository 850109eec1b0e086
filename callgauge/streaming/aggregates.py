"""Single-stage streaming aggregations, upserted into a result table after each micro-batch."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, window
from pyspark.sql.streaming import DataStreamWriter

from callgauge.functions.clock import month_start
from callgauge.plans.latency.daily import SKETCH_ACCURACY, filter_timed_calls
from callgauge.plans.overload.daily import measure_overload
from callgauge.plans.reporting.rates import measure_morning_rate
from callgauge.plans.volume.daily import count_valid_calls
from callgauge.sinks.versioned import VersionedTable
from callgauge.sources.schemas import (
    ALL_SOURCES,
    DAY_COLUMN,
    RATED_SOURCES,
    SECURITY,
    TWO_SIDED_SOURCES,
)
from callgauge.streaming.base import DEFAULT_DELIVERIES, Stream

_ROUTE_DETAIL_COLUMNS = ("clientorgid", "endpoint", "httpmethod")


class AggregateStream(Stream):
    """Maintain the `result` table, partitioned by the month of the first column in `keys`.

    Each micro-batch emits the full aggregate values of the groups it updated, so retrying a batch
    after a failure is idempotent.
    """

    keys: ClassVar[Sequence[str]]
    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        month = month_start(col(self.keys[0]).cast("date"))
        self._table = VersionedTable(spark, f"{folder}/result", self.schema, month)

    @abstractmethod
    def aggregate(self, reports: DataFrame) -> DataFrame:
        """Build the streaming aggregation over `reports`."""

    def writers(self, input_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        writer = self.aggregate(input_df).writeStream.outputMode("update")
        return {"result": writer.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._table.read()

    def _apply(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._table.upsert(batch_df, self.keys)


class ValidCallsStream(AggregateStream):
    """Count total and valid calls per day and server."""

    sources = ALL_SOURCES
    unused_columns = (*_ROUTE_DETAIL_COLUMNS, "processtimespan", "ts", "arrived_at")
    keys = (DAY_COLUMN, "serverorgid")
    schema = """
        ts_to_date date, serverorgid string, total_requisicoes bigint, requisicoes_validas bigint
    """

    def aggregate(self, reports: DataFrame) -> DataFrame:
        return count_valid_calls(reports, self.keys)


class ReportRateStream(AggregateStream):
    """Compute the morning report rate per day, institution and counterpart."""

    sources = RATED_SOURCES
    unused_columns = ("endpoint", "httpmethod", "statuscode", "processtimespan", "ts")
    keys = (DAY_COLUMN, "orgid", "counterpart_id")
    schema = """
        ts_to_date date, orgid string, counterpart_id string,
        reported_8h bigint, missing bigint, report_8h double
    """

    def aggregate(self, reports: DataFrame) -> DataFrame:
        return measure_morning_rate(reports, self.keys)


class OverloadWindowsStream(AggregateStream):
    """Find each server's five-minute windows, sliding by one minute, with overload responses."""

    sources = TWO_SIDED_SOURCES
    unused_columns = (*_ROUTE_DETAIL_COLUMNS, "processtimespan", "arrived_at")
    keys = ("window_start", "serverorgid")
    schema = """
        serverorgid string, window_start timestamp_ntz,
        volume_529 bigint, volume_total bigint, percentual_529 double
    """

    def aggregate(self, reports: DataFrame) -> DataFrame:
        sliding_window = window("ts", "5 minutes", "1 minute")
        overloaded = measure_overload(reports, ["serverorgid", sliding_window]).filter(
            "volume_529 > 0"
        )
        return overloaded.withColumn("window_start", col("window.start")).drop("window")


class HourlyLatencyStream(AggregateStream):
    """Estimate the p95 latency of security calls per server and hour, with one sketch per group."""

    sources = (SECURITY,)
    unused_columns = (*_ROUTE_DETAIL_COLUMNS, "arrived_at")
    keys = ("hour_start", "serverorgid")
    schema = "serverorgid string, hour_start timestamp_ntz, requests_count bigint, p95_ms bigint"

    def aggregate(self, reports: DataFrame) -> DataFrame:
        grouped = filter_timed_calls(reports).groupBy(
            "serverorgid", window("ts", "1 hour")
        )
        hourly_stats = grouped.agg(
            count("*").alias("requests_count"),
            percentile_approx("processtimespan", 0.95, SKETCH_ACCURACY).alias("p95_ms"),
        )
        return hourly_stats.withColumn("hour_start", col("window.start")).drop("window")


def stream_valid_calls(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay all four sources as a stream and return daily valid call counts per server."""
    return ValidCallsStream.replay(spark, location, deliveries)


def stream_report_rate(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay customer-data and payment reports as a stream and return morning report rates."""
    return ReportRateStream.replay(spark, location, deliveries)


def stream_overload_windows(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay two-sided reports as a stream and return the sliding windows with overloads."""
    return OverloadWindowsStream.replay(spark, location, deliveries)


def stream_p95_hourly(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay security reports as a stream and return hourly p95 response times."""
    return HourlyLatencyStream.replay(spark, location, deliveries)
