"""Streaming availability: daily metrics per API and alerts per server.

Both streams add each micro-batch's counts to a per-minute table and re-evaluate the affected
minutes, since a single late report can change a minute from up to down or vice versa.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lag, max_by, when, year
from pyspark.sql.streaming import DataStreamWriter

from callgauge.functions import rules
from callgauge.functions.clock import month_start, from_minute_index, week_start
from callgauge.operators.joins import join_null_safe
from callgauge.plans.availability.daily import (
    API_DAY_KEYS,
    count_calls_per_minute,
    aggregate_minute_counts,
)
from callgauge.sinks.versioned import VersionedTable
from callgauge.sources.schemas import CLIENTS, DAY_COLUMN
from callgauge.sources.workspace import cached
from callgauge.streaming.base import DEFAULT_DELIVERIES, Stream

_MINUTE_COUNTS_SCHEMA = "minute bigint, successes bigint, total_requests bigint"


class AvailabilityStream(Stream):
    """Maintain the `days` table of availability per API and day."""

    sources = (CLIENTS,)
    unused_columns = ("clientorgid", "processtimespan", "arrived_at")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keys = "serverorgid string, endpoint string, httpmethod string, ts_to_date date"
        metrics = "minutes_disponible bigint, total_minutes bigint, volume bigint, disp_dia double"
        self._minutes = VersionedTable(
            spark,
            f"{folder}/minutes",
            f"{keys}, {_MINUTE_COUNTS_SCHEMA}",
            week_start(DAY_COLUMN),
        )
        self._days = VersionedTable(
            spark, f"{folder}/days", f"{keys}, {metrics}", month_start(DAY_COLUMN)
        )

    def writers(self, input_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"days": input_df.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._days.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_calls_per_minute(batch_df, API_DAY_KEYS)) as batch_counts:
            updated_weeks = self._minutes.accumulate(
                batch_counts, [*API_DAY_KEYS, "minute"], batch_id
            )
            batch_keys = batch_counts.select(*API_DAY_KEYS).distinct()
            minute_counts = join_null_safe(
                self._minutes.read(updated_weeks), batch_keys, API_DAY_KEYS, "left_semi"
            )
            self._days.upsert(
                aggregate_minute_counts(minute_counts, API_DAY_KEYS), API_DAY_KEYS
            )


class AvailabilityAlertStream(Stream):
    """Maintain the `alerts` table of the minutes in which a server went down or recovered.

    A server is initially up, and its state carries forward through idle minutes. End-of-week state
    is stored, so a micro-batch recomputes only the updated weeks and the week following each.
    """

    sources = (CLIENTS,)
    unused_columns = (
        "clientorgid",
        "endpoint",
        "httpmethod",
        "processtimespan",
        "arrived_at",
    )
    _SERVER_WEEK = ["serverorgid", "week"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keys = "serverorgid string, week date"
        alert_fields = (
            "minute_start timestamp_ntz, new_state string, total_requests bigint"
        )
        self._minutes = VersionedTable(
            spark, f"{folder}/minutes", f"{keys}, {_MINUTE_COUNTS_SCHEMA}", col("week")
        )
        self._week_ends = VersionedTable(
            spark, f"{folder}/week_ends", f"{keys}, ends_up boolean", year("week")
        )
        self._alerts = VersionedTable(
            spark, f"{folder}/alerts", f"{keys}, {alert_fields}", month_start("week")
        )

    def writers(self, input_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        valid_df = input_df.dropna(subset=["serverorgid", "ts"])
        return {"alerts": valid_df.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._alerts.read().drop("week")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = count_calls_per_minute(batch_df, ["serverorgid"]).withColumn(
            "week", week_start(from_minute_index("minute"))
        )
        updated_weeks = self._minutes.accumulate(
            batch_counts, [*self._SERVER_WEEK, "minute"], batch_id
        )
        end_state = max_by(rules.is_up(), "minute").alias("ends_up")
        self._week_ends.upsert(
            self._minutes.read(updated_weeks)
            .groupBy(*self._SERVER_WEEK)
            .agg(end_state),
            self._SERVER_WEEK,
        )
        with cached(self._weeks_to_revise(updated_weeks)) as stale_weeks:
            self._alerts.replace_groups(
                stale_weeks, self._SERVER_WEEK, self._alerts_in(stale_weeks)
            )

    def _weeks_to_revise(self, updated_weeks: list[str]) -> DataFrame:
        window_spec = Window.partitionBy("serverorgid").orderBy("week")
        server_weeks = self._week_ends.read().select(
            *self._SERVER_WEEK,
            lag("ends_up", default=True).over(window_spec).alias("starts_up"),
            lag("week").over(window_spec).alias("week_before"),
        )
        is_updated, is_prev_updated = (
            col(name).cast("string").isin(updated_weeks)
            for name in ("week", "week_before")
        )
        return server_weeks.filter(is_updated | is_prev_updated)

    def _alerts_in(self, server_weeks: DataFrame) -> DataFrame:
        minute_counts = self._minutes.read(self._minutes.partitions_of(server_weeks))
        window_spec = Window.partitionBy(*self._SERVER_WEEK).orderBy("minute")
        was_up = coalesce(lag(rules.is_up()).over(window_spec), "starts_up")
        minute_states = minute_counts.join(server_weeks, self._SERVER_WEEK).withColumn(
            "was_up", was_up
        )
        return minute_states.filter(rules.is_up() != col("was_up")).select(
            *self._SERVER_WEEK,
            from_minute_index("minute").alias("minute_start"),
            when(rules.is_up(), "up").otherwise("down").alias("new_state"),
            "total_requests",
        )


def stream_availability(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay customer-data reports as a stream and return daily availability."""
    return AvailabilityStream.replay(spark, location, deliveries)


def stream_availability_changes(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay customer-data reports as a stream and return outage and recovery alerts."""
    return AvailabilityAlertStream.replay(spark, location, deliveries)
