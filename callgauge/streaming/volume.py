"""Streaming call volume: finalized daily totals and deduplicated call counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from callgauge.functions import rules
from callgauge.functions.clock import (
    local_time,
    to_microseconds,
    month_start,
    from_microseconds,
)
from callgauge.operators.joins import join_lookup, join_null_safe
from callgauge.sinks.versioned import VersionedTable
from callgauge.sources.schemas import (
    CLIENTS,
    DAY_COLUMN,
    PAYMENTS,
    REPORT_COLUMNS,
    REPORT_DEDUP_KEYS,
    declared_schema,
    report_table,
)
from callgauge.sources.workspace import cached
from callgauge.streaming.base import DEFAULT_DELIVERIES, Stream


def _event_time(timestamp: str) -> Column:
    """Return the local time as the timezone-aware timestamp that watermarks require.

    Using year 1 as the epoch preserves day boundaries and places even a zeroed timestamp after
    Spark's initial watermark, which is in 1970.
    """
    return timestamp_micros(to_microseconds(local_time(timestamp))).alias("at")


def _local_day_of(event_time: str) -> Column:
    return from_microseconds(unix_micros(event_time)).cast("date")


class DailyCloseStream(Stream):
    """Append each server's daily call count to `closed_days` once the reporting period ends.

    Calls reported after the period go to `late_reports` instead. Arrival time advances the
    watermark while call time determines the window, so a bad call time cannot close a day early.
    Spark evicts a day's state when it emits the result.

    Files must land in arrival order. If a file is delayed until its days are closed, its calls
    show up in the query's `numRowsDroppedByWatermark`.
    """

    sources = (CLIENTS,)
    _SCHEMA = "ts_to_date date, serverorgid string, calls bigint"

    def writers(self, input_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        calls = input_df.filter(rules.is_call())
        outputs = {
            "closed_days": self._close_days(
                input_df, calls.filter(rules.arrived_in_period())
            ),
            "late_reports": calls.filter(~rules.arrived_in_period()).select(
                *REPORT_COLUMNS
            ),
        }
        return {
            name: output.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, output in outputs.items()
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(
            f"{self.folder}/closed_days"
        )

    def late_reports(self) -> DataFrame:
        """Return the calls reported after the reporting period."""
        reader = self.spark.read.schema(declared_schema(report_table(CLIENTS)))
        return reader.parquet(f"{self.folder}/late_reports")

    @staticmethod
    def _close_days(reports: DataFrame, on_time_calls: DataFrame) -> DataFrame:
        watermark_events = (
            reports.filter(col("arrived_at").isNotNull())
            .select(_event_time("arrived_at"), lit(0).alias("calls"))
            .withWatermark("at", f"{rules.REPORTING_PERIOD.days} days")
        )
        call_events = on_time_calls.select(
            _event_time("ts"), lit(1).alias("calls"), "serverorgid"
        )
        daily_counts = (
            watermark_events.unionByName(call_events, allowMissingColumns=True)
            .groupBy(window("at", "1 day"), "serverorgid")
            .agg(F.sum("calls").alias("calls"))
        )
        closed_days = daily_counts.filter(col("calls") > 0)
        return closed_days.select(
            _local_day_of("window.start").alias(DAY_COLUMN), "serverorgid", "calls"
        )


class DistinctVolumeStream(Stream):
    """Maintain the `counts` table of total and deduplicated payment calls per day and server.

    Duplicates can arrive arbitrarily late, so all deduplication keys are retained in an append-only
    table rather than in the state store. Duplicates share a day and server, so a micro-batch reads
    only its own day partitions and compares only the calls of its own servers.
    """

    sources = (PAYMENTS,)
    unused_columns = ("arrived_at",)
    _KEYS = (DAY_COLUMN, "serverorgid")
    _SCHEMA = """
        ts_to_date date, serverorgid string,
        reported_calls bigint, distinct_calls bigint, extra_copies bigint
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_schema = ", ".join(
            f"{name} {REPORT_COLUMNS[name]}" for name in REPORT_DEDUP_KEYS
        )
        self._seen = VersionedTable(
            spark, f"{folder}/seen", key_schema, col("ts_to_date_gmt")
        )
        self._counts = VersionedTable(
            spark, f"{folder}/counts", self._SCHEMA, month_start(DAY_COLUMN)
        )

    def writers(self, input_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "counts": input_df.filter(rules.is_call()).writeStream.foreachBatch(
                self._apply
            )
        }

    def result(self) -> DataFrame:
        return self._counts.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.groupBy(*REPORT_DEDUP_KEYS).count()) as batch_counts:
            join_keys = ["serverorgid", "ts_to_date_gmt"]
            batch_keys = batch_counts.select(*join_keys).distinct()
            history = self._seen.read(self._seen.partitions_of(batch_counts))
            seen = join_lookup(history, batch_keys, join_keys).withColumn(
                "seen", lit(True)
            )
            is_new = col("seen").isNull()
            with cached(
                join_null_safe(batch_counts, seen, REPORT_DEDUP_KEYS, "left")
            ) as joined:
                deltas = joined.groupBy(
                    col("ts_to_date_gmt").alias(DAY_COLUMN), "serverorgid"
                ).agg(
                    F.sum("count").alias("reported_calls"),
                    count_if(is_new).alias("distinct_calls"),
                    (F.sum("count") - count_if(is_new)).alias("extra_copies"),
                )
                # Commit the counts first so a retried batch does not count its calls as duplicates.
                self._counts.accumulate(deltas, self._KEYS, batch_id)
                self._seen.append(
                    joined.filter(is_new).select(*REPORT_DEDUP_KEYS), batch_id
                )


def stream_daily_close(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay customer-data reports as a stream and return finalized daily call counts."""
    return DailyCloseStream.replay(spark, location, deliveries)


def stream_distinct_volume(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay payment reports as a stream and return total, distinct and duplicate call counts."""
    return DistinctVolumeStream.replay(spark, location, deliveries)
