"""Streaming report counts by current pairing status."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from callgauge.jobs.versions import ReportVersions
from callgauge.sinks.versioned import VersionedTable
from callgauge.sources.schemas import FEED
from callgauge.streaming.base import DEFAULT_DELIVERIES, TableReader, Stream


class PairingStatusStream(Stream):
    """Maintain the `counts` table of reports per kind, server and latest status.

    A new report version decrements its previous group's count and increments its new group's.
    Groups whose count reaches zero are deleted.
    """

    _KEYS = ("report_kind", "serverorgid", "status")
    _SCHEMA = "report_kind string, serverorgid string, status string, reports bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._versions = ReportVersions(spark, f"{folder}/report_versions")
        self._counts = VersionedTable(
            spark, f"{folder}/counts", self._SCHEMA, lit("all")
        )

    @classmethod
    def tables(cls) -> list[str]:
        return [FEED]

    def combine(self, open_table: TableReader) -> DataFrame:
        return open_table(FEED)

    def writers(self, input_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"counts": input_df.writeStream.foreachBatch(self._apply)}

    def result(self) -> DataFrame:
        return self._counts.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def update_counts(before: DataFrame, after: DataFrame) -> None:
            decrements = before.select(*self._KEYS, lit(-1).alias("reports"))
            increments = after.select(*self._KEYS, lit(1).alias("reports"))
            grouped = decrements.unionByName(increments).groupBy(*self._KEYS)
            deltas = grouped.agg(F.sum("reports").alias("reports"))
            self._counts.accumulate(
                deltas, self._KEYS, batch_id, keep=col("reports") > 0
            )

        self._versions.merge(batch_df, announce=update_counts)


def stream_pairing_status(
    spark: SparkSession, location: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay the report feed as a stream and return counts by current pairing status."""
    return PairingStatusStream.replay(spark, location, deliveries)
