"""Maintain the latest version of every report in the feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    col,
    greatest,
    length,
    lit,
    struct,
)

from callgauge.functions.payload import with_payload_fields
from callgauge.sinks.versioned import VersionedTable
from callgauge.sources.deliveries import read_deliveries
from callgauge.sources.schemas import FEED
from callgauge.sources.workspace import cached, new_scratch_path

# Columns kept from a report's latest and first versions. The version ordering columns come first.
_LATEST_VERSION_COLUMNS = (
    "changed_at",
    "line_id",
    "report_kind",
    "serverorgid",
    "status",
    "statuscode",
    "payload",
)
_FIRST_VERSION_COLUMNS = {
    "first_changed_at": "changed_at",
    "first_line_id": "line_id",
    "first_status": "status",
}

# Ids in a range share their leading bits, and each range spans at least about a million ids.
_RANGE_PREFIX_BITS = 8
_MIN_RANGE_BITS = 20

_SCHEMA = """
    report_id bigint, changed_at timestamp_ntz, line_id bigint, report_kind string,
    serverorgid string, status string, statuscode string, payload string,
    first_changed_at timestamp_ntz, first_line_id bigint, first_status string
"""


def _as_versions(lines: DataFrame) -> DataFrame:
    parsed = with_payload_fields(lines, "serverorgid", "status", "statuscode")
    versions = parsed.filter(col("members").isNotNull()).select(
        *lines.columns, "members.*"
    )
    first_version_columns = (
        col(column).alias(name) for name, column in _FIRST_VERSION_COLUMNS.items()
    )
    return versions.select(
        "report_id", *_LATEST_VERSION_COLUMNS, *first_version_columns
    )


def _aggregate_versions(versions: DataFrame) -> DataFrame:
    """Return one row per report. Min and max are unaffected by order, batching and duplicates."""
    aggregated = versions.groupBy("report_id").agg(
        F.max(struct(*_LATEST_VERSION_COLUMNS)).alias("last"),
        F.min(struct(*_FIRST_VERSION_COLUMNS)).alias("first"),
    )
    return aggregated.select("report_id", "last.*", "first.*")


def _id_range_start() -> Column:
    """Return the first id of a report's range. Ranges widen with the id, so sparse ids need few."""
    bit_length = length(F.bin(greatest("report_id", bitwise_not("report_id"))))
    shift_bits = greatest(bit_length - _RANGE_PREFIX_BITS, lit(_MIN_RANGE_BITS))
    prefix = call_function("shiftright", "report_id", shift_bits)
    return call_function("shiftleft", prefix, shift_bits)


class ReportVersions:
    """A persisted table with one row per report: its full latest version and its first status.

    The table is range-partitioned by `report_id`, so a batch reads and rewrites only the
    partitions its reports fall in. With sequential ids, those are the few most recent ones.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _SCHEMA, _id_range_start())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._table.read()

    def merge(
        self,
        lines: DataFrame,
        announce: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Upsert feed lines by report, skipping lines that are not a single JSON object.

        Batches may arrive out of order or be replayed. Before the table is updated, the `announce`
        callback receives the before and after rows of the reports in the batch.
        """
        with cached(_aggregate_versions(_as_versions(lines))) as incoming:
            partitions = self._table.partitions_of(incoming)
            if announce:
                matched = self._table.read(partitions).join(
                    incoming, "report_id", "left_semi"
                )
                # Null out the payload so that this lookup scans only the table's narrow columns.
                with cached(
                    matched.withColumn("payload", lit(None).cast("string"))
                ) as before:
                    after = _aggregate_versions(before.unionByName(incoming))
                    announce(before.drop("payload"), after.drop("payload"))
            self._table.rewrite(
                partitions,
                lambda existing: _aggregate_versions(existing.unionByName(incoming)),
            )


def merge_report_versions(
    spark: SparkSession, location: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the feed into `report_versions` in batches, keeping each report's latest version."""
    versions = ReportVersions(
        spark, f"{output or new_scratch_path(spark, 'versions')}/report_versions"
    )
    for lines in read_deliveries(spark, location, FEED, batches):
        versions.merge(lines)
    return versions.read().select(
        "report_id",
        "line_id",
        "report_kind",
        "changed_at",
        "status",
        "statuscode",
        "first_status",
    )
