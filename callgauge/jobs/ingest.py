"""Ingest raw JSON lines as typed reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from callgauge.functions import payload
from callgauge.functions.clock import local_day
from callgauge.functions.rules import first_failed_rule, passes_all_rules
from callgauge.sinks.partitioned import PartitionedTable
from callgauge.sources.schemas import FEED, REPORT_COLUMNS
from callgauge.sources.tables import read_table
from callgauge.sources.workspace import materialize, new_scratch_path

ACCEPTED = "accepted"
REQUIRED_FIELDS = ("role", "serverorgid", "endpoint", "ts")

_LINE_COLUMNS = ("line_id", "report_id", "report_kind", "changed_at", "outcome")


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse and validate each line, adding its `outcome`, typed fields and local date.

    A line is `malformed` unless it is one JSON object, `bad_value` if a timestamp or the response
    time is invalid, `incomplete` if a required field is missing, and otherwise `accepted`. The raw
    `payload` is retained only for rejected lines.
    """
    lines = payload.with_payload_fields(feed, *payload.STRING_FIELDS)
    lines = lines.withColumn("typed", payload.parse_typed_fields()).select(
        "*", "members.*", "typed.*"
    )
    validation_rules = {
        "malformed": col("members").isNotNull(),
        "bad_value": col("_refused").isNull()
        & payload.is_valid_timestamp_or_null(col("ts"))
        & payload.is_valid_timestamp_or_null(col("arrived_at")),
        "incomplete": passes_all_rules(
            {name: col(name).isNotNull() for name in REQUIRED_FIELDS}
        ),
    }
    parsed = lines.withColumn(
        "outcome", first_failed_rule(validation_rules, ACCEPTED)
    ).select(
        *_LINE_COLUMNS,
        when(col("outcome") != ACCEPTED, col("payload")).alias("payload"),
        *payload.STRING_FIELDS,
        "processtimespan",
        *(
            payload.parse_utc_timestamp(col(name)).alias(name)
            for name in ("ts", "arrived_at")
        ),
    )
    return parsed.withColumn("ts_to_date_gmt", local_day("ts"))


def ingest_report_feed(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Parse the report feed into a table of typed reports and quarantine invalid lines.

    `feed_reports` is partitioned by report kind and day; `feed_quarantine` stores each invalid
    payload with its rejection reason. Lines are deduplicated by `line_id` against both tables, so
    ingestion is incremental and idempotent. Returns all stored lines, with null report fields for
    quarantined ones.
    """
    output = output or new_scratch_path(spark, "feed")
    target = PartitionedTable(
        spark, f"{output}/feed_reports", ["report_kind", "ts_to_date_gmt"]
    )
    quarantine = PartitionedTable(spark, f"{output}/feed_quarantine", ["outcome"])

    new_lines = read_table(spark, location, FEED).dropDuplicates(["line_id"])
    for table in (target, quarantine):
        if table.partition_folders():
            existing_ids = table.read(new_lines.select("line_id").schema)
            new_lines = new_lines.join(existing_ids, "line_id", "left_anti")
    parsed = materialize(parse_lines(new_lines))
    valid_lines = parsed.filter(col("outcome") == ACCEPTED).select(
        *_LINE_COLUMNS, *REPORT_COLUMNS
    )
    invalid_lines = parsed.filter(col("outcome") != ACCEPTED).select(
        *_LINE_COLUMNS, "payload"
    )
    target.append(valid_lines)
    quarantine.append(invalid_lines)

    # `report_kind` is never null, but an empty partition value is read back as null.
    accepted = target.read(valid_lines.schema).fillna({"report_kind": ""})
    written = accepted.unionByName(
        quarantine.read(invalid_lines.schema), allowMissingColumns=True
    )
    return written.drop("changed_at", "payload")
