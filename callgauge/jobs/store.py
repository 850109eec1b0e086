"""Row-level tables for downstream use: validated reports, deduplicated reports, and calls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, row_number

from callgauge.functions import rules
from callgauge.functions.arithmetic import null_as_false
from callgauge.functions.clock import Day, DayWindow
from callgauge.operators.joins import split_skewed_keys
from callgauge.session import bounded_tasks
from callgauge.sinks.partitioned import PartitionedTable
from callgauge.sources.schemas import (
    ALL_SOURCES,
    DAY_COLUMN,
    OPENDATA,
    REPORT_DEDUP_KEYS,
    TWO_SIDED_SOURCES,
    report_table,
)
from callgauge.sources.tables import read_reports, require_declared_columns
from callgauge.sources.workspace import new_scratch_path

LOADED = "loaded"

# Target in-memory size of the reports that one task sorts and writes.
_TASK_BYTES = 96 * 1024 * 1024


def validate_reports(reports: DataFrame) -> DataFrame:
    """Add `outcome`: the first validation rule the report fails, or `loaded` if it passes all."""
    validation_rules = {
        "no_time": col("ts").isNotNull() & col("ts_to_date_gmt").isNotNull(),
        "bad_role": (col("source") == OPENDATA)
        | rules.has_role(rules.CLIENT, rules.SERVER),
        "no_server": col("serverorgid") != "",
        "no_api": (col("endpoint") != "") & (col("httpmethod") != ""),
    }
    return reports.withColumn(
        "outcome", rules.first_failed_rule(validation_rules, LOADED)
    )


def collapse_copies(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the earliest arrival and counting occurrences in `copies`.

    Duplicates share a day and timestamp, so a single range partitioning by time both co-locates
    them and prepares the rows to be written by day. Only skewed timestamps are pre-aggregated, so
    heavily duplicated reports are combined map-side.
    """
    dedup_keys = ("source", *REPORT_DEDUP_KEYS)
    time_keys = ("ts_to_date_gmt", "ts")
    arrivals = reports.select(*dedup_keys, "arrived_at")
    with bounded_tasks(arrivals):
        non_skewed, skewed, num_partitions = split_skewed_keys(
            arrivals, time_keys, _TASK_BYTES
        )
    pre_aggregated = skewed.groupBy(*dedup_keys).agg(
        F.min("arrived_at").alias("arrived_at"), count("*").alias("copies")
    )
    # Salting spreads the distinct reports of a skewed timestamp across several tasks.
    salted = non_skewed.withColumns({"copies": lit(1), "salt": lit(0)}).unionByName(
        pre_aggregated.withColumn("salt", F.hash(*dedup_keys))
    )

    # Put the day first so that the partitioned write can reuse the window's sort order.
    report_window = Window.partitionBy(
        *time_keys, "salt", *(key for key in dedup_keys if key not in time_keys)
    )
    by_arrival = report_window.orderBy(asc_nulls_last("arrived_at"))
    unbounded_window = by_arrival.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = salted.repartitionByRange(num_partitions, *time_keys, "salt").withColumns(
        {
            "copies": F.sum("copies").over(unbounded_window),
            "place": row_number().over(by_arrival),
        }
    )
    return ranked.filter(col("place") == 1).drop("salt", "place")


def list_calls(reports: DataFrame) -> DataFrame:
    """Return one row per call, flagged `is_valid` if its response counts towards availability."""
    return reports.filter(rules.is_call()).select(
        "source",
        DAY_COLUMN,
        "serverorgid",
        "clientorgid",
        "endpoint",
        "httpmethod",
        "status",
        "statuscode",
        null_as_false(rules.is_valid()).alias("is_valid"),
    )


def load_report_store(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Load all valid reports into one table and quarantine the invalid ones.

    `report_store` is partitioned by source and local day; `report_quarantine` holds full rows with
    the rejection reason. A run overwrites the days in its window (all days by default). Open data
    keeps its fractional response times in `opendata_processtimespan`, since no single type holds
    both kinds losslessly. Returns the number of rows written per source, day and outcome.
    """
    window = DayWindow.of(first_day, last_day)
    day_column = "ts_to_date_gmt"
    require_declared_columns(spark, location, map(report_table, ALL_SOURCES))
    output = output or new_scratch_path(spark, "store")
    store = PartitionedTable(spark, f"{output}/report_store", ["source", day_column])
    quarantine = PartitionedTable(spark, f"{output}/report_quarantine", [day_column])

    opendata = read_reports(spark, location, [OPENDATA]).withColumnRenamed(
        "processtimespan", "opendata_processtimespan"
    )
    two_sided = read_reports(spark, location, TWO_SIDED_SOURCES)
    validated = validate_reports(
        two_sided.unionByName(opendata, allowMissingColumns=True).drop(DAY_COLUMN)
    )
    is_valid = col("outcome") == LOADED
    loaded = store.replace_days(validated.filter(is_valid).drop("outcome"), window)
    quarantined = quarantine.replace_days(validated.filter(~is_valid), window)

    written = quarantined.unionByName(loaded.withColumn("outcome", lit(LOADED)))
    return written.groupBy("source", day_column, "outcome").agg(
        count("*").alias("row_count")
    )


def deduplicate_reports(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Write `distinct_reports`: the two-sided reports without storage or resend duplicates.

    Duplicates share a day, so a run overwrites only the days in its window (all days by default).
    """
    path = f"{output or new_scratch_path(spark, 'distinct')}/distinct_reports"
    window = DayWindow.of(first_day, last_day)
    day_column = "ts_to_date_gmt"
    deduplicated = collapse_copies(
        window.restrict(read_reports(spark, location, TWO_SIDED_SOURCES), day_column)
    )
    table = PartitionedTable(spark, path, [day_column], rebalance=False)
    return table.replace_days(deduplicated, window)


def unified_calls(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Write `calls`: one row per call across all four sources, partitioned by day.

    A run overwrites the days in its window (all days by default).
    """
    table = PartitionedTable(
        spark, f"{output or new_scratch_path(spark, 'calls')}/calls", [DAY_COLUMN]
    )
    calls = list_calls(read_reports(spark, location, ALL_SOURCES))
    return table.replace_days(calls, DayWindow.of(first_day, last_day))
