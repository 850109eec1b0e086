"""Build the version history of each report and point-in-time indicators for each deadline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lead,
    lit,
    when,
)

from callgauge.functions import rules
from callgauge.functions.clock import (
    LOCAL_TIME_BEHIND_UTC,
    Day,
    DayWindow,
    to_minute_index,
)
from callgauge.jobs.ingest import ACCEPTED, parse_lines
from callgauge.operators.joins import join_null_safe
from callgauge.plans.availability.daily import (
    count_calls_per_minute,
    aggregate_minute_counts,
)
from callgauge.plans.latency.daily import measure_p95
from callgauge.sinks.partitioned import PartitionedTable
from callgauge.sources.schemas import API_KEYS, DAY_COLUMN, FEED
from callgauge.sources.tables import read_table
from callgauge.sources.workspace import materialize, new_scratch_path

# Cutoff for each snapshot, as an offset from the start of the local day.
DEADLINES = {
    "8h": rules.MORNING_DEADLINE,
    "7d": timedelta(days=1) + rules.REPORTING_PERIOD,
}
LATEST = "latest"


def build_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of accepted report versions.

    Each version is valid from `changed_at` until `replaced_at`, which is null for the current one.
    Versions are sorted within one-minute buckets to limit skew, so a heavily revised report is
    spread over many tasks.
    """
    accepted = (
        parse_lines(feed).filter(col("outcome") == ACCEPTED).drop("outcome", "payload")
    )
    versions = accepted.dropDuplicates(["line_id"])
    versions = materialize(versions.withColumn("minute", to_minute_index("changed_at")))
    keys = ["report_id", "minute"]
    next_bucket_change = lead(F.min("changed_at")).over(
        Window.partitionBy("report_id").orderBy("minute")
    )
    minute_buckets = versions.groupBy(*keys).agg(next_bucket_change.alias("following"))
    next_change = lead("changed_at").over(
        Window.partitionBy(keys).orderBy("changed_at", "line_id")
    )
    replaced_at = coalesce(next_change, "following")
    history = versions.join(minute_buckets, keys).withColumn("replaced_at", replaced_at)
    return history.drop("minute", "following")


def compute_snapshot_metrics(history: DataFrame) -> DataFrame:
    """Compute call count, availability and p95 per report kind, day and API for each snapshot."""

    def is_current_at(deadline: timedelta) -> Column:
        cutoff = col("ts_to_date_gmt").cast("timestamp_ntz") + lit(
            deadline + LOCAL_TIME_BEHIND_UTC
        )
        not_superseded = isnull("replaced_at") | (col("replaced_at") > cutoff)
        return (col("changed_at") <= cutoff) & not_superseded

    predicates = {name: is_current_at(deadline) for name, deadline in DEADLINES.items()}
    predicates[LATEST] = isnull("replaced_at")
    snapshots = array_compact(
        array(*(when(predicate, name) for name, predicate in predicates.items()))
    )
    reports = history.withColumns(
        {"source": lit(FEED), DAY_COLUMN: col("ts_to_date_gmt")}
    )
    calls = reports.filter(rules.is_call()).withColumn("as_of", explode(snapshots))

    keys = ["report_kind", DAY_COLUMN, "as_of", *API_KEYS]
    metrics = calls.groupBy(*keys).agg(count("*").alias("calls"))
    availability = aggregate_minute_counts(
        count_calls_per_minute(calls, keys), keys
    ).select(*keys, "disp_dia")
    for metric_df in (availability, measure_p95(calls, keys).select(*keys, "p95")):
        metrics = join_null_safe(metrics, metric_df, keys, "left")
    return metrics


def indicators_as_of(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Write `report_history`; return volume, availability and p95 as of each deadline and now.

    The history always covers the whole feed, since a revision can move a call to another day.
    """
    window = DayWindow.of(first_day, last_day)
    day_column = "ts_to_date_gmt"
    path = f"{output or new_scratch_path(spark, 'history')}/report_history"
    versions = build_history(read_table(spark, location, FEED))
    history = PartitionedTable(spark, path, [day_column]).replace(versions)
    return compute_snapshot_metrics(window.restrict(history, day_column))
