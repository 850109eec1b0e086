"""Reconciliation of call counts across metrics computed from the same reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode

from callgauge.functions import rules
from callgauge.functions.arithmetic import sum_where
from callgauge.functions.clock import Day, DayWindow
from callgauge.sources.schemas import CLIENTS, DAY_COLUMN, OPENDATA
from callgauge.sources.tables import read_reports


def count_exclusions_by_rule(reports: DataFrame) -> DataFrame:
    """Count included reports, and excluded reports by first failed rule, per metric and day."""
    rule_sets = {
        "volume": rules.volume_rules(),
        "availability": rules.availability_rules(),
        "p95": rules.latency_rules(),
        "overload": rules.overload_rules(),
    }
    outcomes = (
        rules.first_failed_rule(rule_set, "counted").alias(name)
        for name, rule_set in rule_sets.items()
    )
    outcome_counts = reports.groupBy(DAY_COLUMN, *outcomes).count()
    return (
        outcome_counts.unpivot(
            [DAY_COLUMN, "count"], list(rule_sets), "indicator", "outcome"
        )
        .groupBy("indicator", DAY_COLUMN, "outcome")
        .agg(F.sum("count").alias("reports"))
    )


def reconcile_days(reports: DataFrame) -> DataFrame:
    """Count the reports per server and day that match by UTC call date, local date, and both."""
    date_pair_counts = reports.groupBy(
        col("serverorgid").alias("orgid"),
        col("ts").cast("date").alias("utc_day"),
        col("ts_to_date_gmt").alias("local_day"),
    ).count()
    distinct_dates = array_distinct(array("utc_day", "local_day"))
    exploded = date_pair_counts.withColumn("call_day", explode(distinct_dates))

    def is_call_day(date_column: str) -> Column:
        return col(date_column).eqNullSafe(col("call_day"))

    counts = exploded.groupBy("orgid", "call_day").agg(
        sum_where(is_call_day("utc_day"), "count").alias("by_timestamp"),
        sum_where(is_call_day("local_day"), "count").alias("by_day_column"),
        sum_where(is_call_day("utc_day") & is_call_day("local_day"), "count").alias(
            "in_both"
        ),
    )
    return counts.withColumn("difference", col("by_timestamp") - col("by_day_column"))


def indicator_exclusions(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return daily counts of the customer-data reports excluded by each metric's rules."""
    return count_exclusions_by_rule(
        read_reports(spark, location, [CLIENTS], first_day, last_day)
    )


def opendata_day_reconciliation(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Reconcile open-data call counts by UTC date and local date, since metrics use both.

    Reads two extra local days on each side of the date range to cover calls whose dates differ.
    """
    date_range = DayWindow.of(first_day, last_day)
    read_range = date_range.widened(2, 2)
    reports = read_reports(
        spark, location, [OPENDATA], read_range.first, read_range.last, local_days=True
    )
    return date_range.restrict(reconcile_days(reports), "call_day")
