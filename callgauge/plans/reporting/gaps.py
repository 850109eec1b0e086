"""Missing reports by institution and counterparty, and the duration of reporting gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_date,
    when,
)

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, month_start
from callgauge.operators.groups import with_rank
from callgauge.operators.series import label_runs
from callgauge.sources.schemas import DAY_COLUMN, RATED_SOURCES, TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports


def rank_missing_reports(reports: DataFrame) -> DataFrame:
    """Count expected and missing reports per month, institution, counterparty and expected role.

    Returns only pairs with missing reports, ranked by missing count per institution and month.
    """
    is_client_report = rules.has_role(rules.CLIENT)
    eligible_reports = reports.filter(
        rules.has_role(rules.CLIENT, rules.SERVER)
        & rules.has_status(rules.PAIRED, rules.UNPAIRED, rules.INCONSISTENT)
    )
    pair_counts = eligible_reports.groupBy(
        month_start(DAY_COLUMN),
        rules.counterparty_org_id(is_client_report).alias("orgid"),
        rules.party_org_id(is_client_report).alias("counterpart_id"),
        when(is_client_report, rules.SERVER).otherwise(rules.CLIENT).alias("owed_role"),
    ).agg(
        count("*").alias("expected"),
        count_if(rules.has_status(rules.UNPAIRED)).alias("missing"),
    )
    incomplete_pairs = pair_counts.filter("missing > 0").withColumn(
        "missing_rate", ratio("missing", "expected")
    )
    ranked = with_rank(incomplete_pairs, ["month_start", "orgid"], "missing")
    return ranked.drop("group_size").withColumnRenamed("rank", "pair_rank")


def find_reporting_gaps(reports: DataFrame) -> DataFrame:
    """Find consecutive days when an institution appeared in others' reports but submitted none."""
    is_reporter = col("is_reporter")
    reports_by_side = (
        reports.filter(rules.has_role(rules.CLIENT, rules.SERVER))
        .withColumn("is_reporter", explode(lit([True, False])))
        .withColumn(
            "orgid", rules.party_org_id(rules.has_role(rules.CLIENT) == is_reporter)
        )
        .dropna(subset=["orgid", DAY_COLUMN])
    )
    daily_activity = reports_by_side.groupBy("orgid", DAY_COLUMN).agg(
        bool_or(is_reporter).alias("reported"), count("*").alias("calls_seen")
    )
    gap_days = label_runs(
        daily_activity.filter(~col("reported")), ["orgid"], unix_date(DAY_COLUMN)
    )
    return (
        gap_days.groupBy("orgid", "run")
        .agg(
            F.min(DAY_COLUMN).alias("first_day"),
            F.max(DAY_COLUMN).alias("last_day"),
            count("*").alias("silent_days"),
            F.sum("calls_seen").alias("calls_seen"),
        )
        .drop("run")
    )


def missing_reports_by_pair(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Rank each institution's counterparties and roles by number of missing reports."""
    return rank_missing_reports(
        read_reports(spark, location, RATED_SOURCES, first_day, last_day)
    )


def silent_reporter_spells(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return the gaps in which an institution submitted nothing but others reported calls with it.

    Gaps are truncated at the boundaries of the date range.
    """
    return find_reporting_gaps(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    )
