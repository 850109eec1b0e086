"""A monthly scorecard per institution."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, month_start
from callgauge.operators.joins import join_lookup
from callgauge.plans.availability.daily import (
    API_DAY_KEYS,
    count_calls_per_minute,
    aggregate_minute_counts,
)
from callgauge.plans.latency.daily import measure_p95
from callgauge.plans.reporting.rates import falls_to_client, is_rated
from callgauge.session import run_concurrently
from callgauge.sources.schemas import (
    ALL_SOURCES,
    CLIENTS,
    DAY_COLUMN,
    INSTITUTIONS,
    RATED_SOURCES,
)
from callgauge.sources.tables import list_report_months, read_reports, read_table
from callgauge.sources.workspace import materialize


def score_institutions(
    reports_by_source: Mapping[str, DataFrame], institutions: DataFrame
) -> DataFrame:
    """Compute five metrics for each known institution and each month with customer-data reports.

    `reports_by_source` maps each of the four sources to its reports. Volume, overload, report rate
    and the list of months come from one pass over their union. Availability and latency each scan
    the customer-data reports of the known servers. Without traffic, volume is 0 and the other
    metrics are null.
    """
    dated_reports = {
        source: df.filter(col(DAY_COLUMN).isNotNull())
        for source, df in reports_by_source.items()
    }
    known_servers = institutions.select(col("orgid").alias("serverorgid"))
    matched_reports = join_lookup(
        dated_reports[CLIENTS], known_servers, ["serverorgid"], "left_semi"
    )
    server_month_keys = [col("serverorgid").alias("orgid"), month_start(DAY_COLUMN)]
    availability = aggregate_minute_counts(
        count_calls_per_minute(matched_reports, API_DAY_KEYS), server_month_keys
    )
    jobs = [
        partial(
            materialize,
            _aggregate_institution_metrics(
                reduce(DataFrame.unionByName, dated_reports.values())
            ),
        ),
        partial(
            materialize, availability.withColumnRenamed("disp_dia", "availability")
        ),
        partial(measure_p95, matched_reports),
    ]
    counts, availability, daily_p95 = run_concurrently(
        institutions.sparkSession, call, jobs
    )
    latency = daily_p95.groupBy(*server_month_keys).agg(F.max("p95").alias("worst_p95"))

    join_keys = ["orgid", "month_start"]
    months = list_report_months(
        counts.filter("has_customer_data").withColumnRenamed("month_start", DAY_COLUMN)
    )
    scorecard = institutions.withColumn(
        "month_start", explode(lit(months).cast("array<date>"))
    )
    for monthly_metrics in (counts, availability, latency):
        scorecard = scorecard.join(monthly_metrics, join_keys, "left")
    metric_columns = (
        "volume_total",
        "availability",
        "worst_p95",
        "percentual_529",
        "report_8h",
    )
    return scorecard.select(*join_keys, "org_name", *metric_columns).fillna(
        {"volume_total": 0}
    )


def _aggregate_institution_metrics(reports: DataFrame) -> DataFrame:
    """Aggregate by institution and month, attributing each report to its client and its server."""
    as_client = col("as_client")
    is_customer_data = col("source") == CLIENTS
    is_valid_served = ~as_client & rules.passes_all_rules(rules.overload_rules())
    in_report_rate = col("source").isin(*RATED_SOURCES) & is_rated()
    is_submitted = in_report_rate & (as_client == falls_to_client(owed=lit(False)))
    is_expected = in_report_rate & (as_client == falls_to_client(owed=lit(True)))
    on_time_count = count_if(is_submitted & rules.arrived_by_morning())
    missing_count = count_if(is_expected & rules.has_status(rules.UNPAIRED))
    reports_by_side = reports.withColumn("as_client", explode(lit([False, True])))
    return reports_by_side.groupBy(
        rules.party_org_id(as_client).alias("orgid"), month_start(DAY_COLUMN)
    ).agg(
        bool_or(is_customer_data).alias("has_customer_data"),
        count_if(is_customer_data & rules.is_call()).alias("volume_total"),
        ratio(
            count_if(is_valid_served & rules.is_overload()), count_if(is_valid_served)
        ).alias("percentual_529"),
        ratio(on_time_count, on_time_count + missing_count).alias("report_8h"),
    )


def institution_scorecard(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each institution's monthly volume, availability, latency, overload and report rate."""
    read_sources = partial(
        read_reports, spark, location, first_day=first_day, last_day=last_day
    )
    reports_by_source = {source: read_sources([source]) for source in ALL_SOURCES}
    return score_institutions(
        reports_by_source, read_table(spark, location, INSTITUTIONS)
    )
