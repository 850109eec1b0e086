"""Data quality audits of the reports that institutions submit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from callgauge.functions import rules
from callgauge.functions.arithmetic import null_as_false
from callgauge.functions.clock import Day, local_day
from callgauge.operators.joins import join_lookup
from callgauge.operators.sampling import stratified_sample
from callgauge.operators.templates import match_templates
from callgauge.sources.schemas import (
    ALL_SOURCES,
    CATALOGUE,
    CLIENTS,
    INSTITUTIONS,
    TWO_SIDED_SOURCES,
)
from callgauge.sources.tables import read_reports, read_table


def count_failed_checks(
    reports: DataFrame, institutions: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Count total reports and failures of each check per source and reporter.

    A check that evaluates to null counts as a failure.
    """
    servers = institutions.select(
        col("orgid").alias("serverorgid"), lit(True).alias("listed")
    )
    endpoints = catalogue.select("endpoint", lit(True).alias("catalogued"))
    enriched = join_lookup(reports, servers, ["serverorgid"], "left")
    enriched = join_lookup(enriched, endpoints, ["endpoint"], "left")
    checks = {
        "bad_role": rules.has_role(rules.CLIENT, rules.SERVER),
        "bad_status": rules.has_status(
            rules.PAIRED, rules.UNPAIRED, rules.INCONSISTENT, rules.DISCARDED
        ),
        "bad_code": col("statuscode").rlike(r"\A[1-5][0-9]{2}\z"),
        "bad_latency": col("processtimespan") > 0,
        "bad_day": col("ts_to_date_gmt") == local_day("ts"),
        "bad_arrival": col("arrived_at") >= col("ts"),
        "unlisted_server": col("listed"),
        "unlisted_endpoint": col("catalogued"),
    }
    return enriched.groupBy("source", rules.reporter_org_id()).agg(
        count("*").alias("total_rows"),
        *(
            count_if(~null_as_false(check)).alias(name)
            for name, check in checks.items()
        ),
    )


def sample_reports(reports: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` reports uniformly at random per reporter and pairing status."""
    strata = ("orgid", "status")
    detail_columns = (
        "role",
        "serverorgid",
        "clientorgid",
        "endpoint",
        "httpmethod",
        "statuscode",
        "ts",
        "arrived_at",
    )
    population = reports.select(rules.reporter_org_id(), "status", *detail_columns)
    sample = stratified_sample(population, strata, size, seed)
    return sample.select(*strata, "draw_number", "stratum_rows", *detail_columns)


def resolve_paths(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each distinct endpoint path with its report count, template and product."""
    path_counts = (
        reports.filter(col("endpoint").isNotNull())
        .groupBy("endpoint")
        .agg(count("*").alias("reports"))
    )
    templates = catalogue.select(col("endpoint").alias("template"), "product")
    matched = match_templates(path_counts, "endpoint", templates)
    return matched.select("endpoint", "reports", "template", "product")


def report_quality_audit(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Count each institution's data quality issues that silently distort the metrics."""
    return count_failed_checks(
        read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day),
        read_table(spark, location, INSTITUTIONS),
        read_table(spark, location, CATALOGUE),
    )


def audit_sample(
    spark: SparkSession,
    location: str,
    size: int = 20,
    seed: int = 0,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return a reproducible stratified sample of customer-data reports for manual review."""
    return sample_reports(
        read_reports(spark, location, [CLIENTS], first_day, last_day), size, seed
    )


def endpoint_template_matching(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Map each raw path to its catalogue template so endpoint variants can be grouped."""
    reports = read_reports(spark, location, ALL_SOURCES, first_day, last_day)
    return resolve_paths(reports, read_table(spark, location, CATALOGUE))
