"""Export per-institution extracts of the calls each institution failed to report."""

from pyspark.sql import DataFrame, SparkSession

from callgauge.functions import rules
from callgauge.functions.clock import Day
from callgauge.operators.joins import join_lookup
from callgauge.sinks.extracts import read_extracts, write_extracts
from callgauge.sources.schemas import INSTITUTIONS, RATED_SOURCES
from callgauge.sources.tables import read_reports, read_table
from callgauge.sources.workspace import new_scratch_path


def list_unpaired_reports(reports: DataFrame, institutions: DataFrame) -> DataFrame:
    """Join each unpaired report to the listed institution whose matching report is missing."""
    is_client = rules.has_role(rules.CLIENT)
    unpaired = reports.filter(
        rules.has_status(rules.UNPAIRED) & rules.has_role(rules.CLIENT, rules.SERVER)
    )
    missing_reports = unpaired.select(
        rules.counterparty_org_id(is_client).alias("orgid"),
        "source",
        rules.party_org_id(is_client).alias("counterpart_id"),
        "endpoint",
        "httpmethod",
        "statuscode",
        "ts",
    )
    enriched = join_lookup(
        missing_reports, institutions.select("orgid", "org_name"), ["orgid"]
    )
    return enriched.select("orgid", "org_name", *missing_reports.columns[1:])


def export_institution_extracts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Export a CSV extract per institution of the calls that only its counterparty reported.

    Writes to `extracts/recipient=<orgid>`, overwriting the previous run's output. Returns the
    rows read back from the exported files.
    """
    path = f"{output or new_scratch_path(spark, 'extracts')}/extracts"
    missing_reports = list_unpaired_reports(
        read_reports(spark, location, RATED_SOURCES, first_day, last_day),
        read_table(spark, location, INSTITUTIONS),
    )
    write_extracts(missing_reports, path, "orgid")
    return read_extracts(spark, path, missing_reports.schema)
