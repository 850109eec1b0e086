"""Prediction of the share of reports that will miss the morning deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, sqrt

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, day_literal
from callgauge.operators.joins import join_null_safe
from callgauge.sources.schemas import DAY_COLUMN, RATED_SOURCES
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize

# Weight of the prior (the overall late rate) relative to an institution's own history.
_PRIOR_WEIGHT = 2.0
# Fallback late rate when there is no training data.
_UNINFORMATIVE_PRIOR = 0.5


def predict_late_shares(reports: DataFrame, first_scored_day: Day) -> DataFrame:
    """Return report counts and predicted late rate per reporter and day from `first_scored_day`.

    Lateness tends to persist per reporter, so the prediction is the reporter's historical late
    rate, shrunk towards the overall rate when history is sparse; new reporters get the overall
    rate. Lateness is correlated within a day, so a day with n reports has weight sqrt(n), not n.
    """
    daily_counts = materialize(
        reports.dropna(subset=[DAY_COLUMN])
        .groupBy(DAY_COLUMN, rules.reporter_org_id())
        .agg(
            count("*").alias("reports"),
            count_if(~rules.arrived_by_morning()).alias("late_reports"),
        )
    )
    is_training = col(DAY_COLUMN) < day_literal(first_scored_day)
    training = daily_counts.filter(is_training)
    late_rate = ratio(F.sum("late_reports"), F.sum("reports"))
    prior = training.select(coalesce(late_rate, lit(_UNINFORMATIVE_PRIOR))).scalar()
    history = training.groupBy("orgid").agg(
        F.sum(sqrt("reports")).alias("weight"),
        F.sum(sqrt("reports") * ratio("late_reports", "reports")).alias("late_weight"),
    )

    scored = join_null_safe(
        daily_counts.filter(~is_training), history, ["orgid"], "left"
    ).fillna({"weight": 0.0, "late_weight": 0.0})
    smoothed_rate = (col("late_weight") + _PRIOR_WEIGHT * prior) / (
        col("weight") + _PRIOR_WEIGHT
    )
    return scored.select(
        *daily_counts.columns, smoothed_rate.alias("predicted_late_rate")
    )


def late_report_model(
    spark: SparkSession, location: str, first_scored_day: Day = "2025-10-01"
) -> DataFrame:
    """Return each institution's predicted daily late rate alongside the actual counts."""
    return predict_late_shares(
        read_reports(spark, location, RATED_SOURCES), first_scored_day
    )
