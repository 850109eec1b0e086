"""Attribution of inconsistent pairs to the client or the server."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day
from callgauge.sources.schemas import TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize

_SWEEPS_PER_CHECKPOINT = 2


def attribute_inconsistency(reports: DataFrame, sweeps: int = 20) -> DataFrame:
    """Fit an inconsistency `factor` per institution and side; 1 is average, 2 doubles the rate.

    The probability that a pair is inconsistent is modelled as the overall rate times the client
    factor times the server factor. Each sweep fits the client factors with the server factors held
    fixed and then vice versa, with add-one smoothing. The reports are scanned once; the sweeps run
    on one row per connection.
    """
    connections = materialize(
        reports.filter(
            rules.has_role(rules.CLIENT)
            & rules.has_status(rules.PAIRED, rules.INCONSISTENT)
        )
        .dropna(subset=["clientorgid", "serverorgid"])
        .groupBy("clientorgid", "serverorgid")
        .agg(
            count("*").alias("matched"),
            count_if(rules.has_status(rules.INCONSISTENT)).alias("inconsistent"),
        )
    )
    base_rate = (
        connections.agg(ratio(F.sum("inconsistent"), F.sum("matched"))).first()[0]
        or 0.0
    )

    counts = [F.sum(name).alias(name) for name in ("matched", "inconsistent")]
    expected_count = base_rate * F.sum(col("matched") * col("factor"))
    factor = ((F.sum("inconsistent") + 1) / (expected_count + 1)).alias("factor")

    def init_factors(key: str) -> DataFrame:
        return connections.groupBy(key).agg(*counts, lit(1.0).alias("factor"))

    def fit_factors(key: str, other_key: str, other_factors: DataFrame) -> DataFrame:
        joined = connections.join(other_factors.select(other_key, "factor"), other_key)
        return joined.groupBy(key).agg(*counts, factor)

    client_factors = init_factors("clientorgid")
    server_factors = init_factors("serverorgid")
    for sweep in range(1, sweeps + 1):
        client_factors = fit_factors("clientorgid", "serverorgid", server_factors)
        if sweep % _SWEEPS_PER_CHECKPOINT == 0:
            client_factors = materialize(client_factors)
        server_factors = fit_factors("serverorgid", "clientorgid", client_factors)

    def with_side(factors: DataFrame, key: str, role: str) -> DataFrame:
        key_cols = (col(key).alias("orgid"), lit(role).alias("side"))
        return factors.select(*key_cols, "matched", "inconsistent", "factor")

    client_rows = with_side(client_factors, "clientorgid", rules.CLIENT)
    return client_rows.unionByName(
        with_side(server_factors, "serverorgid", rules.SERVER)
    )


def inconsistency_attribution(
    spark: SparkSession,
    location: str,
    sweeps: int = 20,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Estimate each institution's effect on inconsistency, controlling for its counterparts."""
    reports = read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    return attribute_inconsistency(reports, sweeps)
