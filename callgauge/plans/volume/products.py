"""Traffic metrics per product (an API family in the catalogue)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day, month_start
from callgauge.operators.joins import join_lookup
from callgauge.plans.volume.daily import count_valid_calls
from callgauge.sources.schemas import (
    ALL_SOURCES,
    CATALOGUE,
    DAY_COLUMN,
    TWO_SIDED_SOURCES,
)
from callgauge.sources.tables import read_reports, read_table

_VERSION_SEGMENT = r"(?:\A|/)(v[0-9]+)(?:/|\z)"

# HyperLogLog with 2^15 registers: 16 KB per sketch and a standard error of about 0.6%.
_REGISTER_BITS = 15


def roll_up_volume(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up monthly calls by endpoint (`rollup_level` 3), product (2), source (1) and total (0).

    Endpoints missing from the catalogue are grouped under a null product and endpoint. Calls are
    pre-aggregated by month, so the join and grouping sets never process individual calls.
    """
    counts = count_valid_calls(reports, [month_start(DAY_COLUMN), "source", "endpoint"])
    enriched = counts.join(
        catalogue.select("endpoint", "product"), "endpoint", "left"
    ).withColumn("endpoint", when(col("product").isNotNull(), col("endpoint")))
    keys = ["month_start", "source", "product", "endpoint"]
    measures = ("total_requisicoes", "requisicoes_validas")
    grouping_sets = [keys[:depth] for depth in range(1, len(keys) + 1)]
    rollup = enriched.groupingSets(grouping_sets, *keys).agg(
        (len(grouping_sets) - 1 - bit_count(grouping_id())).alias("rollup_level"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return rollup.select("month_start", "rollup_level", *keys[1:], *measures)


def _join_endpoint_labels(reports: DataFrame, labels: DataFrame) -> DataFrame:
    calls = reports.filter(rules.is_call()).select(
        month_start(DAY_COLUMN), DAY_COLUMN, "serverorgid", "clientorgid", "endpoint"
    )
    return join_lookup(calls, labels, ["endpoint"])


def measure_version_adoption(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute calls, share and distinct servers and clients per month, product and API version."""
    version = nullif(regexp_extract("endpoint", _VERSION_SEGMENT, 1), lit(""))
    labels = catalogue.select("endpoint", "product", version.alias("api_version"))
    keys = ("month_start", "product", "api_version")
    pairs = (
        _join_endpoint_labels(reports, labels)
        .groupBy(*keys, "serverorgid", "clientorgid")
        .count()
    )
    version_counts = pairs.groupBy(*keys).agg(
        F.sum("count").alias("calls"),
        count_distinct("serverorgid").alias("server_count"),
        count_distinct("clientorgid").alias("client_count"),
    )
    share = ratio(
        "calls", F.sum("calls").over(Window.partitionBy("month_start", "product"))
    )
    return version_counts.select(
        *keys, "calls", share.alias("share"), "server_count", "client_count"
    )


def estimate_connections(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate distinct client-server `pairs` and `pair_days` per product and month.

    All-time rows have a null month and are computed by merging the monthly HyperLogLog sketches.
    """
    non_null_reports = reports.dropna(subset=["serverorgid", "clientorgid", DAY_COLUMN])
    calls = _join_endpoint_labels(
        non_null_reports, catalogue.select("endpoint", "product")
    )

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS)

    monthly = calls.groupBy("product", "month_start").agg(
        count("*").alias("calls"),
        build_sketch("clientorgid", "serverorgid").alias("pairs"),
        build_sketch("clientorgid", "serverorgid", DAY_COLUMN).alias("pair_days"),
    )
    grouping_sets = [["product", "month_start"], ["product"]]
    return monthly.groupingSets(grouping_sets, "product", "month_start").agg(
        F.sum("calls").alias("calls"),
        hll_sketch_estimate(hll_union_agg("pairs")).alias("pairs"),
        hll_sketch_estimate(hll_union_agg("pair_days")).alias("pair_days"),
    )


def product_volume_rollup(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return monthly total and valid calls per endpoint, with subtotals per product and source."""
    reports = read_reports(spark, location, ALL_SOURCES, first_day, last_day)
    return roll_up_volume(reports, read_table(spark, location, CATALOGUE))


def api_version_adoption(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Return each product's monthly API version adoption by calls, servers and clients."""
    reports = read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    return measure_version_adoption(reports, read_table(spark, location, CATALOGUE))


def distinct_usage_approx(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Estimate the number of distinct client-server pairs that use each product."""
    reports = read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    return estimate_connections(reports, read_table(spark, location, CATALOGUE))
