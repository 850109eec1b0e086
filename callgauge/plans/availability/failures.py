"""Frequent pattern mining for attribute combinations associated with failed calls."""

from collections import defaultdict
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from callgauge.functions import rules
from callgauge.functions.arithmetic import ratio
from callgauge.functions.clock import Day
from callgauge.sources.schemas import CLIENTS, DAY_COLUMN
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize

ATTRIBUTES = ("serverorgid", "clientorgid", "endpoint", "httpmethod", DAY_COLUMN)


def find_failure_patterns(
    reports_df: DataFrame, min_per_mille: int = 5, min_lift: int = 2
) -> DataFrame:
    """Find patterns with at least `min_per_mille` of all failures and a lift of at least `min_lift`.

    Lift is the pattern's failure rate divided by the overall rate. A pattern fixes some attributes;
    the others are null and act as wildcards. A pattern cannot have more failures than any one of
    its values, so infrequent values are set to null first. That collapses the long tail before
    counts are exploded into patterns.
    """
    if min_per_mille < 1:
        raise ValueError(f"the share of failures must be positive: {min_per_mille}")
    counts_df = materialize(
        reports_df.filter(rules.passes_all_rules(rules.availability_rules()))
        .groupBy(*ATTRIBUTES)
        .agg(
            count("*").alias("calls"),
            count_if(rules.is_failure()).alias("failed_calls"),
        )
    )
    total_calls, total_failures = (
        total or 0 for total in counts_df.agg(*_call_count_aggregates()).first()
    )
    is_frequent = col("failed_calls") * 1000 >= max(total_failures * min_per_mille, 1)
    patterns_df = _aggregate_attribute_subsets(
        _nullify_rare_values(counts_df, is_frequent)
    ).filter(is_frequent)

    # Use decimals: the cross products overflow 64 bits, and floats could get an exact tie wrong.
    pattern_failures, pattern_calls = (
        col(name).cast("decimal(18,0)") for name in ("failed_calls", "calls")
    )
    meets_min_lift = pattern_failures * total_calls >= pattern_calls * (
        total_failures * min_lift
    )
    lift = ratio(
        ratio("failed_calls", "calls"), lit(total_failures / max(total_calls, 1))
    )
    return patterns_df.filter(meets_min_lift).withColumn("lift", lift)


def _call_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("calls", "failed_calls")]


def _nullify_rare_values(counts_df: DataFrame, is_frequent: Column) -> DataFrame:
    """Replace infrequent attribute values with null and re-aggregate the counts.

    At most 1,000 values of an attribute can be frequent, so their hashes are safe to collect.
    """
    hashes = array(*(xxhash64(name) for name in ATTRIBUTES))
    value_failures_df = (
        counts_df.filter(col("failed_calls") > 0)
        .select(posexplode(hashes).alias("attribute", "hash"), "failed_calls")
        .groupBy("attribute", "hash")
        .agg(F.sum("failed_calls").alias("failed_calls"))
    )
    frequent_hashes = defaultdict(list)
    for row in value_failures_df.filter(is_frequent).collect():
        frequent_hashes[ATTRIBUTES[row["attribute"]]].append(row["hash"])
    masked_cols = (
        when(xxhash64(name).isin(frequent_hashes[name]), col(name)).alias(name)
        for name in ATTRIBUTES
    )
    return counts_df.groupBy(*masked_cols).agg(*_call_count_aggregates())


def _aggregate_attribute_subsets(counts_df: DataFrame) -> DataFrame:
    """Aggregate counts over every non-empty subset of each row's non-null attributes."""
    bits = {name: 1 << index for index, name in enumerate(ATTRIBUTES)}
    null_mask = reduce(
        add, (isnull(name).cast("int") * bit for name, bit in bits.items())
    )
    subset_mask = col("choice")
    all_masks = explode(sequence(lit(1), lit(sum(bits.values()))))
    subsets_df = counts_df.withColumn("choice", all_masks).filter(
        subset_mask.bitwiseAND(null_mask) == 0
    )
    pattern_cols = (
        when(subset_mask.bitwiseAND(bit) != 0, col(name)).alias(name)
        for name, bit in bits.items()
    )
    return subsets_df.groupBy(*pattern_cols).agg(*_call_count_aggregates())


def failure_explanations(
    spark: SparkSession,
    location: str,
    first_day: Day | None = None,
    last_day: Day | None = None,
    min_per_mille: int = 5,
    min_lift: int = 2,
) -> DataFrame:
    """Return combinations of server, client, endpoint, method and day with high failure rates."""
    reports_df = read_reports(spark, location, [CLIENTS], first_day, last_day)
    return find_failure_patterns(reports_df, min_per_mille, min_lift)
