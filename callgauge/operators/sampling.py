"""Deterministic stratified sampling of rows that have no key.

Every row, including each duplicate, gets an exponentially distributed score derived from its
content and the seed, and the rows with the lowest scores are sampled. The sample therefore
does not depend on the order or partitioning of the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    nth_value,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)

from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize

# In a large stratum, about one row in this many passes the cutoff filter and is shuffled.
_BUCKETS_PER_DRAW = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum without replacement; add `draw_number` and `stratum_rows`.

    Each task emits only its local top `size` rows of a stratum, so no stratum is ever
    shuffled in full to a single partition.
    """
    if size < 1:
        raise ValueError(f"the sample size must be positive: {size}")
    # xxhash64 skips nulls, so hash each column's null flag too.
    content_hash = xxhash64(lit(seed), *df.columns, *map(isnull, df.columns))
    hashed_df = df.withColumn("_content", content_hash).withColumn(
        "_bucket", pmod("_content", size * _BUCKETS_PER_DRAW)
    )
    candidates_df = join_lookup(
        hashed_df,
        materialize(_compute_cutoffs(hashed_df, strata, size)),
        [*strata, "_bucket"],
        condition=_exponential_variate(lit(0)) / col("_bucket_rows") <= col("_cutoff"),
    )
    distinct_df = candidates_df.groupBy(*df.columns, "stratum_rows", "_content").agg(
        count("*").alias("_copies")
    )
    score_window = Window.partitionBy(*strata).orderBy("_wait", "_content")
    return (
        distinct_df.withColumn("_wait", explode(_exponential_order_statistics(size)))
        .withColumn("draw_number", row_number().over(score_window))
        .filter(col("draw_number") <= size)
        .drop("_copies", "_content", "_wait")
    )


def _exponential_variate(index: Column) -> Column:
    """Return the `index`-th standard exponential variate derived from a row's content hash."""
    bits = shiftrightunsigned(xxhash64("_content", index.cast("bigint")), 11)
    return -log((bits + 1) / 2.0**53)


def _compute_cutoffs(
    hashed_df: DataFrame, strata: Sequence[str], size: int
) -> DataFrame:
    """Compute cutoffs per stratum and hash bucket, to prune rows before counting duplicates.

    The lowest score among a row's copies is its first variate divided by the number of copies. So
    every bucket has a row that scores at most the bucket's minimum variate, and the `size`-th
    smallest of those minima bounds all sampled scores. A row is pruned only if it would exceed that
    cutoff even if its whole bucket were copies of it, so pruning never changes the sample.
    """
    buckets_df = hashed_df.groupBy(*strata, "_bucket").agg(
        count("*").alias("_bucket_rows"),
        F.min(_exponential_variate(lit(0))).alias("_smallest"),
    )
    stratum_window = (
        Window.partitionBy(*strata)
        .orderBy("_smallest")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cutoff = coalesce(
        nth_value("_smallest", size).over(stratum_window), lit(float("inf"))
    )
    return buckets_df.withColumns(
        {"_cutoff": cutoff, "stratum_rows": F.sum("_bucket_rows").over(stratum_window)}
    ).drop("_smallest")


def _exponential_order_statistics(size: int) -> Column:
    """Return the `size` lowest scores among a row's copies, without generating the rest.

    Among n exponential variates, the gap from the i-th smallest to the next is itself exponential
    with rate n - i (Renyi, "On the theory of order statistics", 1953).
    """
    num_copies = col("_copies")

    def append_next_score(scores: Column, index: Column) -> Column:
        previous = coalesce(try_element_at(scores, lit(-1)), lit(0.0))
        return array_append(
            scores, previous + _exponential_variate(index) / (num_copies - index)
        )

    indices = sequence(lit(0), least(num_copies, lit(size)) - 1)
    return aggregate(indices, array().cast("array<double>"), append_next_score)
