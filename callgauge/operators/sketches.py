"""Mergeable quantile sketches with a guaranteed relative error.

A sketch maps logarithmic buckets to counts (Masson, Rim and Lee, "DDSketch", 2019). Merging sums
the counts and is lossless. The whole positive 64-bit range needs fewer than 3,000 buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    log,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from callgauge.operators.percentiles import nearest_rank

# Ratio of a bucket's upper to lower bound; its midpoint has a relative error under 0.75 %.
BUCKET_GROWTH = 1.015


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group with a sketch of its positive values in `buckets`."""
    bucket = floor(log(BUCKET_GROWTH, value_col)).cast("int").alias("bucket")
    counts_df = df.groupBy(*keys, bucket).count()
    entries = sort_array(collect_list(struct("bucket", "count")))
    return counts_df.groupBy(*keys).agg(map_from_entries(entries).alias("buckets"))


def estimate_percentiles_from_sketches(
    sketches_df: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Merge each group's sketches and return its exact `value_count` and estimated percentiles."""
    entries_df = sketches_df.select(*keys, explode("buckets").alias("bucket", "count"))
    merged_df = entries_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(group_window.orderBy("bucket"))
    cumulative_df = merged_df.withColumns(
        {"so_far": cumulative_count, "value_count": F.sum("count").over(group_window)}
    )

    def estimate_percentile(percent: int) -> Column:
        reaches_rank = col("so_far") >= nearest_rank("value_count", percent)
        return F.pow(lit(BUCKET_GROWTH), F.min(when(reaches_rank, col("bucket"))) + 0.5)

    estimates = (
        estimate_percentile(percent).alias(name) for name, percent in percents.items()
    )
    return cumulative_df.groupBy(*keys, "value_count").agg(*estimates)
