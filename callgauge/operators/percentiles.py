"""Exact nearest-rank percentiles of integers, without sorting any large group's rows.

Rows are pre-aggregated into a histogram per group before the shuffle, and a cumulative count
locates the bucket that contains the target rank. Values below 65,536 (65 seconds, for response
times) each have their own bucket, so one scan nearly always resolves every group. If the rank
falls inside a wider bucket, only that bucket is refined into smaller ones, which takes at most
four more scans. A task never sees more than about 80,000 buckets of one group, regardless of the
group's row count or cardinality. With many groups there are nearly as many buckets as rows, so
the input size per task is bounded too.

Comparing subsets of each group, such as its two sides, takes a histogram per subset and three
shuffles. In that case only skewed groups use histograms. The others collect their values into
arrays, which takes one shuffle with one row per group and task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log2,
    size,
    sort_array,
    try_element_at,
    when,
)

from callgauge.functions.arithmetic import as_column, integer_divide, sum_where
from callgauge.operators.joins import join_lookup, split_skewed_keys
from callgauge.session import bounded_tasks, session_defaults
from callgauge.sources.workspace import materialize

_REFINEMENT_BUCKETS = 1 << 16
_BUCKETS_PER_DOUBLING = 256

# Input size limit for a task that collects values. Without their keys they use a fraction of it.
_TASK_BYTES = 256 * 1024 * 1024

# Beyond 128 groups Spark's object hash aggregation sorts anyway, but stores every key twice.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

# Search state carried between passes for each group and percentile.
_SEARCH_COLUMNS = ("row_count", "value_count", "percent", "rank")


def nearest_rank(count: Column | str, percent: Column | int) -> Column:
    """Return a percentile's 1-based ascending rank: `percent` % of `count`, rounded half up."""
    return greatest(integer_divide(as_column(count) * percent + 50, 100), lit(1))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    percents: Mapping[str, int],
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with `row_count`, `value_count` and a column per `percents` entry.

    Null values count towards `row_count` only. Each percentile is a value that occurs in the group,
    or null if the group has none. `subsets` maps names to row predicates, which may overlap. If
    given, each output column is computed per subset and prefixed, as in `<subset>_row_count`.
    """
    if not all(0 <= percent <= 100 for percent in percents.values()):
        raise ValueError(f"percentiles must lie between 0 and 100: {dict(percents)}")
    subset_flags = (
        condition.alias(subset) for subset, condition in (subsets or {}).items()
    )
    values = df.select(
        *keys, *subset_flags, as_column(value_col).cast("bigint").alias("value")
    )

    with bounded_tasks(values):
        if not subsets:
            return _search_percentiles(values, keys, percents)
        non_skewed_df, skewed_df, _ = split_skewed_keys(values, keys, _TASK_BYTES)
        with session_defaults(df.sparkSession, _SORT_AGGREGATE_CONF):
            percentiles_df = materialize(
                _list_subsets(non_skewed_df, keys, percents, list(subsets))
            )
        return percentiles_df.unionByName(
            _search_percentiles_by_subset(skewed_df, keys, percents, list(subsets))
        )


def _list_subsets(
    values: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    subsets: Sequence[str],
) -> DataFrame:
    """Compute each subset's percentiles by collecting its values into a sorted array."""
    agg_exprs = []
    for subset in subsets:
        subset_values = collect_list(when(col(subset), col("value")))
        count = size(subset_values).cast("bigint")
        agg_exprs.append(count_if(subset).alias(f"{subset}_row_count"))
        agg_exprs.append(count.alias(f"{subset}_value_count"))
        for name, percent in percents.items():
            rank = nearest_rank(count, percent).cast("int")
            agg_exprs.append(
                try_element_at(sort_array(subset_values), rank).alias(
                    f"{subset}_{name}"
                )
            )
    return values.groupBy(*keys).agg(*agg_exprs)


def _search_percentiles_by_subset(
    values: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    subsets: Sequence[str],
) -> DataFrame:
    """Run `_search_percentiles` per group and subset, then pivot the subsets into columns."""
    labels = array_compact(array(*(when(col(subset), subset) for subset in subsets)))
    labelled_df = values.select(*keys, explode_outer(labels).alias("subset"), "value")
    agg_exprs = []
    for subset in subsets:
        in_subset = col("subset") == subset
        for count_col in ("row_count", "value_count"):
            agg_exprs.append(
                sum_where(in_subset, count_col).alias(f"{subset}_{count_col}")
            )
        for name in percents:
            agg_exprs.append(
                F.max(when(in_subset, col(name))).alias(f"{subset}_{name}")
            )
    return (
        _search_percentiles(labelled_df, [*keys, "subset"], percents)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _search_percentiles(
    values: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Refine histogram buckets iteratively until each group's percentiles are resolved."""
    pass_dfs = [
        materialize(_find_initial_buckets(values, keys, sorted(set(percents.values()))))
    ]
    while True:
        unresolved_df = pass_dfs[-1].filter(_needs_refinement())
        min_value, max_value = unresolved_df.agg(F.min("low"), F.max("high")).first()
        if min_value is None:
            break
        candidates_df = values.filter(col("value").between(min_value, max_value))
        pass_dfs.append(
            materialize(_refine_buckets(candidates_df, keys, unresolved_df))
        )

    resolved_df = reduce(DataFrame.unionByName, pass_dfs).filter(~_needs_refinement())
    percentile_value = when(col("rank") == 1, col("low")).otherwise(col("high"))
    if len(percents) == 1:
        return resolved_df.select(
            *keys, "row_count", "value_count", percentile_value.alias(*percents)
        )
    percentile_cols = (
        F.max(when(col("percent") == percent, percentile_value)).alias(name)
        for name, percent in percents.items()
    )
    return resolved_df.groupBy(*keys, "row_count", "value_count").agg(*percentile_cols)


def _needs_refinement() -> Column:
    """Check whether the target rank is strictly inside a bucket with several distinct values."""
    return (col("rank") > 1) & (col("rank") < col("size")) & (col("low") < col("high"))


def _cumulative_window(keys: Sequence[str], end: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Count values per group and `bucket`, which must be non-decreasing in the value."""
    histogram_df = values.groupBy(*keys, bucket.alias("step")).agg(
        F.count("*").alias("range_rows"),
        F.count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_window = _cumulative_window(keys, Window.currentRow)
    return histogram_df.withColumn(
        "below", F.sum("size").over(running_window) - col("size")
    )


def _select_rank_bucket(
    histogram_df: DataFrame, keys: Sequence[str], rank: Column
) -> DataFrame:
    """Select the bucket that contains `rank`, and make the rank relative to that bucket."""
    ranked_df = histogram_df.withColumn("rank", rank - col("below"))
    selected_df = ranked_df.filter(
        col("rank").between(1, col("size")) | (col("value_count") == 0)
    )
    return selected_df.select(*keys, *_SEARCH_COLUMNS, "size", "low", "high")


def _find_initial_buckets(
    values: DataFrame, keys: Sequence[str], percents: list[int]
) -> DataFrame:
    value = col("value")
    log_bucket = _REFINEMENT_BUCKETS + floor(log2(value) * _BUCKETS_PER_DOUBLING)
    bucket = (
        when(value < 0, -1)
        .when(value < _REFINEMENT_BUCKETS, value)
        .otherwise(log_bucket)
    )
    group_window = _cumulative_window(keys, Window.unboundedFollowing)
    histogram_df = _build_histogram(values, keys, bucket).withColumns(
        {
            "row_count": F.sum("range_rows").over(group_window),
            "value_count": F.sum("size").over(group_window),
        }
    )
    per_percent_df = histogram_df.withColumn("percent", explode(lit(percents)))
    return _select_rank_bucket(
        per_percent_df, keys, nearest_rank("value_count", col("percent"))
    )


def _refine_buckets(
    values: DataFrame, keys: Sequence[str], unresolved_df: DataFrame
) -> DataFrame:
    value = col("value")
    low = col("low")
    high = col("high")
    in_bucket_df = join_lookup(
        values, unresolved_df, keys, condition=value.between(low, high)
    )
    bucket = integer_divide(
        value - low, integer_divide(high - low, _REFINEMENT_BUCKETS) + 1
    )
    histogram_df = _build_histogram(in_bucket_df, [*keys, *_SEARCH_COLUMNS], bucket)
    return _select_rank_bucket(histogram_df, keys, col("rank"))
