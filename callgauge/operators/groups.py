"""Within-group shares and ranks for groups of unbounded size.

A window function would shuffle each group into a single task. These operators aggregate the group
and join the result back instead. They checkpoint their input, which should already be aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from callgauge.functions.arithmetic import ratio
from callgauge.operators.joins import join_lookup
from callgauge.sources.workspace import materialize


def with_share(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Add `share`: the row's `amount_col` as a fraction of its group's total."""
    df = materialize(df)
    totals = df.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    with_totals = join_lookup(df, totals, keys)
    return with_totals.withColumn("share", ratio(amount_col, "_total")).drop("_total")


def with_rank(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add `group_size` and `rank`: 1 plus the number of rows in the group with a higher score.

    Only the distinct values of `score_col` in each group are sorted.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(group_window.orderBy(desc(score_col)))
    score_counts = df.groupBy(*keys, score_col).count()
    ranks = score_counts.select(
        *keys,
        score_col,
        F.sum("count").over(group_window).alias("group_size"),
        (cumulative_count - col("count") + 1).cast("int").alias("rank"),
    )
    return join_lookup(df, materialize(ranks), [*keys, score_col])
