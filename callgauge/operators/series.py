"""Operators on time series: DataFrames with at most one row per key and minute, day or month.

Each window partition holds one series. That is safe at any data size, because the rows are
already aggregated and the length of a series is bounded by its date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    row_number,
    sequence,
    when,
)

from callgauge.functions.arithmetic import as_column


def label_runs(
    df: DataFrame, keys: Sequence[str], position_col: Column | str
) -> DataFrame:
    """Add a `run` ID shared by a key's rows at consecutive integer positions (gaps and islands)."""
    series_window = Window.partitionBy(*keys).orderBy(position_col)
    return df.withColumn(
        "run", as_column(position_col) - row_number().over(series_window)
    )


def fill_gaps(
    counts_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    count: str,
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Return a row per key and position up to `last`, with a zero count for missing positions.

    A series starts at `first`, or by default at its own first position.
    """
    series_window = Window.partitionBy(*keys).orderBy(position_col)
    start = position = col(position_col)
    if first is not None:
        start = when(row_number().over(series_window) == 1, first).otherwise(position)
    ranges_df = counts_df.withColumns(
        {
            "_from": start,
            "_to": coalesce(lead(position_col).over(series_window) - 1, last),
        }
    )
    filled_df = ranges_df.withColumn("_at", explode(sequence("_from", "_to")))
    return filled_df.select(
        *keys,
        col("_at").alias(position_col),
        when(col("_at") == position, col(count)).otherwise(0).alias(count),
    )
