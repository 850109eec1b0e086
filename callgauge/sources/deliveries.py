"""Split a stored table into batches by arrival order to replay historical deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from callgauge.sources.schemas import (
    FEED,
    OPENDATA,
    TABLE_SCHEMAS,
    TWO_SIDED_SOURCES,
    report_table,
)
from callgauge.sources.tables import read_table

# Arrival-order column for each table. Open data is reported in real time, so it uses event time.
ARRIVAL_ORDER = {
    **{report_table(source): "arrived_at" for source in TWO_SIDED_SOURCES},
    report_table(OPENDATA): "ts_to_date",
    FEED: "line_id",
}


def cut_deliveries(
    spark: SparkSession, location: str, table: str, count: int
) -> list[Column]:
    """Return predicates that split the table into `count` roughly equal batches by arrival order.

    Rows with a null arrival value go in the last batch. Each predicate is a range filter pushed
    down to the scan, so a table stored in arrival order is read about once across all batches.
    """
    if count < 1:
        raise ValueError(f"the number of deliveries must be positive: {count}")
    if count == 1:
        return [lit(True)]

    arrival = col(ARRIVAL_ORDER[table])
    quantiles = percentile_approx(
        arrival, [index / count for index in range(1, count)], 100
    )
    bounds = (
        read_table(spark, location, table)
        .select(quantiles.cast("array<string>"))
        .first()[0]
    )
    predicates, remaining = [], lit(True)
    for bound in bounds or [None] * (count - 1):
        upper_bound = lit(bound).cast(TABLE_SCHEMAS[table][ARRIVAL_ORDER[table]])
        predicates.append(remaining & (arrival <= upper_bound))
        remaining = (arrival > upper_bound) | arrival.isNull()
    return [*predicates, remaining]


def read_deliveries(
    spark: SparkSession, location: str, table: str, count: int
) -> list[DataFrame]:
    """Read the table as one DataFrame per batch defined by `cut_deliveries`."""
    df = read_table(spark, location, table)
    return [
        df.filter(predicate)
        for predicate in cut_deliveries(spark, location, table, count)
    ]
