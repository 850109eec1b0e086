"""Publishing all daily indicators for one window of days."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from callgauge.functions.clock import Day, DayWindow
from callgauge.plans.availability.daily import availability_daily
from callgauge.plans.latency.daily import (
    latency_p95_exact_daily,
    latency_p95_opendata_approx,
)
from callgauge.plans.overload.daily import overload_rate_daily
from callgauge.plans.reporting.rates import report_rate_daily
from callgauge.plans.volume.daily import (
    valid_calls_daily,
    volume_by_side,
    volume_opendata,
)
from callgauge.session import estimated_bytes, run_concurrently
from callgauge.sinks.partitioned import (
    PartitionedTable,
    partitioned_io_conf,
    task_size_conf,
)
from callgauge.sources.schemas import ALL_SOURCES, DAY_COLUMN, report_table
from callgauge.sources.tables import read_reports, require_declared_columns
from callgauge.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Each indicator, and the column whose daily sum serves as its control total.
CONTROL_COLUMNS = {
    valid_calls_daily: "requisicoes_validas",
    latency_p95_opendata_approx: "requests_count",
    latency_p95_exact_daily: "p95",
    availability_daily: "minutes_disponible",
    volume_by_side: "volume_total",
    volume_opendata: "volume_as_server",
    report_rate_daily: "missing",
    overload_rate_daily: "volume_529",
}


def run_all_indicators(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day = "2025-03-01",
    last_day: Day = "2025-11-30",
) -> DataFrame:
    """Publish the eight daily indicators, each as a table split by day.

    A run replaces the days of its window and no others. Nothing is written if the window is
    reversed or an input lacks a declared column. Returns the rows and a control total per
    indicator and day, for reconciling with downstream copies.
    """
    window = DayWindow.of(first_day, last_day)
    require_declared_columns(spark, location, map(report_table, ALL_SOURCES))
    output = output or new_scratch_path(spark, "indicators")

    def publish(indicator: Callable[..., DataFrame]) -> DataFrame:
        rows = indicator(spark, location, first_day, last_day)
        table = PartitionedTable(spark, f"{output}/{indicator.__name__}", [DAY_COLUMN])
        written = table.replace_days(rows, window)
        log.info("published %s from %s to %s", table.path, first_day, last_day)
        return written.select(
            lit(indicator.__name__).alias("indicator"),
            DAY_COLUMN,
            col(CONTROL_COLUMNS[indicator]).alias("control"),
        )

    input_bytes = estimated_bytes(
        read_reports(spark, location, ALL_SOURCES, first_day, last_day)
    )
    with partitioned_io_conf(spark), task_size_conf(spark, input_bytes):
        published = reduce(
            DataFrame.unionByName, run_concurrently(spark, publish, CONTROL_COLUMNS)
        )
    return published.groupBy("indicator", DAY_COLUMN).agg(
        count("*").alias("row_count"), F.sum("control").alias("control_total")
    )
