"""Store latency history as exact daily percentiles and mergeable quantile sketches."""

import logging
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat_ws, count, inline, lit, struct

from callgauge.functions.clock import Day, DayWindow, month_start, week_start
from callgauge.operators.sketches import (
    estimate_percentiles_from_sketches,
    build_sketches,
)
from callgauge.plans.latency.daily import DAY_API_KEYS, measure_p95, filter_timed_calls
from callgauge.session import run_concurrently
from callgauge.sinks.folder import Folder
from callgauge.sinks.versioned import VersionedTable
from callgauge.sources.schemas import CLIENTS, DAY_COLUMN, PAYMENTS, SECURITY
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)


class PercentileHistory:
    """Exact daily p95 per source and API, stored as plain Parquet partitioned by `month_start`.

    A month is complete once it has a marker under `_finished`. A month without one is overwritten,
    discarding any partial output from an interrupted run. A marker records the last day and the
    report count that it covers, and is invalidated when later days or more reports arrive.
    """

    _SCHEMA = """
        source string, ts_to_date date, serverorgid string, endpoint string, httpmethod string,
        qtd bigint, posicao_p95_nearest_rank bigint, p95 bigint
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._markers = Folder(spark, f"{path}/_finished")
        self._withdrawn = Folder(spark, f"{path}/_withdrawn")

    def finished_months(self) -> list[date]:
        """Return the start date of each completed month, in order."""
        return sorted(self._standing_markers())

    def read(self) -> DataFrame:
        """Read the partitions of all completed months."""
        partition_paths = map(self._folder_of, self.finished_months())
        return self._spark.read.schema(self._SCHEMA).parquet(*partition_paths)

    def backfill(self, reports: DataFrame, max_months: int | None = None) -> int:
        """Backfill up to `max_months` of the oldest pending months; return how many remain."""
        active_markers = self._standing_markers()
        expected_markers = {
            _get_marker_month(marker): marker
            for marker in _build_month_markers(reports)
        }
        pending = [
            month
            for month in sorted(expected_markers)
            if month not in active_markers
            or _parse_marker(expected_markers[month])
            > _parse_marker(active_markers[month])
        ]

        def write_month(month: date) -> None:
            month_reports = (
                DayWindow(month, month).whole_months().restrict(reports, DAY_COLUMN)
            )
            daily_p95 = measure_p95(month_reports, ["source", *DAY_API_KEYS])
            if month in active_markers:
                self._withdrawn.publish_text(active_markers[month], "")
            daily_p95.write.mode("overwrite").parquet(self._folder_of(month))
            self._markers.publish_text(
                f"{expected_markers[month]}_{uuid.uuid4().hex}", ""
            )
            log.info("%s: finished %s", self._path, month)

        written = run_concurrently(self._spark, write_month, pending[:max_months])
        return len(pending) - len(written)

    def _standing_markers(self) -> dict[date, str]:
        active_markers = set(self._markers.names()) - set(self._withdrawn.names())
        return {_get_marker_month(marker): marker for marker in active_markers}

    def _folder_of(self, month: date) -> str:
        return f"{self._path}/month_start={month}"


def _build_month_markers(reports: DataFrame) -> list[str]:
    """Return a `<last day>_<report count>` marker name for each month with reports."""
    by_month = reports.dropna(subset=[DAY_COLUMN]).groupBy(month_start(DAY_COLUMN))
    markers = by_month.agg(
        concat_ws("_", F.max(DAY_COLUMN), count("*")).alias("marker")
    )
    return [row["marker"] for row in markers.select("marker").collect()]


def _parse_marker(marker: str) -> tuple[date, int]:
    last_day, report_count, *_ = f"{marker}_0".split("_")
    return date.fromisoformat(last_day), int(report_count)


def _get_marker_month(marker: str) -> date:
    return _parse_marker(marker)[0].replace(day=1)


class LatencySummaries:
    """One quantile sketch per server and day, bounded in size regardless of call volume."""

    _SCHEMA = "serverorgid string, ts_to_date date, buckets map<int, bigint>"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, self._SCHEMA, month_start(DAY_COLUMN))

    def read(self) -> DataFrame:
        """Read the stored sketches."""
        return self._table.read()

    def store(self, reports: DataFrame) -> None:
        """Build sketches from complete days of reports, overwriting those days in the table."""
        calls = filter_timed_calls(reports).dropna(subset=[DAY_COLUMN])
        self._table.upsert(
            build_sketches(calls, ["serverorgid", DAY_COLUMN], "processtimespan"),
            [DAY_COLUMN],
        )

    def percentiles(self) -> DataFrame:
        """Estimate weekly and monthly p50 and p95 per server from the sketches, within 0.75%."""

        def build_period(name: str, start: Column) -> Column:
            return struct(lit(name).alias("period"), start.alias("period_start"))

        periods = array(
            build_period("week", week_start(DAY_COLUMN)),
            build_period("month", month_start(DAY_COLUMN)),
        )
        return estimate_percentiles_from_sketches(
            self.read().select("*", inline(periods)),
            ["serverorgid", "period", "period_start"],
            {"p50_ms": 50, "p95_ms": 95},
        ).withColumnRenamed("value_count", "qtd")


def backfill_p95_resumable(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    months_per_run: int = 4,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Backfill `p95_history` for payment and security APIs, skipping completed months.

    Processes `months_per_run` months at a time. Each run resumes from the stored markers alone,
    exactly as it would after a crash. The date range is expanded to full calendar months.
    """
    if months_per_run < 1:
        raise ValueError(f"a run must cover at least one month: {months_per_run}")
    path = f"{output or new_scratch_path(spark, 'history')}/p95_history"
    window = DayWindow.of(first_day, last_day).whole_months()
    reports = read_reports(
        spark, location, [PAYMENTS, SECURITY], window.first, window.last
    )
    while True:
        history = PercentileHistory(spark, path)
        if history.backfill(reports, months_per_run) == 0:
            return history.read()


def latency_summary_rollup(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Store `latency_summaries` per server and day; roll up to weekly and monthly percentiles."""
    path = f"{output or new_scratch_path(spark, 'summaries')}/latency_summaries"
    summaries = LatencySummaries(spark, path)
    summaries.store(read_reports(spark, location, [CLIENTS], first_day, last_day))
    return summaries.percentiles()
