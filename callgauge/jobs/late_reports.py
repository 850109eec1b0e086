"""Update published tables with late-arriving reports that missed the morning deadline."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_set,
    greatest,
    isnull,
    lit,
    max_by,
    when,
    xxhash64,
)

from callgauge.functions import rules
from callgauge.functions.clock import Day, month_start
from callgauge.plans.availability.daily import (
    API_DAY_KEYS,
    count_calls_per_minute,
    aggregate_minute_counts,
    measure_availability,
)
from callgauge.plans.volume.daily import VOLUME_KEYS, count_by_side
from callgauge.sinks.versioned import VersionedTable
from callgauge.sources.schemas import CLIENTS, DAY_COLUMN
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize, new_scratch_path

ARRIVAL_WAVES = (1, 2, 3)


class PublishedAvailability:
    """Table of daily availability per API that retains the originally published value."""

    _SCHEMA = """
        serverorgid string, endpoint string, httpmethod string, ts_to_date date,
        volume bigint, disp_dia double, first_disp_dia double, change_kind string
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, self._SCHEMA, month_start(DAY_COLUMN))

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._table.read()

    def publish(self, reports: DataFrame) -> None:
        """Publish availability from the reports that arrived by the morning deadline."""
        initial = measure_availability(
            reports.filter(rules.arrived_by_morning())
        ).select(
            *API_DAY_KEYS,
            "volume",
            "disp_dia",
            col("disp_dia").alias("first_disp_dia"),
            lit("unchanged").alias("change_kind"),
        )
        self._table.upsert(initial, API_DAY_KEYS)

    def restate(self, reports: DataFrame) -> None:
        """Upsert each API and day that has a late report; `reports` must contain complete days.

        Metrics are recomputed from all reports for the day, so the operation is idempotent.
        """
        per_minute = count_calls_per_minute(
            reports,
            API_DAY_KEYS,
            bool_or(~rules.arrived_by_morning()).alias("restated"),
        )
        daily = aggregate_minute_counts(
            per_minute, API_DAY_KEYS, bool_or("restated").alias("restated")
        )
        updates = daily.filter("restated").select(
            *API_DAY_KEYS, "volume", "disp_dia", "restated"
        )

        def merge_updates(existing: DataFrame) -> DataFrame:
            combined = existing.withColumn("restated", lit(False)).unionByName(
                updates, allowMissingColumns=True
            )
            ever_restated = bool_or(
                col("restated") | (col("change_kind") != "unchanged")
            )
            change_kind = when(F.max("first_disp_dia").isNull(), "inserted").otherwise(
                "updated"
            )
            return combined.groupBy(*API_DAY_KEYS).agg(
                max_by("volume", "restated").alias("volume"),
                max_by("disp_dia", "restated").alias("disp_dia"),
                F.max("first_disp_dia").alias("first_disp_dia"),
                when(ever_restated, change_kind)
                .otherwise("unchanged")
                .alias("change_kind"),
            )

        self._table.merge(updates, merge_updates)


class IncrementalVolumeTable:
    """Table of daily volume by side, partitioned by day and updated one arrival wave at a time.

    Each wave's counts have their own columns, so merging a wave again overwrites them without
    double counting. The batch ID is a content hash: a redelivery is skipped, while the same wave
    with different days or additional reports is a new batch.
    """

    _SIDES = ("volume_as_server", "volume_as_client")
    _WAVE_COUNTS = [f"{side}_{wave}" for side in _SIDES for wave in ARRIVAL_WAVES]

    def __init__(self, spark: SparkSession, path: str) -> None:
        key_fields = "orgid string, endpoint string, httpmethod string, ts_to_date date"
        count_fields = (
            f"{name} bigint"
            for name in (*self._SIDES, "volume_total", *self._WAVE_COUNTS)
        )
        schema = ", ".join([key_fields, *count_fields, "last_batch int"])
        self._table = VersionedTable(spark, path, schema, col(DAY_COLUMN))

    def read(self) -> DataFrame:
        """Read the latest version; `last_batch` is the highest wave with calls for each row."""
        return self._table.read().drop(*self._WAVE_COUNTS)

    def merge(self, counts: DataFrame, waves: Iterable[int]) -> None:
        """Merge `waves` in order; `counts` must be `count_volume_by_wave` over complete days."""
        content_hash = bit_xor(xxhash64(*counts.columns, *map(isnull, VOLUME_KEYS)))
        wave_metadata = counts.groupBy("wave").agg(
            content_hash, collect_set(self._table.partition)
        )
        batches = {
            wave: (batch_id, days) for wave, batch_id, days in wave_metadata.collect()
        }
        for wave in waves:
            if wave in batches:
                self._merge_wave(counts, wave, *batches[wave])

    def _merge_wave(
        self, counts: DataFrame, wave: int, batch_id: int, days: list[str]
    ) -> None:
        wave_columns = {side: f"{side}_{wave}" for side in self._SIDES}
        updates = counts.filter(col("wave") == wave).withColumnsRenamed(wave_columns)

        def merge_updates(existing: DataFrame) -> DataFrame:
            other_waves = existing.drop(*wave_columns.values())
            grouped = other_waves.unionByName(
                updates, allowMissingColumns=True
            ).groupBy(*VOLUME_KEYS)
            merged = grouped.agg(
                *(F.max(name).alias(name) for name in self._WAVE_COUNTS)
            )
            return self._with_totals(merged.fillna(0)).filter(col("volume_total") > 0)

        self._table.rewrite(days, merge_updates, batch_id)

    def _with_totals(self, df: DataFrame) -> DataFrame:
        def sum_calls(sides: Iterable[str], waves: Iterable[int]) -> Column:
            return sum(col(f"{side}_{wave}") for side in sides for wave in waves)

        last_wave = greatest(
            *(when(sum_calls(self._SIDES, [wave]) > 0, wave) for wave in ARRIVAL_WAVES)
        )
        totals = {
            "volume_total": sum_calls(self._SIDES, ARRIVAL_WAVES),
            "last_batch": last_wave,
        }
        return df.withColumns(
            {side: sum_calls([side], ARRIVAL_WAVES) for side in self._SIDES} | totals
        )


def count_volume_by_wave(reports: DataFrame) -> DataFrame:
    """Count volume by side and arrival `wave`.

    Wave 1 arrived by the morning deadline, wave 2 within a week of the call, and wave 3 arrived
    later or has no arrival time.
    """
    wave = (
        when(rules.arrived_by_morning(), 1)
        .when(rules.arrived_in_period(), 2)
        .otherwise(3)
    )
    return count_by_side(reports, [*VOLUME_KEYS, wave.alias("wave")])


def restate_availability(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Publish `availability` as of the morning deadline, then restate it with all late reports."""
    table = PublishedAvailability(
        spark, f"{output or new_scratch_path(spark, 'restated')}/availability"
    )
    reports = read_reports(spark, location, [CLIENTS], first_day, last_day)
    table.publish(reports)
    table.restate(reports)
    return table.read()


def merge_late_volume(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    deliveries: tuple[int, ...] = (1, 2, 2, 3),
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Merge arrival waves into `volume` in delivery order, skipping duplicate deliveries."""
    if unknown := sorted(set(deliveries) - set(ARRIVAL_WAVES)):
        raise ValueError(f"the waves are {list(ARRIVAL_WAVES)}, not {unknown}")
    table = IncrementalVolumeTable(
        spark, f"{output or new_scratch_path(spark, 'volume')}/volume"
    )
    counts = materialize(
        count_volume_by_wave(
            read_reports(spark, location, [CLIENTS], first_day, last_day)
        )
    )
    table.merge(counts, deliveries)
    return table.read()
