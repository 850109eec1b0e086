"""Tests for reading input tables, splitting them into deliveries, and shared scratch storage."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from callgauge.functions.clock import DayWindow
from callgauge.sources import workspace
from callgauge.sources.deliveries import read_deliveries
from callgauge.sources.schemas import CLIENTS, DAY_COLUMN
from callgauge.sources.tables import union_reports, read_reports, read_table
from tests.support import make_table_df, make_report, rows_of, write_tables


def test_day_window_is_inclusive_and_keeps_null_days_only_when_unbounded(
    spark, tmp_path
):
    days = [date(2025, 9, day) for day in (1, 2, 3, 4)]
    rows = [make_report(ts_to_date_gmt=day) for day in (*days, None)]
    location = write_tables(tmp_path, reports_clients=rows)

    def read_days(first_day, last_day) -> list:
        reports_df = read_reports(spark, location, [CLIENTS], first_day, last_day)
        return [day for (day,) in rows_of(reports_df, DAY_COLUMN)]

    assert read_days("2025-09-02", days[2]) == days[1:3]
    assert read_days(None, "2025-09-02") == days[:2]
    assert read_days(None, None) == [None, *days]


def test_day_window_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="reversed"):
        DayWindow.of("2025-09-02", "2025-09-01")


def test_zoned_timestamps_in_catalog_tables_and_dataframes_are_read_as_utc(spark):
    # 06:30 UTC is the second occurrence of 01:30 in the session time zone (DST fall-back).
    zoned_df = make_table_df(spark, "reports_clients", [make_report()]).withColumn(
        "ts", expr("TIMESTAMP '2025-11-02 06:30:00.000001Z'")
    )
    zoned_df.write.saveAsTable("raw_reports_clients")
    expected = [(datetime(2025, 11, 2, 6, 30, 0, 1),)]
    assert (
        rows_of(read_reports(spark, "catalog:default.raw_", [CLIENTS]), "ts")
        == expected
    )
    assert rows_of(union_reports({CLIENTS: zoned_df}), "ts") == expected


@pytest.mark.parametrize("count", [1, 4])
def test_deliveries_contain_each_row_once_in_arrival_order(spark, awkward, count):
    delivery_dfs = read_deliveries(spark, awkward, "reports_security", count)

    def get_sorted_arrival_times(df) -> list[datetime]:
        return sorted(
            arrived_at or datetime.max for (arrived_at,) in rows_of(df, "arrived_at")
        )

    assert len(delivery_dfs) == count and all(
        get_sorted_arrival_times(df) for df in delivery_dfs
    )
    actual = [
        arrived_at for df in delivery_dfs for arrived_at in get_sorted_arrival_times(df)
    ]
    assert actual == get_sorted_arrival_times(
        read_table(spark, awkward, "reports_security")
    )


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    first_path, second_path = (
        workspace.new_scratch_path(spark, "job") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(f"{checkpoint_dir}/")


def test_scratch_folder_is_deleted_on_error_without_affecting_siblings(spark):
    sibling_dir = Path(workspace.new_scratch_path(spark, "job"))
    sibling_dir.mkdir()
    with pytest.raises(ZeroDivisionError), workspace.scratch_folder(
        spark, "job"
    ) as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        raise ZeroDivisionError
    assert sibling_dir.exists() and not Path(scratch_dir).exists()


def test_day_window_widens_only_bounded_ends():
    leap_year_window = DayWindow.of("2024-02-10", "2024-02-11")
    assert leap_year_window.whole_months() == DayWindow.of("2024-02-01", "2024-02-29")
    assert leap_year_window.widened(10, 1) == DayWindow.of("2024-01-31", "2024-02-12")
    assert DayWindow(None, date.max).widened(5, 5).whole_months() == DayWindow(
        None, date.max
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=stub_context)
        )
