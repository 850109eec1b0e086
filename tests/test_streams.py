"""Micro-batch tests for the streams, restarting from checkpoints between batches."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callgauge.sources.schemas import DAY_COLUMN
from callgauge.streaming.aggregates import (
    HourlyLatencyStream,
    OverloadWindowsStream,
    ValidCallsStream,
)
from callgauge.streaming.availability import AvailabilityAlertStream, AvailabilityStream
from callgauge.streaming.pairing import PairingStatusStream
from callgauge.streaming.volume import DailyCloseStream, DistinctVolumeStream
from tests.support import (
    NOON,
    TODAY,
    append_parquet_file,
    make_arrow_table,
    crash_before_publishing,
    make_feed_line,
    make_table_df,
    make_report,
    rows_of,
    write_tables,
)

WEEK = timedelta(days=7)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a stream's first source table, then run and return a new stream instance."""
    input_dir = Path(write_tables(tmp_path / "inbox"))

    def append_and_run(stream_cls, *rows: dict):
        if rows:
            append_parquet_file(input_dir, stream_cls.tables()[0], rows)
        stream = stream_cls(spark, str(tmp_path / "state"))
        stream.run(str(input_dir))
        return stream

    return append_and_run


def test_aggregate_counts_exactly_once_when_failed_batch_is_retried(deliver):
    deliver(ValidCallsStream, make_report())
    with crash_before_publishing():
        deliver(ValidCallsStream, make_report(statuscode="404"))
    stream = deliver(ValidCallsStream, make_report(ts=NOON - 50 * WEEK))
    assert rows_of(stream.result()) == [
        (TODAY - 50 * WEEK, "B", 1, 1),
        (TODAY, "B", 2, 1),
    ]


def test_overload_emits_windows_including_calls_from_earlier_batches(deliver):
    assert rows_of(deliver(OverloadWindowsStream, make_report()).result()) == []
    overload_report = make_report(ts=NOON + timedelta(minutes=3), statuscode="529")
    windows_df = deliver(OverloadWindowsStream, overload_report).result()
    assert dict(rows_of(windows_df, "window_start", "percentual_529")) == {
        NOON + timedelta(minutes=offset): 0.5 if offset <= 0 else 1.0
        for offset in range(-1, 4)
    }


def test_late_reports_update_minute_availability(deliver):
    def run_and_get_metrics(*rows: dict) -> list[tuple]:
        return rows_of(
            deliver(AvailabilityStream, *rows).result(), "volume", "disp_dia"
        )

    assert run_and_get_metrics(make_report()) == [(1, 1.0)]
    with crash_before_publishing(after=1):
        run_and_get_metrics(make_report(statuscode="500"))
    assert run_and_get_metrics() == [(2, 0.0)]
    assert run_and_get_metrics(*[make_report()] * 18) == [(20, 1.0)]


def test_late_reports_update_and_retract_alerts_across_weeks(deliver):
    def run_and_get_alerts(*rows: dict) -> dict:
        alerts_df = deliver(AvailabilityAlertStream, *rows).result()
        return dict(rows_of(alerts_df, "minute_start", "new_state"))

    earlier_recovery_ts = NOON + 2 * WEEK
    later_recovery_ts = NOON + 20 * WEEK
    assert run_and_get_alerts(
        make_report(statuscode="500"), make_report(ts=later_recovery_ts)
    ) == {
        NOON: "down",
        later_recovery_ts: "up",
    }
    with crash_before_publishing(after=2):
        run_and_get_alerts(make_report(ts=earlier_recovery_ts))
    assert run_and_get_alerts() == {NOON: "down", earlier_recovery_ts: "up"}
    assert run_and_get_alerts(*[make_report()] * 19) == {}


def test_day_closes_exactly_at_cutoff_and_evicts_its_state(spark, tmp_path, deliver):
    cutoff = datetime(2025, 9, 18, 3, 0)
    just_before_cutoff = cutoff - timedelta(microseconds=1)
    boundary_report = make_report(
        ts=just_before_cutoff - WEEK, arrived_at=just_before_cutoff
    )
    future_report = make_report(ts=NOON + 500 * WEEK, arrived_at=NOON)

    stream = deliver(DailyCloseStream, make_report(), future_report, boundary_report)
    assert rows_of(stream.result()) == []

    stream = deliver(
        DailyCloseStream, boundary_report, make_report(role="SERVER", arrived_at=cutoff)
    )
    assert rows_of(stream.result()) == [(TODAY, "B", 3)]

    stream = deliver(
        DailyCloseStream,
        make_report(arrived_at=cutoff + WEEK),
        make_report(arrived_at=None),
    )
    assert rows_of(stream.result()) == [(TODAY, "B", 3)]
    assert rows_of(stream.late_reports(), "arrived_at") == [(None,), (cutoff + WEEK,)]
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "state/checkpoints/closed_days")
    )
    # Only the future-dated call remains in the state store, as its day is still open.
    assert state_df.filter("key.serverorgid = 'B'").count() == 1


def test_call_at_unix_epoch_is_published_under_its_local_day(deliver):
    epoch = datetime(1970, 1, 1)
    stream = deliver(
        DailyCloseStream, make_report(ts=epoch, arrived_at=epoch), make_report()
    )
    assert rows_of(stream.result()) == [(date(1969, 12, 31), "B", 1)]


def test_duplicates_are_detected_across_batches_and_after_failure(deliver):
    def run_and_get_counts(*rows: dict) -> list[tuple]:
        return rows_of(
            deliver(DistinctVolumeStream, *rows)
            .result()
            .drop(DAY_COLUMN, "serverorgid")
        )

    report = make_report(clientorgid=None)
    other_report = make_report(processtimespan=101)
    assert run_and_get_counts(report, report) == [(2, 1, 1)]
    with crash_before_publishing(after=1):
        run_and_get_counts(other_report)
    assert run_and_get_counts({**report, "arrived_at": None}, other_report) == [
        (5, 2, 3)
    ]


def test_newer_revision_updates_report_status_and_stale_revision_is_ignored(deliver):
    def run_and_get_counts(*feed_lines: dict) -> dict:
        return dict(
            rows_of(
                deliver(PairingStatusStream, *feed_lines).result(), "status", "reports"
            )
        )

    initial = make_feed_line(1, status="UNPAIRED")
    assert run_and_get_counts(initial) == {"UNPAIRED": 1}
    with crash_before_publishing(after=1):
        run_and_get_counts(make_feed_line(2, changed_at=NOON + WEEK, status="PAIRED"))
    stale = make_feed_line(3, changed_at=NOON - WEEK, status="DISCARDED")
    assert run_and_get_counts(initial, stale, make_feed_line(4, report_id=2)) == {
        "PAIRED": 1,
        None: 1,
    }


def test_running_stream_picks_up_new_files(spark, tmp_path):
    input_dir = write_tables(tmp_path / "inbox", reports_security=[make_report()])
    stream = HourlyLatencyStream(spark, str(tmp_path / "state"))
    (query,) = stream.start(input_dir, interval="1 second")
    try:
        query.processAllAvailable()
        append_parquet_file(
            tmp_path / "outbox", "reports_security", [make_report(processtimespan=900)]
        )
        (staged_file,) = tmp_path.glob("outbox/*/*")
        staged_file.rename(f"{input_dir}/reports_security.parquet/later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(stream.result()) == [("B", NOON, 2, 900)]


@pytest.mark.parametrize("layout", ["one_file", "split_by_day", "catalog"])
def test_replay_stops_and_resumes_without_copying_source(
    spark, tmp_path, monkeypatch, layout
):
    rows = [make_report(ts=NOON + weeks * WEEK) for weeks in range(6)]
    writer = make_table_df(spark, "reports_clients", rows).coalesce(1).write
    location = str(tmp_path)
    if layout == "catalog":
        writer.saveAsTable("replayed_reports_clients")
        location = "catalog:replayed_"
    elif layout == "split_by_day":
        writer.parquet(
            f"{location}/reports_clients.parquet", partitionBy="ts_to_date_gmt"
        )
    else:
        pq.write_table(
            make_arrow_table("reports_clients", rows),
            f"{location}/reports_clients.parquet",
        )
    original_start = DailyCloseStream._start
    recorded_dirs = []

    def record_start(stream, *args):
        recorded_dirs.append(stream.folder)
        return original_start(stream, *args)

    monkeypatch.setattr(DailyCloseStream, "_start", record_start)
    result_df = DailyCloseStream.replay(spark, location, deliveries=2)

    assert sorted(rows_of(result_df)) == [
        (TODAY + weeks * WEEK, "B", 1) for weeks in range(4)
    ]
    state_dir = Path(recorded_dirs[0])
    assert len(recorded_dirs) == 2
    assert len(list(state_dir.glob("checkpoints/late_reports/commits/[0-9]*"))) == 2
    subdir_names = {path.name for path in state_dir.iterdir()}
    assert subdir_names == {"checkpoints", "closed_days", "late_reports"}
    assert (
        "RocksDBStateStoreProvider"
        in (state_dir / "checkpoints/closed_days/offsets/0").read_text()
    )


def test_deduplication_reads_only_partitions_for_days_in_batch(deliver, tmp_path):
    deliver(
        DistinctVolumeStream, make_report(), make_report(ts=NOON + timedelta(days=1))
    )
    (other_day_file,) = tmp_path.glob("state/seen/data/*/part=2025-09-11/*.parquet")
    other_day_file.write_text("deliberately corrupted, so that reading it would fail")
    counts_df = deliver(DistinctVolumeStream, make_report()).result()
    assert rows_of(counts_df, "reported_calls", "distinct_calls") == [(1, 1), (2, 1)]
