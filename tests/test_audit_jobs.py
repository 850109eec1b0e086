"""Tests for report re-pairing and point-in-time indicators. All reports and payloads are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest
from callgauge.jobs.report_history import indicators_as_of
from tests.support import NOON, TODAY, make_feed_line, rows_of, write_tables


def reference_greedy_match(events: list[tuple], tolerance: int) -> set[tuple]:
    """Match (time, side, name) events by brute force, closest first; pair unmatched ones with None."""
    events_by_side = [
        sorted(event for event in events if event[1] == side) for side in (0, 1)
    ]
    unmatched, matches = set(events), set()
    for left, right in sorted(
        product(*events_by_side), key=lambda pair: abs(pair[0][0] - pair[1][0])
    ):
        if abs(left[0] - right[0]) <= tolerance and {left, right} <= unmatched:
            unmatched -= {left, right}
            matches.add((left[2], right[2]))
    return matches | {
        (None, name) if side else (name, None) for _, side, name in unmatched
    }


def test_snapshots_use_report_versions_as_of_their_cutoff(spark, tmp_path):
    def make_version(
        line_id: int, report_id: int, changed_at: datetime, **overrides
    ) -> dict:
        fields = {
            "role": "CLIENT",
            "status": "PAIRED",
            "serverorgid": "B",
            "endpoint": "/",
        }
        fields |= {
            "statuscode": "200",
            "processtimespan": 7,
            "ts": "2025-09-10T15:00:00.000Z",
        }
        return make_feed_line(line_id, report_id, changed_at, **fields | overrides)

    cutoff_8h = datetime(2025, 9, 11, 11)
    cutoff_7d = datetime(2025, 9, 18, 3)
    epsilon = timedelta(microseconds=1)
    lines = [
        *[make_version(1, 1, NOON, processtimespan=999)] * 2,
        make_version(3, 1, cutoff_8h),
        make_version(2, 1, cutoff_8h, processtimespan=888),
        make_version(4, 1, cutoff_8h + epsilon, statuscode="500", processtimespan=9),
        make_version(5, 1, cutoff_7d, ts="not accepted"),
        make_version(6, 1, cutoff_7d + epsilon, ts="2025-09-11T15:00:00.000Z"),
        make_version(7, 2, cutoff_7d, statuscode="429"),
    ]
    location = write_tables(tmp_path / "in", report_feed=lines)
    snapshots_df = indicators_as_of(spark, location, str(tmp_path), TODAY, TODAY)
    assert rows_of(snapshots_df, "as_of", "calls", "disp_dia", "p95") == [
        ("7d", 2, 0.0, 9),
        ("8h", 1, 1.0, 7),
        ("latest", 1, None, None),
    ]
    history_df = spark.read.parquet(str(tmp_path / "report_history"))
    expected_end_times = {
        1: cutoff_8h,
        2: cutoff_8h,
        3: cutoff_8h + epsilon,
        4: cutoff_7d + epsilon,
        6: None,
        7: None,
    }
    assert dict(rows_of(history_df, "line_id", "replaced_at")) == expected_end_times
