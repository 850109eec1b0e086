"""What the batch jobs leave on disk, and how they behave when run again or interrupted."""

import json
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from callgauge.jobs.extracts import export_institution_extracts
from callgauge.jobs.indicators import CONTROL_COLUMNS, run_all_indicators
from callgauge.jobs.ingest import ingest_report_feed, parse_lines
from callgauge.jobs.late_reports import (
    PublishedAvailability,
    IncrementalVolumeTable,
    merge_late_volume,
)
from callgauge.jobs.latency_history import (
    LatencySummaries,
    PercentileHistory,
    backfill_p95_resumable,
)
from callgauge.jobs.store import load_report_store
from callgauge.jobs.versions import ReportVersions
from callgauge.sources.schemas import DAY_COLUMN, FEED, PAYMENTS
from callgauge.sources.tables import read_reports
from tests.support import (
    NOON,
    TODAY,
    append_parquet_file,
    make_arrow_table,
    index_by_key,
    crash_before_publishing,
    make_feed_line,
    make_table_df,
    make_opendata_report,
    make_report,
    make_reports_df,
    rows_of,
    write_tables,
)

ONE_DAY = timedelta(days=1)


class TestRunAllIndicators:
    def test_a_rerun_replaces_the_days_of_its_window_and_no_others(
        self, spark, tmp_path
    ):
        def location(name: str, calls_per_day: list[int]) -> str:
            times = [
                NOON + day * ONE_DAY
                for day, n in enumerate(calls_per_day)
                for _ in range(n)
            ]
            return write_tables(
                tmp_path / name,
                reports_clients=[make_report(ts=ts) for ts in times],
                reports_opendata=[make_opendata_report()],
            )

        output = tmp_path / "out"
        run_all_indicators(spark, location("first", [1, 1, 1]), str(output))
        assert {path.name for path in output.iterdir()} == {
            job.__name__ for job in CONTROL_COLUMNS
        }

        corrected = location("corrected", [9, 2, 0])
        window = (TODAY + ONE_DAY, TODAY + 2 * ONE_DAY)
        totals = run_all_indicators(spark, corrected, str(output), *window)

        assert set(rows_of(totals, DAY_COLUMN)) == {(TODAY + ONE_DAY,)}
        published = spark.read.parquet(str(output / "availability_daily"))
        assert dict(rows_of(published, DAY_COLUMN, "volume")) == {
            TODAY: 1,
            TODAY + ONE_DAY: 2,
        }

    def test_bad_arguments_and_inputs_are_refused_before_anything_is_written(
        self, spark, tmp_path
    ):
        location = write_tables(tmp_path / "in")
        output = tmp_path / "out"
        with pytest.raises(ValueError, match="reversed"):
            run_all_indicators(spark, location, str(output), "2025-09-02", "2025-09-01")

        incomplete = make_arrow_table("reports_security", [make_report()]).drop_columns(
            "statuscode"
        )
        pq.write_table(incomplete, f"{location}/reports_security.parquet/0.parquet")
        with pytest.raises(ValueError, match="reports_security lacks .* statuscode"):
            run_all_indicators(spark, location, str(output))
        assert not output.exists()


def test_the_store_keeps_values_unchanged_and_a_reload_replaces_it(spark, tmp_path):
    output = tmp_path / "out"
    earlier = [make_report(ts=NOON - ONE_DAY), make_report(role=None)]
    load_report_store(
        spark, write_tables(tmp_path / "old", reports_payments=earlier), str(output)
    )
    location = write_tables(
        tmp_path / "new",
        reports_clients=[
            make_report(processtimespan=2**62 + 1),
            make_report(serverorgid="", endpoint=None),
        ],
        reports_opendata=[make_opendata_report(processtimespan=0.25)],
    )

    load_report_store(spark, location, str(output))

    store = output / "report_store"
    assert {str(path.relative_to(store)) for path in store.glob("*/*")} == {
        f"source={source}/ts_to_date_gmt={TODAY}" for source in ("clients", "opendata")
    }
    times = rows_of(
        spark.read.parquet(str(store)), "processtimespan", "opendata_processtimespan"
    )
    assert times == [(2**62 + 1, None), (None, 0.25)]
    quarantine = spark.read.parquet(str(output / "report_quarantine"))
    assert rows_of(quarantine, "outcome", "clientorgid", "ts") == [
        ("no_server", "A", NOON)
    ]


def test_loading_one_day_replaces_that_day_in_every_source(spark, tmp_path):
    output = str(tmp_path / "out")
    both_days = [make_report(ts=NOON - ONE_DAY), make_report(), make_report(role=None)]
    load_report_store(
        spark, write_tables(tmp_path / "old", reports_payments=both_days), output
    )

    corrected = write_tables(tmp_path / "new", reports_clients=both_days[:2])
    counts = load_report_store(spark, corrected, output, TODAY, TODAY)

    assert rows_of(counts) == [("clients", TODAY, "loaded", 1)]
    assert rows_of(
        spark.read.parquet(f"{output}/report_store"), "source", "ts_to_date_gmt"
    ) == [
        ("clients", TODAY),
        ("payments", TODAY - ONE_DAY),
    ]


def test_each_institution_gets_its_own_rows_and_a_rerun_replaces_them(spark, tmp_path):
    def export(name: str, reports: list[dict]) -> dict[str, list[str]]:
        listed = [{"orgid": orgid} for orgid in "ABC"]
        location = write_tables(
            tmp_path / name, reports_clients=reports, institutions=listed
        )
        export_institution_extracts(spark, location, str(tmp_path))
        return {
            file.parent.name: csv.read_csv(file)["orgid"].to_pylist()
            for file in tmp_path.glob("extracts/*/*.csv")
        }

    by_client = make_report(status="UNPAIRED")
    by_server = make_report(status="UNPAIRED", role="SERVER")
    stranger = make_report(status="UNPAIRED", serverorgid="unlisted")
    assert export(
        "first", [by_client, by_client, by_server, stranger, make_report()]
    ) == {
        "recipient=A": ["A"],
        "recipient=B": ["B", "B"],
    }
    assert export("second", [by_server]) == {"recipient=A": ["A"]}


class TestIngest:
    GOOD = {
        "role": "CLIENT",
        "serverorgid": "B",
        "endpoint": "/",
        "ts": "2025-07-02T02:05:09.120Z",
    }

    def payload(self, **changes) -> str:
        return json.dumps({**self.GOOD, **changes})

    def test_outcomes(self, spark):
        good = self.payload()
        deep = "[" * 4000 + "]" * 4000
        # Deliberately corrupted payloads, made up for this test.
        outcomes = {
            "accepted": [
                f" {good}\n",
                self.payload(endpoint="", processtimespan=-(2**63), arrived_at=None),
                self.payload(extra={"ts": "nested", "role": None}, _seal=[1]),
                *(f'{good[:-1]}, "extra": {value}}}' for value in (deep, "9" * 1500)),
            ],
            "malformed": [
                *(
                    None,
                    "",
                    "null",
                    "[]",
                    "12",
                    "text",
                    good[:-1],
                    f"[{good}]",
                    good + good,
                ),
                *(
                    f"{good} x",
                    f"{good}]",
                    f"{good},{good}",
                    f'{good},{{"_seal":"0"}}]',
                ),
                *(
                    good.replace('"', "'"),
                    good[:-1] + ",}",
                    self.payload(extra=float("nan")),
                ),
            ],
            "bad_value": [
                *(
                    self.payload(processtimespan=n)
                    for n in ("12", "", 12.0, 2**63, True, [1], {})
                ),
                *(
                    self.payload(ts=f"{day}T10:00:00.000Z")
                    for day in ("2025-02-30", "0000-01-01")
                ),
                *(
                    self.payload(ts=f"2025-07-02T{time}")
                    for time in ("24:00:00.000Z", "10:00:00Z")
                ),
                *(
                    self.payload(arrived_at=time)
                    for time in (self.GOOD["ts"] + "\n", "", 17)
                ),
                *(
                    f'{good[:-1]}, "processtimespan": {n}}}'
                    for n in ('{"a":1,"a":2}', deep, "1e3")
                ),
                good[:-1] + ', "processtimespan": ' + '{"a":' * 1200 + "1" + "}" * 1201,
                self.payload(role=None, ts="wrong and incomplete"),
            ],
            "incomplete": ["{}", self.payload(ts=None), good.replace("role", "ROLE")],
        }
        cases = [
            (payload, outcome)
            for outcome, texts in outcomes.items()
            for payload in texts
        ]
        lines = [
            {**make_feed_line(n), "payload": payload}
            for n, (payload, _) in enumerate(cases)
        ]

        found = dict(
            rows_of(
                parse_lines(make_table_df(spark, FEED, lines)), "line_id", "outcome"
            )
        )

        assert [(payload, found[n]) for n, (payload, _) in enumerate(cases)] == cases

    def test_lines_are_written_once_by_kind_and_local_day(self, spark, tmp_path):
        good = {
            **make_feed_line(1),
            "payload": self.payload(statuscode=200, endpoint=' /é"\n'),
        }
        bad = {**make_feed_line(2), "payload": "made-up junk"}
        nameless = {**good, "line_id": 3, "report_kind": ""}

        for name, lines in {
            "first": [good, bad, good],
            "second": [bad, good, nameless],
        }.items():
            location = write_tables(tmp_path / name, report_feed=lines)
            stored = ingest_report_feed(spark, location, str(tmp_path))

        kinds = rows_of(stored, "line_id", "report_kind")
        assert kinds == [(1, "clients"), (2, "clients"), (3, "")]
        day = tmp_path / "feed_reports/report_kind=clients/ts_to_date_gmt=2025-07-01"
        assert rows_of(
            spark.read.parquet(str(day)), "statuscode", "endpoint", "ts"
        ) == [("200", ' /é"\n', datetime(2025, 7, 2, 2, 5, 9, 120_000))]
        quarantine = spark.read.parquet(str(tmp_path / "feed_quarantine"))
        assert rows_of(quarantine, "payload", "outcome") == [
            ("made-up junk", "malformed")
        ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 2, 0, 1)])
def test_versions_merge_to_the_same_table_in_any_order(spark, tmp_path, order):
    last = make_feed_line(4, changed_at=NOON + 30 * ONE_DAY, statuscode=201)
    batches = [
        [make_feed_line(9, status="UNPAIRED", statuscode="200")],
        [
            make_feed_line(3, changed_at=last["changed_at"], status="PAIRED"),
            make_feed_line(5, report_id=2),
        ],
        [
            last,
            last,
            {
                **make_feed_line(6, changed_at=NOON + 99 * ONE_DAY),
                "payload": "{cut off",
            },
        ],
    ]
    for index in order:
        ReportVersions(spark, str(tmp_path)).merge(
            make_table_df(spark, FEED, batches[index])
        )

    current = index_by_key(ReportVersions(spark, str(tmp_path)).read(), "report_id")
    assert current.keys() == {(1,), (2,)}
    kept = [
        current[1,][name]
        for name in ("payload", "status", "statuscode", "first_status")
    ]
    assert kept == [last["payload"], None, "201", "UNPAIRED"]


def test_a_batch_of_versions_leaves_other_id_ranges_alone(spark, tmp_path):
    versions = ReportVersions(spark, str(tmp_path))
    ids = [1, 2, 5_000_000, -(2**63), 2**63 - 1]
    versions.merge(
        make_table_df(spark, FEED, [make_feed_line(n, ids[n]) for n in range(5)])
    )
    before = set(versions.read().inputFiles())

    deep = '{"status": "PAIRED", "extra": ' + "[" * 1500 + "]" * 1500 + "}"
    versions.merge(
        make_table_df(spark, FEED, [{**make_feed_line(9, 5_000_000), "payload": deep}])
    )

    assert (len(before), len(before & set(versions.read().inputFiles()))) == (4, 3)
    assert dict(rows_of(versions.read(), "report_id", "status"))[5_000_000] == "PAIRED"


def test_restating_touches_only_days_with_later_reports_and_can_be_repeated(
    spark, tmp_path
):
    late = {"arrived_at": None, "statuscode": "500"}
    rows = [
        make_report(endpoint="/kept"),
        make_report(endpoint=None),
        make_report(endpoint=None, **late),
    ]
    reports = make_reports_df(spark, [*rows, make_report(endpoint="/new", **late)])
    table = PublishedAvailability(spark, str(tmp_path))
    shown = ("endpoint", "volume", "disp_dia", "first_disp_dia", "change_kind")

    table.publish(reports)
    assert rows_of(table.read(), "endpoint", "disp_dia") == [
        ("/kept", 1.0),
        (None, 1.0),
    ]
    for _ in range(2):
        table.restate(reports)
        assert rows_of(table.read(), *shown) == [
            ("/kept", 1, 1.0, 1.0, "unchanged"),
            ("/new", 1, 0.0, None, "inserted"),
            (None, 2, 0.0, 1.0, "updated"),
        ]


def test_volume_survives_a_stop_in_mid_merge_and_a_full_redelivery(spark, tmp_path):
    waves = [
        make_report(),
        make_report(arrived_at=NOON + 3 * ONE_DAY),
        make_report(arrived_at=None),
    ]
    location = write_tables(tmp_path / "in", reports_clients=waves)
    output = str(tmp_path)
    shown = ("orgid", "volume_total", "last_batch")

    merge_late_volume(spark, location, output, deliveries=(1,))
    with crash_before_publishing():
        merge_late_volume(spark, location, output, deliveries=(3,))
    stored = IncrementalVolumeTable(spark, f"{output}/volume").read()
    assert rows_of(stored, *shown) == [("A", 1, 1), ("B", 1, 1)]

    final = merge_late_volume(spark, location, output, deliveries=(3, 1, 2, 3))
    assert rows_of(final, *shown) == [("A", 3, 3), ("B", 3, 3)]


def test_later_runs_merge_new_days_and_late_reports_into_their_own_days_only(
    spark, tmp_path
):
    location = write_tables(tmp_path / "in", reports_clients=[make_report()])
    output = str(tmp_path)
    merge_late_volume(spark, location, output)
    append_parquet_file(
        tmp_path / "in",
        "reports_clients",
        [make_report(ts=NOON + ONE_DAY, arrived_at=None)],
    )
    before = set(merge_late_volume(spark, location, output).inputFiles())
    assert set(merge_late_volume(spark, location, output).inputFiles()) == before

    append_parquet_file(
        tmp_path / "in",
        "reports_clients",
        [make_report(ts=NOON + ONE_DAY, arrived_at=None)],
    )
    final = merge_late_volume(spark, location, output, first_day=TODAY + ONE_DAY)

    assert set(rows_of(final, DAY_COLUMN, "volume_total")) == {
        (TODAY, 1),
        (TODAY + ONE_DAY, 2),
    }
    assert [f"part={TODAY}" in file for file in before & set(final.inputFiles())] == [
        True
    ]


def test_a_month_that_was_not_over_is_redone_even_after_a_stop(spark, tmp_path):
    location = write_tables(tmp_path / "in", reports_payments=[make_report()])
    backfill_p95_resumable(spark, location, str(tmp_path))
    append_parquet_file(
        tmp_path / "in", "reports_payments", [make_report(ts=NOON + 9 * ONE_DAY)]
    )
    with crash_before_publishing(after=1):
        backfill_p95_resumable(spark, location, str(tmp_path))
    assert (
        PercentileHistory(spark, str(tmp_path / "p95_history")).finished_months() == []
    )

    final = backfill_p95_resumable(
        spark, location, str(tmp_path), first_day=TODAY + ONE_DAY
    )

    assert rows_of(final, DAY_COLUMN) == [(TODAY,), (TODAY + 9 * ONE_DAY,)]


def test_a_backfill_skips_finished_months_and_replaces_a_half_written_one(
    spark, tmp_path
):
    rows = [make_report(ts=datetime(2025, month, 28, 12)) for month in (1, 2, 4)]
    location = write_tables(tmp_path / "in", reports_payments=rows)
    reports = read_reports(spark, location, [PAYMENTS])
    history = PercentileHistory(spark, str(tmp_path / "p95_history"))

    assert history.backfill(reports, max_months=1) == 2
    january = history.read().inputFiles()
    with crash_before_publishing():
        history.backfill(reports, max_months=1)
    assert list(tmp_path.glob("p95_history/month_start=2025-02-01/*.parquet"))
    assert history.finished_months() == [date(2025, 1, 1)]

    final = backfill_p95_resumable(spark, location, str(tmp_path))

    assert rows_of(final, DAY_COLUMN, "qtd") == [
        (row["ts_to_date_gmt"], 1) for row in rows
    ]
    assert set(january) < set(final.inputFiles())


def test_summaries_are_stored_day_by_day_and_answer_without_the_reports(
    spark, tmp_path
):
    def store(ts: datetime, *times: int) -> None:
        rows = [make_report(ts=ts, processtimespan=time) for time in times]
        LatencySummaries(spark, str(tmp_path)).store(make_reports_df(spark, rows))

    store(NOON, 9999)
    store(NOON + ONE_DAY, 300)
    store(NOON, 100, 200)

    answers = LatencySummaries(spark, str(tmp_path)).percentiles()
    figures = (3, pytest.approx(200, rel=0.01), pytest.approx(300, rel=0.01))
    assert rows_of(answers) == [
        ("B", "month", date(2025, 9, 1), *figures),
        ("B", "week", date(2025, 9, 8), *figures),
    ]
