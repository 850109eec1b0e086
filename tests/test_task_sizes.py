"""Tests that larger inputs increase task count rather than task size. All reports are synthetic."""

import random
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from callgauge import session
from callgauge.jobs.store import deduplicate_reports, unified_calls
from callgauge.plans.latency.daily import latency_p95_exact_daily
from callgauge.plans.latency.evidence import latency_p95_rule_comparison
from callgauge.sources.tables import read_table
from tests.support import append_parquet_file, make_report, rows_of, write_tables

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def tasks_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the block's per-stage task counts, in stage order."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo,
        sorted(stage_id for job in jobs for stage_id in job.stageIds),
    )
    task_counts.extend(stage.numTasks for stage in stages if stage)


@pytest.fixture
def many_files(tmp_path, configure) -> str:
    """Write 24 files containing the same 20 reports.

    Spark adds a 4 MiB open cost per file and is configured to size splits as if for a single core.
    """
    configure("spark.sql.files.minPartitionNum", 1)
    for _ in range(24):
        append_parquet_file(
            tmp_path,
            "reports_clients",
            [make_report(processtimespan=n + 1) for n in range(20)],
        )
    return write_tables(tmp_path)


def test_deduplication_scans_input_in_small_partitions(spark, many_files):
    with tasks_by_stage(spark) as task_counts:
        deduplicated_df = deduplicate_reports(spark, many_files)
    assert task_counts[0] >= 6
    assert rows_of(deduplicated_df, "copies") == [(24,)] * 20


@pytest.mark.parametrize(
    "query", [latency_p95_rule_comparison, latency_p95_exact_daily]
)
def test_latency_queries_scan_input_in_small_partitions(spark, many_files, query):
    with tasks_by_stage(spark) as task_counts:
        daily_df = query(spark, many_files)
    assert task_counts[0] >= 6
    assert rows_of(daily_df, "qtd", "p95") == [(480, 19)]


def test_large_day_is_split_across_files_despite_large_advisory_size(
    spark, tmp_path, configure
):
    configure(ADVISORY_PARTITION_SIZE_KEY, "1g")
    rng, input_dir = random.Random(1), tmp_path / "in"
    for _ in range(8):
        # Use random hex endpoints so shuffle compression cannot shrink the data (10 MB per file).
        rows = [make_report(endpoint=rng.randbytes(5000).hex()) for _ in range(1000)]
        append_parquet_file(input_dir, "reports_clients", rows)
    unified_calls(spark, write_tables(input_dir), str(tmp_path))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("calls/*/*.parquet")
    ]
    assert sum(row_counts) == 8000
    assert max(row_counts) <= 4000


def test_shuffle_partitions_scale_with_stored_size_not_estimates(
    spark, many_files, monkeypatch
):
    reports_df = read_table(spark, many_files, "reports_clients")
    monkeypatch.setattr(
        session, "_STORED_BYTES_PER_PARTITION", session.stored_bytes(reports_df) // 5
    )
    unknown_size_df = spark.createDataFrame([("CLIENT",)], "role string")
    joined_df = reports_df.join(unknown_size_df, "role")
    doubled_df = reports_df.union(reports_df)
    for df, expected in [
        (reports_df, "5"),
        (doubled_df, "10"),
        (joined_df, "5"),
        (unknown_size_df, "2"),
    ]:
        with session.bounded_tasks(df):
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == expected
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "2"


def test_bounded_tasks_keeps_stricter_settings_and_restores_config_on_last_exit(
    spark, configure
):
    configure(ADVISORY_PARTITION_SIZE_KEY, "1m")
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session.bounded_tasks(spark.range(1)))
        with pytest.raises(OSError), session.bounded_tasks(spark.range(1)):
            outer_stack.close()
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(
                session.MAX_SCAN_BYTES
            )
            assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "1m"
            raise OSError("simulated crash")
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY, None),
        spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == (None, "1m")
