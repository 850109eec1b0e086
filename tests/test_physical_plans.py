"""Test the physical plan properties that determine query cost at scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame
from callgauge.plans.availability.daily import availability_daily
from callgauge.registry import QUERIES, TOPICS, get_sql_definition
from callgauge.sources.tables import read_table
from tests.support import (
    TODAY,
    assert_same_table,
    make_table_df,
    make_report,
    rows_of,
    run_sql,
    write_tables,
)

READ_ONLY_QUERIES = [
    query.__name__
    for topic, queries in TOPICS.items()
    if topic not in ("jobs", "replays")
    for query in queries
]
# The first two compute a threshold before filtering rows; the scorecard combines five metrics.
MAX_SCANS_BY_QUERY = {"slow_calls": 2, "audit_sample": 2, "institution_scorecard": 3}
WINDOWED_QUERIES = [
    name
    for name in READ_ONLY_QUERIES
    if "last_day" in inspect.signature(QUERIES[name]).parameters
]
LOOKUP_QUERIES = [
    "slow_calls",
    "latency_p95_for_requests",
    "endpoint_template_matching",
    "report_quality_audit",
    "outage_client_impact",
    "missing_reports_by_pair",
    "status_code_mix",
    "peak_load_daily",
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, empty, configure, monkeypatch):
    """Return a function that renders the physical plans of a query's checkpoints and result."""
    configure("spark.sql.maxMetadataStringLength", 2000)
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    plans = []

    def record_plan_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def explain(name: str, location: str = empty, **query_kwargs: object) -> str:
        result_df = QUERIES[name](spark, location, **query_kwargs)
        return "\n".join([*plans, get_executed_plan(result_df)])

    monkeypatch.setattr(dataframe_class, "checkpoint", record_plan_and_checkpoint)
    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_extra_scans_python_udfs_cross_joins_or_unpartitioned_windows(
    plans_of, name
):
    plan = plans_of(name)
    scanned_tables = re.findall(r"FileScan .*/(reports_\w+)\.parquet", plan)
    assert (
        1
        <= max(map(scanned_tables.count, scanned_tables))
        <= MAX_SCANS_BY_QUERY.get(name, 1)
    )
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("valid_calls_daily", 1),
        ("volume_by_side", 1),
        ("volume_opendata", 1),
        ("latency_p95_opendata_approx", 1),
        ("overload_rate_daily", 1),
        ("availability_daily", 2),
        ("latency_p95_exact_one_api", 2),
    ],
)
def test_metrics_use_partial_aggregation_and_date_filter_pushdown(
    plans_of, name, shuffles
):
    plan = plans_of(name)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "partial_" in plan.rsplit("Exchange hashpartitioning")[-1].splitlines()[1]
    for pushed_filters in re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan):
        assert "GreaterThanOrEqual(ts_to_date" in pushed_filters


def test_single_api_query_pushes_down_filters_and_prunes_columns(plans_of):
    (scan,) = re.findall("FileScan .*", plans_of("latency_p95_exact_one_api"))
    assert all(
        f"EqualTo({name}," in scan for name in ("serverorgid", "endpoint", "httpmethod")
    )
    assert "arrived_at" not in scan and "clientorgid" not in scan


@pytest.mark.parametrize("name", ["top_clients_per_server", "audit_sample"])
def test_top_n_applies_partial_window_group_limit_before_shuffle(plans_of, name):
    assert re.search("WindowGroupLimit .*Partial", plans_of(name))


def test_prunes_partitions_outside_date_range(spark, awkward, tmp_path):
    reports_df = read_table(spark, awkward, "reports_clients")
    reports_df.write.partitionBy("ts_to_date_gmt").parquet(
        f"{tmp_path}/reports_clients.parquet"
    )
    result_df = availability_daily(spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2025-08-01", get_executed_plan(result_df)
    )
    assert_same_table(
        result_df, run_sql(awkward, get_sql_definition(availability_daily))
    )


@pytest.fixture(scope="module")
def split_by_day(spark, tmp_path_factory) -> str:
    """Write one customer-data report to a date-partitioned table, plus a matching P95 request."""
    api = {"orgid": "B", "ndpnt": "/cards", "mthd": "GET"}
    request = {"request_id": 1, "init_date": TODAY, "final_date": TODAY, **api}
    location = write_tables(tmp_path_factory.mktemp("split"), p95_requests=[request])
    writer = make_table_df(spark, "reports_clients", [make_report()]).write.partitionBy(
        "ts_to_date_gmt"
    )
    writer.mode("overwrite").parquet(f"{location}/reports_clients.parquet")
    return location


@pytest.mark.parametrize("name", WINDOWED_QUERIES)
def test_date_range_is_pushed_down_to_every_report_scan(plans_of, split_by_day, name):
    plan = plans_of(name, split_by_day, first_day="2024-03-10", last_day="2024-03-20")
    scans = re.findall(r"FileScan .*/reports_\w+\.parquet.*", plan)
    assert scans
    for scan in scans:
        pruning_pattern = r"PartitionFilters: \[[^\]]*>= 202[^\]]*<= 2024-03"
        pushdown_pattern = (
            r"GreaterThanOrEqual\(ts_to_date.*LessThan(OrEqual)?\(ts_to_date"
        )
        assert re.search(
            pruning_pattern if "reports_clients" in scan else pushdown_pattern, scan
        )


def test_request_and_limit_joins_filter_calls_before_ranking(plans_of, split_by_day):
    join_before_count_pattern = (
        r"partial_count\(value.*\n(.*\n){0,3}?.*BroadcastHashJoin .*"
    )
    requests_plan = plans_of("latency_p95_for_requests", split_by_day)
    assert re.search(
        rf"PartitionFilters: \[[^\]]*>= {TODAY}[^\]]*<= {TODAY}", requests_plan
    )
    assert re.search(join_before_count_pattern + "LeftSemi", requests_plan)
    assert re.search(
        join_before_count_pattern + "endpoint.*Inner",
        plans_of("latency_limit_breaches"),
    )
