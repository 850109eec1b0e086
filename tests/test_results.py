"""Test that each query matches its documented schema, unique key and SQL definition."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from callgauge.registry import QUERIES, get_sql_definition
from tests.support import assert_same_table, index_by_key, collect_records, run_sql

RESULTS_PAGE = (Path(__file__).parents[1] / "docs/results.md").read_text(
    encoding="utf-8"
)

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
SORTED_QUERIES = [
    "latency_p95_exact_daily",
    "latency_p95_opendata_exact",
    "overload_rate_daily",
]


class Result(NamedTuple):
    columns: list[tuple[str, str]]
    rows: pa.Table
    defined_rows: pa.Table | None


def get_documented_schema(name: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Parse a query's (column, type) pairs and key columns from docs/results.md."""
    (entry,) = re.findall(rf"^\| \[{name}\]\S+ \|(.*)\|$", RESULTS_PAGE, re.MULTILINE)
    return re.findall(r"(\w+)\** `(\S+)`", entry), re.findall(r"\*\*(\w+)\*\*", entry)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the queries needed by the selected tests concurrently, which halves the runtime."""
    cases = dict.fromkeys(
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    )
    locations = {tables: request.getfixturevalue(tables) for tables, _ in cases}

    def run_query(tables: str, name: str) -> Result:
        df = QUERIES[name](spark, locations[tables])
        sql = get_sql_definition(QUERIES[name])
        return Result(df.dtypes, df.toArrow(), sql and run_sql(locations[tables], sql))

    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, tables, name) -> Result:
    return results[tables, name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_sql_definition(result):
    assert result.defined_rows.num_rows > 0
    assert_same_table(result.rows, result.defined_rows)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward"])
def test_schema_and_unique_key_match_docs(result, name):
    columns, key_columns = get_documented_schema(name)
    assert result.columns == columns
    assert result.rows.num_rows > 0
    assert (
        not key_columns
        or len(index_by_key(result.rows, *key_columns)) == result.rows.num_rows
    )


@pytest.mark.parametrize("name", SORTED_QUERIES)
@pytest.mark.parametrize("tables", ["awkward"])
def test_rows_are_sorted_by_key_with_nulls_last(result, name):
    _, key_columns = get_documented_schema(name)
    assert collect_records(result.rows.select(key_columns)) == collect_records(
        result.defined_rows.select(key_columns)
    )
