"""Helpers for building test inputs and comparing results. All IDs, paths and payloads are synthetic."""

import itertools
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from callgauge.sinks.folder import Folder
from callgauge.sources.schemas import (
    CLIENTS,
    TABLE_SCHEMAS,
    declared_schema,
    report_table,
)
from callgauge.sources.tables import union_reports

NOON = datetime(2025, 9, 10, 15, 0)
TODAY = date(2025, 9, 10)

IS_CALL = "(role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')"
TWO_SIDED_REPORTS = """(
    FROM reports_clients UNION ALL FROM reports_payments UNION ALL FROM reports_security
)"""
TWO_SIDED_CALLS = f"(FROM {TWO_SIDED_REPORTS} WHERE {IS_CALL})"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_report(**overrides) -> dict:
    """Build an on-time, paired client report of a successful call from A to B, with `overrides`."""
    ts = overrides.get("ts") or NOON
    return {
        "role": "CLIENT",
        "status": "PAIRED",
        "serverorgid": "B",
        "clientorgid": "A",
        "endpoint": "/cards",
        "httpmethod": "GET",
        "statuscode": "200",
        "processtimespan": 100,
        "ts": ts,
        "arrived_at": ts + timedelta(seconds=5),
        "ts_to_date_gmt": (ts - timedelta(hours=3)).date(),
        **overrides,
    }


def make_opendata_report(**overrides) -> dict:
    """Build a report of a successful open-data call to B, with `overrides`."""
    return {**make_report(), "organisationid": "B", "ts_to_date": NOON, **overrides}


def make_feed_line(
    line_id: int, report_id: int = 1, changed_at: datetime = NOON, **fields
) -> dict:
    return {
        "line_id": line_id,
        "report_id": report_id,
        "report_kind": CLIENTS,
        "changed_at": changed_at,
        "payload": json.dumps(fields),
    }


@contextmanager
def crash_before_publishing(after: int = 0) -> Iterator[None]:
    """Allow `after` commit or marker files to be published, then simulate a crash on the next."""
    original_publish = Folder.publish_text
    call_counter = itertools.count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) >= after:
            raise OSError("simulated crash")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), declared_schema(table))


def make_reports_df(
    spark: SparkSession, rows: Iterable[dict], source: str = CLIENTS
) -> DataFrame:
    return union_reports({source: make_table_df(spark, report_table(source), rows)})


def append_parquet_file(location: Path, table: str, rows: Iterable[dict]) -> None:
    """Write `rows` to a new Parquet file in the table's directory."""
    table_dir = location / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(location: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all declared tables under `location` and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        append_parquet_file(location, table, rows_by_table.get(table, []))
    return str(location)


def run_sql(location: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables under `location`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_SCHEMAS:
            path = Path(location, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return as_arrow(result).to_pylist()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first to tolerate floating-point noise."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    rows = (
        tuple(row[name] for name in columns or row) for row in collect_records(result)
    )
    return sorted(rows, key=sort_key)


def index_by_key(result: DataFrame | pa.Table, *keys: str) -> dict[tuple, dict]:
    """Index rows by the given key columns, asserting that each key is unique."""
    rows = collect_records(result)
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _rows_approx_equal(left: Sequence, right: Sequence) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def column_types(table: pa.Table) -> Mapping[str, str]:
    return {field.name: str(field.type).split("<")[0] for field in table.schema}


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = as_arrow(result)
    assert list(column_types(actual).items()) == list(column_types(expected).items())
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not _rows_approx_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)
