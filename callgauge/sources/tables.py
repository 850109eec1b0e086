"""Read the input tables and normalize the four report sources to a common schema.

A *location* identifies where the tables are stored. It is either a directory containing
`<table>.parquet` (a file, or a directory optionally partitioned by `ts_to_date_gmt`), or
`catalog:<prefix>` for the session catalog tables `<prefix><table>`, as in `catalog:monitoring.`.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callgauge.functions.clock import (
    Day,
    DayWindow,
    month_start,
    convert_timestamps_to_ntz,
)
from callgauge.session import run_concurrently
from callgauge.sinks.folder import Folder
from callgauge.sources.schemas import (
    DAY_COLUMN,
    OPENDATA,
    REPORT_COLUMNS,
    TABLE_SCHEMAS,
    declared_schema,
    report_table,
)

CATALOG_SCHEME = "catalog:"


def table_path(location: str, table: str) -> str:
    """Return the path of a table within a directory location."""
    return f"{location}/{table}.parquet"


def _catalog_name(location: str, table: str) -> str | None:
    prefix = str(location).removeprefix(CATALOG_SCHEME)
    return prefix + table if prefix != str(location) else None


def read_raw_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a table without applying a declared schema."""
    name = _catalog_name(location, table)
    return (
        spark.table(name) if name else spark.read.parquet(table_path(location, table))
    )


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name := _catalog_name(location, table):
        return _apply_declared_schema(spark.table(name), table)
    return spark.read.schema(declared_schema(table)).parquet(
        table_path(location, table)
    )


def stream_table(
    spark: SparkSession, location: str, table: str, **options: object
) -> DataFrame:
    """Stream an input table with its declared schema, passing `options` to the file source."""
    reader = spark.readStream.options(**options)
    if name := _catalog_name(location, table):
        return _apply_declared_schema(reader.table(name), table)
    path = table_path(location, table)
    if Folder(spark, str(location)).has_file(f"{table}.parquet"):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{location}/{{{table}.parquet}}"
    return reader.schema(declared_schema(table)).parquet(path)


def _apply_declared_schema(df: DataFrame, table: str) -> DataFrame:
    columns = (
        col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[table].items()
    )
    return convert_timestamps_to_ntz(df).select(*columns)


def require_declared_columns(
    spark: SparkSession, location: str, tables: Iterable[str]
) -> None:
    """Raise `ValueError` if a table lacks a declared column, which would be read as nulls."""

    def validate_columns(table: str) -> None:
        present = {
            column.lower() for column in read_raw_table(spark, location, table).columns
        }
        if missing := [
            column for column in TABLE_SCHEMAS[table] if column not in present
        ]:
            raise ValueError(
                f"{table} lacks the declared columns: {', '.join(missing)}"
            )

    run_concurrently(spark, validate_columns, tables)


def _normalize_report_schema(source: str, df: DataFrame) -> DataFrame:
    df = convert_timestamps_to_ntz(df)
    day = col("ts_to_date_gmt")
    if source == OPENDATA:
        missing = ("role", "clientorgid", "arrived_at")
        df = df.withColumnsRenamed(
            {"organisationid": "serverorgid", "ts_to_date": "ts"}
        )
        df = df.withColumns(
            {name: lit(None).cast(REPORT_COLUMNS[name]) for name in missing}
        )
        day = col("ts").cast("date")
    return df.select(
        lit(source).alias("source"), *REPORT_COLUMNS, day.alias(DAY_COLUMN)
    )


def union_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union report tables or streams, keyed by source, into the schema that all plans expect.

    The schema is the two-sided report columns plus `source` and the aggregation date `ts_to_date`.
    The aggregation date is the local date `ts_to_date_gmt`, except for open data, where it is the
    UTC date of the call. Open data has a null role, client and arrival time, and its fractional
    response times widen `processtimespan` to double in any union that includes it.
    """
    return reduce(
        DataFrame.unionByName,
        (_normalize_report_schema(source, df) for source, df in tables.items()),
    )


def with_local_day(reports: DataFrame) -> DataFrame:
    """Use the local date as the aggregation date for all sources, including open data."""
    return reports.withColumn(DAY_COLUMN, col("ts_to_date_gmt"))


def list_report_months(reports: DataFrame) -> list[str]:
    """Return the first day of each month that has reports, as sorted ISO date strings."""
    days = reports.select(DAY_COLUMN).dropna().distinct()
    return sorted(
        {
            row[0]
            for row in days.select(month_start(DAY_COLUMN).cast("string")).collect()
        }
    )


def read_reports(
    spark: SparkSession,
    location: str,
    sources: Iterable[str],
    first_day: Day | None = None,
    last_day: Day | None = None,
    local_days: bool = False,
) -> DataFrame:
    """Read report sources with the `union_reports` schema for an inclusive date range.

    The date filter is pushed down to the scan and prunes partitions of tables partitioned by day.
    """
    window = DayWindow.of(first_day, last_day)
    tables = {
        source: read_table(spark, location, report_table(source)) for source in sources
    }
    reports = union_reports(tables)
    return window.restrict(
        with_local_day(reports) if local_days else reports, DAY_COLUMN
    )
