"""Names and schemas of the input tables."""

CLIENTS = "clients"
PAYMENTS = "payments"
SECURITY = "security"
OPENDATA = "opendata"

# Sources where both client and server report each call, and the subset included in the report rate.
TWO_SIDED_SOURCES = (CLIENTS, PAYMENTS, SECURITY)
RATED_SOURCES = (CLIENTS, PAYMENTS)
ALL_SOURCES = (*TWO_SIDED_SOURCES, OPENDATA)

FEED = "report_feed"
LOOKUP_REQUESTS = "p95_requests"
INSTITUTIONS = "institutions"
CATALOGUE = "api_endpoints"

# The date column used to aggregate calls, and the key columns that identify an institution's API.
DAY_COLUMN = "ts_to_date"
API_KEYS = ("serverorgid", "endpoint", "httpmethod")

REPORT_COLUMNS = {
    "role": "string",
    "status": "string",
    "serverorgid": "string",
    "clientorgid": "string",
    "endpoint": "string",
    "httpmethod": "string",
    "statuscode": "string",
    "processtimespan": "bigint",
    "ts": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
    "ts_to_date_gmt": "date",
}

# Reports have no ID, so rows that differ only in `arrived_at` are treated as duplicates.
REPORT_DEDUP_KEYS = tuple(column for column in REPORT_COLUMNS if column != "arrived_at")


def report_table(source: str) -> str:
    """Return the name of the report table for `source`."""
    return f"reports_{source}"


TABLE_SCHEMAS = {
    **{report_table(source): REPORT_COLUMNS for source in TWO_SIDED_SOURCES},
    report_table(OPENDATA): {
        "organisationid": "string",
        "endpoint": "string",
        "httpmethod": "string",
        "status": "string",
        "statuscode": "string",
        "processtimespan": "double",
        "ts_to_date": "timestamp_ntz",
        "ts_to_date_gmt": "date",
    },
    FEED: {
        "line_id": "bigint",
        "report_id": "bigint",
        "report_kind": "string",
        "changed_at": "timestamp_ntz",
        "payload": "string",
    },
    LOOKUP_REQUESTS: {
        "request_id": "bigint",
        "init_date": "date",
        "final_date": "date",
        "orgid": "string",
        "ndpnt": "string",
        "mthd": "string",
    },
    INSTITUTIONS: {"orgid": "string", "org_name": "string", "parent_orgid": "string"},
    CATALOGUE: {"endpoint": "string", "product": "string", "p95_limit_ms": "int"},
}


def declared_schema(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
