"""Business rules: which reports count as calls, which calls succeed, which reports are on time.

The indicators deliberately apply different exclusions. Each has a rule set, an ordered mapping
from rule name to predicate. Indicators filter with `passes_all_rules`, and the exclusion report
applies `first_failed_rule` to the same rule set, so the two stay consistent.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from callgauge.functions.arithmetic import null_as_false
from callgauge.functions.clock import LOCAL_TIME_BEHIND_UTC
from callgauge.sources.schemas import OPENDATA

# Reporter roles.
CLIENT = "CLIENT"
SERVER = "SERVER"

# Pairing statuses assigned by the upstream matching step.
PAIRED = "PAIRED"
UNPAIRED = "UNPAIRED"
INCONSISTENT = "PAIRED_INCONSISTENT"
DISCARDED = "DISCARDED"

# HTTP status codes, as strings. Throttled responses do not reflect latency; the legacy latency
# rule also excluded 423 (Locked).
OVERLOAD_CODE = "529"
THROTTLED_CODES = ("429", "529")
LOCKED_OR_THROTTLED_CODES = ("423", "429", "529")

# A minute counts as up when at least this percentage of its valid calls succeed.
UP_THRESHOLD_PERCENT = 95

# Reports are due at 08:00 local time on the next day, and at the latest a week after the call.
MORNING_DEADLINE = timedelta(days=1, hours=8)
REPORTING_PERIOD = timedelta(days=7)

Rules = Mapping[str, Column]


def has_role(*roles: str) -> Column:
    """Check whether the reporter has one of the given roles."""
    return col("role").isin(*roles)


def has_status(*statuses: str) -> Column:
    """Check whether the report has one of the given pairing statuses."""
    return col("status").isin(*statuses)


def is_call() -> Column:
    """Match one report per call: the client's, or the server's if the client submitted none.

    Open-data calls are only reported once, so they need no deduplication.
    """
    is_primary_report = has_role(CLIENT) | (has_role(SERVER) & has_status(UNPAIRED))
    return (col("source") == OPENDATA) | is_primary_report


def is_success() -> Column:
    """Check for a successful response: any 2xx, or 422 for a correctly rejected request."""
    return col("statuscode").startswith("2") | (col("statuscode") == "422")


def is_failure() -> Column:
    """Check for a server failure: any 5xx, or 408 for a timeout."""
    return col("statuscode").startswith("5") | (col("statuscode") == "408")


def is_valid() -> Column:
    """Check for a success or server failure; other status codes are attributed to the client."""
    return is_success() | is_failure()


def is_overload() -> Column:
    """Check whether the server rejected the call because it was overloaded."""
    return col("statuscode") == OVERLOAD_CODE


def is_up(threshold_percent: int = UP_THRESHOLD_PERCENT) -> Column:
    """Check whether a minute's success rate meets or exceeds the threshold."""
    return col("successes") * 100 >= col("total_requests") * threshold_percent


def party_org_id(is_client: Column) -> Column:
    """Return the client's org ID where `is_client` is true, otherwise the server's."""
    return when(is_client, col("clientorgid")).otherwise(col("serverorgid"))


def counterparty_org_id(is_client: Column) -> Column:
    """Return the server's org ID where `is_client` is true, otherwise the client's."""
    return when(is_client, col("serverorgid")).otherwise(col("clientorgid"))


def reporter_org_id() -> Column:
    """Return the reporter's org ID as `orgid`, using the server's for a null or invalid role."""
    return party_org_id(has_role(CLIENT)).alias("orgid")


def arrived_by_morning(deadline: timedelta = MORNING_DEADLINE) -> Column:
    """Check whether the report arrived by the start of its local day + `deadline`. Never null."""
    cutoff = col("ts_to_date_gmt").cast("timestamp_ntz") + lit(
        deadline + LOCAL_TIME_BEHIND_UTC
    )
    return null_as_false(col("arrived_at") <= cutoff)


def arrived_in_period(period: timedelta = REPORTING_PERIOD) -> Column:
    """Check whether the report arrived within `period` of the call. Never null."""
    return null_as_false(col("arrived_at") <= col("ts") + lit(period))


def volume_rules() -> Rules:
    """Return the volume rules, which include every call."""
    return {"role": is_call()}


def availability_rules() -> Rules:
    """Return the availability rules: valid responses, excluding inconsistent pairs."""
    return {"role": is_call(), "status": ~has_status(INCONSISTENT), "code": is_valid()}


def latency_rules(excluded_codes: Sequence[str] = THROTTLED_CODES) -> Rules:
    """Return the latency rules: timed calls, excluding inconsistent pairs and `excluded_codes`."""
    return {
        "role": is_call(),
        "status": ~has_status(INCONSISTENT),
        "code": ~col("statuscode").isin(*excluded_codes),
        "latency": col("processtimespan") > 0,
    }


def overload_rules() -> Rules:
    """Return the overload rules: same as availability, but also excluding discarded reports."""
    return {
        "role": is_call(),
        "status": ~has_status(INCONSISTENT, DISCARDED),
        "code": is_valid(),
    }


def passes_all_rules(rules: Rules) -> Column:
    """Check whether every predicate in the rule set is true."""
    return reduce(and_, rules.values())


def first_failed_rule(rules: Rules, default: str) -> Column:
    """Return the name of the first rule that is false or null, or `default` if all pass."""
    failures = (
        when(~null_as_false(predicate), name) for name, predicate in rules.items()
    )
    return coalesce(*failures, lit(default))
