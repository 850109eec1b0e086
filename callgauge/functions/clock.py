"""Date and time arithmetic on TIMESTAMP_NTZ values in UTC.

`date_trunc`, `date_format` and `unix_micros` all convert through the session time zone and would
shift timestamps that fall in a daylight-saving gap. This module uses interval arithmetic
instead, so results do not depend on the cluster configuration.
"""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lit,
    month,
    trunc,
    unix_micros,
    year,
)

from callgauge.functions.arithmetic import as_column

# Reporting days use local time, which has a fixed offset from UTC (no daylight saving).
LOCAL_TIME_BEHIND_UTC = timedelta(hours=3)
MINUTES_PER_DAY = 24 * 60
MICROS_PER_SECOND = 1_000_000

# An epoch in year 1 keeps all offsets non-negative, so truncation always rounds down.
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

Day = date | str


def as_date(day: Day) -> date:
    """Parse an ISO date string; return a date unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def day_literal(day: Day) -> Column:
    """Return a date literal, cast from a string to avoid depending on the system time zone."""
    return lit(as_date(day).isoformat()).cast("date")


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range; a bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(f"reversed window: {self.first} is after {self.last}")

    @classmethod
    def of(cls, first_day: Day | None, last_day: Day | None) -> "DayWindow":
        """Build a window from dates or ISO date strings."""
        return cls(
            *(None if day is None else as_date(day) for day in (first_day, last_day))
        )

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def widened(self, days_before: int, days_after: int = 0) -> "DayWindow":
        """Return the window extended by the given days; unbounded sides stay unbounded."""
        return DayWindow(
            self.first
            and self.first - min(timedelta(days=days_before), self.first - date.min),
            self.last
            and self.last + min(timedelta(days=days_after), date.max - self.last),
        )

    def whole_months(self) -> "DayWindow":
        """Return the window expanded to full calendar months."""
        first, last = self.first, self.last
        return DayWindow(
            first and first.replace(day=1),
            last and last.replace(day=monthrange(last.year, last.month)[1]),
        )

    def restrict(self, df: DataFrame, day: str) -> DataFrame:
        """Filter to rows with `day` in the window; only a fully unbounded window keeps nulls."""
        if self.first:
            df = df.filter(col(day) >= day_literal(self.first))
        if self.last:
            df = df.filter(col(day) <= day_literal(self.last))
        return df


def convert_timestamps_to_ntz(df: DataFrame) -> DataFrame:
    """Convert every TIMESTAMP column to TIMESTAMP_NTZ in UTC, preserving the instant."""
    ltz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    if not ltz_columns:
        return df
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    micro = lit(timedelta(microseconds=1))
    return df.withColumns(
        {name: epoch + micro * unix_micros(name) for name in ltz_columns}
    )


def local_time(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to local time."""
    return as_column(timestamp) - lit(LOCAL_TIME_BEHIND_UTC)


def local_day(timestamp: Column | str) -> Column:
    """Return the local date of a UTC timestamp."""
    return local_time(timestamp).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return trunc(day, "month").alias("month_start")


def week_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(as_column(day).cast("date"), "week")


def to_month_index(day: Column | str) -> Column:
    """Convert a date to a sequential month index."""
    return year(day) * 12 + month(day) - 1


def from_month_index(index: Column | str) -> Column:
    """Convert an index from `to_month_index` to the first day of that month."""
    return add_months(expr("DATE '0000-01-01'"), as_column(index))


def to_minute_index(timestamp: Column | str) -> Column:
    """Convert a timestamp to a sequential minute index."""
    return (
        (as_column(timestamp) - expr(_EPOCH_SQL)).cast("interval minute").cast("bigint")
    )


def from_minute_index(index: Column | str) -> Column:
    """Convert an index from `to_minute_index` to the start of that minute."""
    return expr(_EPOCH_SQL) + lit(timedelta(minutes=1)) * as_column(index)


def to_microseconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to the exact number of microseconds since 0001-01-01."""
    seconds = (as_column(timestamp) - expr(_EPOCH_SQL)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def from_microseconds(micros: Column) -> Column:
    """Convert a value from `to_microseconds` back to a timestamp."""
    return expr(_EPOCH_SQL) + lit(timedelta(microseconds=1)) * micros
