"""UTC calendar arithmetic on epoch milliseconds.

These functions avoid Spark's time-zone-aware TIMESTAMP type, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import as_column, floor_div, truncating_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOURS_PER_WEEK = 7 * 24

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def midnight_ms(day: dt.date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - dt.date(1970, 1, 1)).days * DAY_MS


def to_second(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, truncated toward zero to seconds: -1500 is 1969-12-31 23:59:59."""
    seconds = truncating_div(epoch_ms, SECOND_MS)
    return F.expr(_EPOCH) + seconds * F.expr("INTERVAL '1' SECOND")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def period_start(epoch_ms: Column | str, period_ms: int) -> Column:
    """Return the start timestamp of the fixed-length period containing `epoch_ms`."""
    return to_second(floor_div(epoch_ms, period_ms) * period_ms)


def utc_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def hour_of_day(epoch_ms: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return F.pmod(floor_div(epoch_ms, HOUR_MS), F.lit(24)).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def week_start_sql(epoch_ms: str) -> str:
    """Build SQL for the Monday of the week containing `epoch_ms`, for use in a derived column definition."""
    return f"trunc(date_from_unix_date(CAST(floor(({epoch_ms}) / {DAY_MS}) AS int)), 'week')"


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension attributes. The week is the ISO week, but the year is the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }
