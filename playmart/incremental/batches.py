"""Split historical events into batches and find the dates that a batch affects.

The lists collected to the driver are bounded by the number of distinct dates, not by the row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from playmart.functions.calendar import month_start


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[dt.date]:
    """Collect the distinct non-null values of a date column in ascending order."""
    return sorted(
        value for (value,) in df.select(date_col).dropna().distinct().collect()
    )


def iter_monthly_batches(events: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """Yield the start date and events of each delivery month, oldest first."""
    for month in collect_distinct_dates(events, month_start("log_day")):
        yield month, events.filter(
            f"log_day BETWEEN DATE '{month}' AND last_day(DATE '{month}')"
        )
