"""Streaming hourly activity counts, with late-arriving events routed to a separate table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import HOUR_MS, period_start, utc_date
from playmart.functions.events import is_error, is_play
from playmart.sources.dataset import SCHEMAS
from playmart.streaming.runner import StreamJob
from playmart.warehouse import TableSpec, Warehouse

GRACE_DAYS = 2

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(["n_events", "n_plays", "n_errors", "n_late"], "bigint"),
    },
    primary_key="hour_start",
)
LATE_EVENTS = TableSpec("late_events", SCHEMAS["log_events"])


def _is_late() -> Column:
    """Flag events delivered after the grace period. Unlike a watermark, this is independent of arrival order."""
    return F.datediff("log_day", utc_date("ts")) > GRACE_DAYS


def count_hours(warehouse: Warehouse, events_df: DataFrame) -> StreamJob:
    """Build a job that maintains hourly counts. At one row per hour, they fit in Spark's state store."""
    is_on_time = ~_is_late()
    counts_df = (
        events_df.dropna(subset="ts")
        .groupBy(period_start("ts", HOUR_MS).alias("hour_start"))
        .agg(
            F.count_if(is_on_time).alias("n_events"),
            F.count_if(is_on_time & is_play()).alias("n_plays"),
            F.count_if(is_on_time & is_error()).alias("n_errors"),
            F.count_if(~is_on_time).alias("n_late"),
        )
    )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.replace(HOURLY_ACTIVITY, batch_df)

    table = warehouse.table(HOURLY_ACTIVITY)
    return StreamJob(
        table,
        "count_hours",
        counts_df,
        apply_batch,
        output_mode="complete",
        state_partitions=4,
    )


def set_aside_late(warehouse: Warehouse, events_df: DataFrame) -> StreamJob:
    """Build a job that appends late-arriving events to `late_events`."""

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.table(LATE_EVENTS).append_once(batch_df, batch_label)

    return StreamJob(
        warehouse.table(LATE_EVENTS),
        "set_aside_late",
        events_df.filter(_is_late()),
        apply_batch,
    )
