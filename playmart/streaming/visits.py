"""Sessionize each user's events into visits, split by inactivity gaps of more than 30 minutes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import MINUTE_MS, week_start_sql
from playmart.functions.events import is_play
from playmart.functions.numbers import floor_div
from playmart.runtime import cached
from playmart.streaming.runner import StreamJob
from playmart.warehouse import TableSpec, Warehouse
from playmart.warehouse.ledger import Ledger
from playmart.warehouse.revisions import PartitionRewriter

IDLE_TIMEOUT_MS = 30 * MINUTE_MS
VISIT_FIELDS = ["userid", "ts", "page"]

VISITS = TableSpec(
    "visits",
    dict.fromkeys(["userid", "first_ts", "last_ts", "n_events", "n_plays"], "bigint"),
).split_by_date("end_week", week_start_sql("last_ts"))


def track_visits(warehouse: Warehouse, events_df: DataFrame) -> StreamJob:
    """Build a job that maintains the visits table. A late event may extend an existing visit or merge two visits."""

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        rewriter = PartitionRewriter(warehouse.table(VISITS))
        range_ledger = Ledger(rewriter.table.ledger.folder / "weeks")
        stored_ranges = range_ledger.latest() or _partition_time_ranges(
            rewriter.table.read()
        )
        with cached(_preaggregate_spans(batch_df)) as new_spans_df:
            affected_weeks = _find_affected_weeks(
                stored_ranges, _partition_time_ranges(VISITS.with_derived(new_spans_df))
            )
            rewriter.revise(
                _merge_visits(
                    rewriter.table.read_partitions(affected_weeks), new_spans_df
                ),
                affected_weeks,
                batch_label,
            )
        unchanged_ranges = {
            week: bounds
            for week, bounds in stored_ranges.items()
            if dt.date.fromisoformat(week) not in affected_weeks
        }
        range_ledger.record_next(
            **unchanged_ranges,
            **_partition_time_ranges(rewriter.table.read_partitions(affected_weeks)),
        )

    return StreamJob(
        warehouse.table(VISITS),
        "track_visits",
        events_df.dropna(subset=["userid", "ts"]),
        apply_batch,
    )


def _partition_time_ranges(visits_df: DataFrame) -> dict[str, list[int]]:
    """Return each weekly partition's min and max timestamps, which the job saves to avoid a table scan per batch."""
    rows = (
        visits_df.groupBy("end_week").agg(F.min("first_ts"), F.max("last_ts")).collect()
    )
    return {week.isoformat(): bounds for week, *bounds in rows}


def _find_affected_weeks(
    stored_ranges: dict[str, list[int]], new_ranges: dict[str, list[int]]
) -> set[dt.date]:
    """Return the weekly partitions that may receive new visits or contain visits that the new events may extend."""
    overlapping_weeks = {
        week
        for week, (min_ts, max_ts) in stored_ranges.items()
        if any(
            start - IDLE_TIMEOUT_MS <= max_ts and min_ts <= end + IDLE_TIMEOUT_MS
            for start, end in new_ranges.values()
        )
    }
    return set(map(dt.date.fromisoformat, overlapping_weeks | new_ranges.keys()))


def _merge_visits(visits_df: DataFrame, new_spans_df: DataFrame) -> DataFrame:
    """Merge new spans into existing visits, sorting and re-sessionizing only the affected users' visits."""
    visits_df = visits_df.select(*VISITS.inputs)
    affected_users_df = new_spans_df.select("userid").distinct()
    merged_df = _merge_spans(
        visits_df.join(affected_users_df, "userid", "left_semi").unionByName(
            new_spans_df
        )
    )
    return visits_df.join(affected_users_df, "userid", "left_anti").unionByName(
        merged_df.drop("visit_no")
    )


def _preaggregate_spans(events_df: DataFrame) -> DataFrame:
    """Aggregate events into one span per user and time bucket, using the idle timeout as the bucket size.

    Events in one bucket always belong to the same visit, so even the busiest user has at most 48 spans per day.
    """
    spans_df = events_df.groupBy(
        "userid", floor_div("ts", IDLE_TIMEOUT_MS).alias("slot")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("n_plays"),
    )
    return spans_df.drop("slot")


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each user's spans that overlap or are separated by no more than the idle timeout."""
    user_window = Window.partitionBy("userid").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "after_pause", F.col("first_ts") - prev_max_ts > IDLE_TIMEOUT_MS
        )
        .withColumn("visit_no", F.count_if("after_pause").over(user_window))
        .groupBy("userid", "visit_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_events").alias("n_events"),
            F.sum("n_plays").alias("n_plays"),
        )
    )
