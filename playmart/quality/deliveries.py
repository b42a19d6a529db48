"""Checks for late-arriving, duplicate and missing log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date, weekday
from playmart.operators.joins import union_all
from playmart.operators.sequences import with_previous
from playmart.runtime import materialize
from playmart.warehouse.schema import STAGING_EVENTS

_ITEMS_PER_SLICE = 1 << 16


def summarise_lateness(events: DataFrame) -> DataFrame:
    """Count rows and duplicates by delivery day and days late. A record's earliest copy is treated as the original."""
    first_arrivals = events.groupBy(*STAGING_EVENTS.columns).agg(
        F.min("log_day").alias("log_day")
    )
    arrivals = union_all(
        [
            events.select("log_day", "ts", F.lit(1).alias("delivered")),
            first_arrivals.select("log_day", "ts", F.lit(1).alias("original")),
        ]
    )
    return arrivals.groupBy(
        "log_day", F.datediff("log_day", utc_date("ts")).alias("days_late")
    ).agg(
        F.count("delivered").alias("n_rows"),
        (F.count("delivered") - F.count("original")).alias("n_repeats"),
    )


def check_daily_volume(
    events: DataFrame, lookback_weeks: int = 4, tolerance: float = 1.5
) -> DataFrame:
    """Compare each day's row count with the trailing median for that weekday, from the first delivery to the last.

    The baseline covers the previous `lookback_weeks` weeks and skips days with no delivery, so outages don't lower it.
    """
    daily_counts = materialize(
        events.groupBy("log_day").agg(F.count("*").alias("delivered")), "delivery-days"
    )
    date_range = daily_counts.agg(
        F.sequence(F.unix_date(F.min("log_day")), F.unix_date(F.max("log_day"))).alias(
            "days"
        )
    )
    date_spine = date_range.select(F.explode("days").alias("day")).withColumn(
        "log_day", F.date_from_unix_date("day")
    )
    baseline_window = (
        Window.partitionBy(weekday("log_day"))
        .orderBy("day")
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    daily_volume = date_spine.join(daily_counts, "log_day", "left").select(
        "log_day",
        F.coalesce("delivered", F.lit(0)).alias("n_rows"),
        F.percentile("delivered", 0.5).over(baseline_window).alias("usual_rows"),
    )
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    status = (
        F.when(n_rows == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(n_rows * tolerance < baseline, "low")
        .when(n_rows > baseline * tolerance, "high")
        .otherwise("usual")
    )
    return daily_volume.withColumn("verdict", status)


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of missing item numbers in each session, between 0 and its highest item number."""
    item = F.col("iteminsession")
    session_items = (
        events.filter(F.col("sessionid").isNotNull() & (item >= 0))
        .select("sessionid", item)
        .distinct()
    )
    lagged_items = with_previous(
        session_items, ["sessionid"], ["iteminsession"], _ITEMS_PER_SLICE
    )
    expected_item = F.coalesce(F.col("previous.iteminsession") + 1, F.lit(0))
    return lagged_items.filter(item > expected_item).select(
        "sessionid",
        expected_item.alias("first_missing"),
        (item - 1).alias("last_missing"),
        (item - expected_item).alias("n_missing"),
    )
