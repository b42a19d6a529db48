"""Activity, retention, conversion and concurrency metrics from the event log.

Events are aggregated to one row per user and day or week before any per-user window is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    DAY_MS,
    SECOND_MS,
    month_start,
    utc_date,
    week_start,
)
from playmart.functions.events import is_error, is_play, track_join_keys
from playmart.functions.text import device_kind
from playmart.operators.joins import skew_join, union_all
from playmart.operators.sequences import with_running_total
from playmart.runtime import materialize

# Exceeds the supported date range, but doesn't overflow when converted to milliseconds.
_UNBOUNDED_DURATION_SECONDS = 10**12


def count_active_users(
    events: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return exact active user counts for each date with activity and for each trailing window ending on that date.

    A user is counted only through their most recent active day. Forward-filling each active day until the user's
    next one lets plain sums replace distinct counts.
    """
    max_days = max(window_days)
    user_days = events.select("userid", utc_date("ts").alias("day")).dropna().distinct()
    gap_days = F.datediff(
        F.lead("day").over(Window.partitionBy("userid").orderBy("day")), "day"
    )
    intervals = (
        user_days.withColumn("n_days", F.least(gap_days, F.lit(max_days)))
        .groupBy("day", "n_days")
        .count()
    )
    return (
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1))
        )
        .groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("count"))).alias(
                    f"users_{days}d"
                )
                for days in (1, *window_days)
            )
        )
        .filter(F.col("users_1d").isNotNull())
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each sign-up cohort, starting with its sign-up week."""
    user_weeks = (
        events.dropna(subset="userid")
        .groupBy("userid", week_start(utc_date("ts")).alias("week"))
        .agg(F.min("registration").alias("registration"))
    )
    user_window = Window.partitionBy("userid")
    activity = user_weeks.select(
        "week",
        week_start(utc_date(F.floor(F.min("registration").over(user_window)))).alias(
            "cohort_week"
        ),
        # Flag one row per user so that cohort sizes can be computed in the same pass.
        (F.row_number().over(user_window.orderBy("week")) == 1).alias("is_marked"),
    ).dropna(subset="cohort_week")
    counts = activity.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
    ).agg(F.count("*").alias("n_active"), F.count_if("is_marked").alias("n_marked"))
    return (
        counts.withColumn(
            "cohort_size", F.sum("n_marked").over(Window.partitionBy("cohort_week"))
        )
        .filter(F.col("week_no") >= 0)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
        .drop("n_marked")
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute user counts per upgrade funnel step and the mean days to upgrade, by month of first free play."""
    valid_events = events.dropna(subset=["userid", "ts"])

    def build_next_step(previous_step: DataFrame, page: str) -> DataFrame:
        views = skew_join(
            valid_events.filter(F.col("page") == page).select("userid", "ts"),
            previous_step,
            ["userid"],
        )
        return (
            views.filter("ts >= reached_at")
            .groupBy("userid", "entered_at")
            .agg(F.min("ts").alias("reached_at"))
        )

    free_listeners = (
        valid_events.filter(is_play() & (F.col("level") == "free"))
        .groupBy("userid")
        .agg(F.min("ts").alias("entered_at"), F.min("ts").alias("reached_at"))
    )
    free_listeners = materialize(free_listeners, "free-listeners")
    offer_viewers = materialize(build_next_step(free_listeners, "Upgrade"), "saw-offer")
    funnel_steps = [
        free_listeners,
        offer_viewers,
        build_next_step(offer_viewers, "ConfirmUpgrade"),
    ]
    step = F.col("step")
    elapsed_days = (F.col("reached_at") - F.col("entered_at")) / DAY_MS
    return (
        union_all(
            users.withColumn("step", F.lit(step_no))
            for step_no, users in enumerate(funnel_steps, 1)
        )
        .groupBy(month_start(utc_date("entered_at")).alias("month_start"))
        .agg(
            F.count_if(step == 1).alias("n_listened"),
            F.count_if(step == 2).alias("n_saw_offer"),
            F.count_if(step == 3).alias("n_upgraded"),
            F.avg(F.when(step == 3, elapsed_days)).alias("mean_days"),
        )
    )


def compute_subscriber_movements(events: DataFrame) -> DataFrame:
    """Count end-of-day paying users, users first seen as paying, upgrades and downgrades for each date with activity.

    Each user's latest level of the day is carried forward until they are next seen. Ties resolve to 'paid'.
    """
    is_paid = F.col("level") == "paid"
    daily_status = (
        events.dropna(subset=["userid", "ts"])
        .filter(F.col("level").isin("free", "paid"))
        .groupBy("userid", utc_date("ts").alias("activity_date"))
        .agg(F.max("ts").eqNullSafe(F.max(F.when(is_paid, F.col("ts")))).alias("pays"))
        .withColumn(
            "paid_before",
            F.lag("pays").over(Window.partitionBy("userid").orderBy("activity_date")),
        )
    )
    is_subscriber = F.col("pays")
    was_subscriber = F.col("paid_before")
    movements = daily_status.groupBy(
        "activity_date", F.unix_date("activity_date").alias("day")
    ).agg(
        F.count_if(is_subscriber & was_subscriber.isNull()).alias("n_first_seen"),
        F.count_if(is_subscriber & ~was_subscriber).alias("n_upgraded"),
        F.count_if(~is_subscriber & was_subscriber).alias("n_downgraded"),
    )
    net_change = F.col("n_first_seen") + F.col("n_upgraded") - F.col("n_downgraded")
    return with_running_total(
        movements, [], "day", net_change, "n_paying", slice_width=365
    ).drop("day")


def compute_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute daily peak concurrent plays from staged events, using a running total of starts minus ends."""
    plays = (
        events.filter(is_play())
        .select("userid", "ts", *track_join_keys())
        .filter("ts IS NOT NULL AND seconds > 0")
    )
    end_ts = (
        F.col("ts") + F.least("seconds", F.lit(_UNBOUNDED_DURATION_SECONDS)) * SECOND_MS
    )
    changes = (
        plays.distinct()
        .select(F.posexplode(F.array("ts", end_ts)).alias("is_end", "instant"))
        .groupBy("instant")
        .agg(
            F.count_if(F.col("is_end") == 0).alias("starts"),
            F.sum("is_end").alias("ends"),
        )
    )
    concurrency = with_running_total(
        changes, [], "instant", F.col("starts") - F.col("ends"), "running"
    )
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy(utc_date("instant").alias("play_date"))
        .agg(
            F.sum("starts").alias("n_started"),
            F.max("running").alias("peak"),
            F.min(F.struct(-F.col("running"), "instant"))["instant"].alias("peak_ts"),
        )
    )


def compute_device_usage(events: DataFrame) -> DataFrame:
    """Count events, plays, errors and distinct users by device type and subscription level."""
    return events.groupBy(device_kind("useragent").alias("device"), "level").agg(
        F.count("*").alias("n_events"),
        F.count_if(is_play()).alias("n_plays"),
        F.count_if(is_error()).alias("n_errors"),
        F.count_distinct("userid").alias("n_users"),
    )
