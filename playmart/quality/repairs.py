"""Suggest repairs for user IDs and timestamps, which the fact table requires, from other events in the same session.

No data is modified. Sessions are aggregated before joining, so long sessions don't cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.functions.numbers import floor_div
from playmart.operators.joins import skew_join
from playmart.runtime import materialize

_SESSION_ITEM_KEYS = ["userid", "sessionid", "iteminsession"]


def infer_missing_users(events_df: DataFrame) -> DataFrame:
    """Return distinct events with a null user ID, proposing the session's user if the session has exactly one."""
    session_users_df = (
        events_df.dropna(subset=["sessionid", "userid"])
        .groupBy("sessionid")
        .agg(
            F.min("userid").alias("owner"),
            (F.min("userid") == F.max("userid")).alias("is_sole"),
        )
    )
    anonymous_df = (
        events_df.filter(F.isnull("userid"))
        .select("sessionid", "iteminsession", "ts", "page", "auth")
        .distinct()
    )
    has_single_user = F.col("is_sole")
    return skew_join(anonymous_df, session_users_df, ["sessionid"], "left").select(
        *anonymous_df.columns,
        F.when(has_single_user, F.col("owner")).alias("proposed_userid"),
        F.when(has_single_user, "sole_user")
        .when(~has_single_user, "several_users")
        .otherwise("no_user")
        .alias("basis"),
    )


def interpolate_event_times(
    events_df: DataFrame, max_days_late: int = 365
) -> DataFrame:
    """Return distinct events with an invalid timestamp, proposing the midpoint of the adjacent session items' times.

    A timestamp is 'missing' if null, 'ahead' if it falls after the event's delivery date, or 'reset' if it is more
    than `max_days_late` days before that date. Invalid timestamps are never used for interpolation.
    """
    days_late = F.datediff("log_day", utc_date("ts"))
    fault = (
        F.when(F.isnull("ts"), "missing")
        .when(days_late < 0, "ahead")
        .when(days_late > max_days_late, "reset")
    )
    flagged_df = events_df.select(*_SESSION_ITEM_KEYS, "ts", fault.alias("fault"))
    # Materialize so Spark knows how small this side is and can avoid shuffling all other events to find neighbours.
    invalid_df = materialize(
        flagged_df.dropna(subset="fault").distinct(), "suspect-times"
    )

    item_index = F.col("iteminsession").cast("bigint")
    neighbour_keys_df = (
        invalid_df.select(_SESSION_ITEM_KEYS)
        .distinct()
        .withColumn("neighbour", F.explode(F.array(item_index - 1, item_index + 1)))
    )
    valid_df = flagged_df.filter(F.isnull("fault")).select(
        "userid", "sessionid", item_index.alias("neighbour"), "ts"
    )
    interpolated_df = (
        skew_join(valid_df, neighbour_keys_df, ["userid", "sessionid", "neighbour"])
        .groupBy(_SESSION_ITEM_KEYS)
        .agg(floor_div(F.min("ts") + F.max("ts"), 2).alias("proposed_ts"))
    )
    return skew_join(invalid_df, interpolated_df, _SESSION_ITEM_KEYS, "left")
