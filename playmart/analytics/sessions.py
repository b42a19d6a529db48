"""Session analytics from the event log. Sessions are keyed by (userid, sessionid) and have no length limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import SECOND_MS
from playmart.functions.events import is_play
from playmart.operators.joins import skew_join
from playmart.operators.ranking import with_group_share
from playmart.operators.sequences import steps

SESSION_KEYS = ["userid", "sessionid"]

_EVENT_ORDER = ["ts", "iteminsession", "page"]
_PLAY_ORDER = ["ts", "artist", "song"]


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null session key and timestamp. Duplicates are preserved."""
    return events.select(*SESSION_KEYS, *_EVENT_ORDER).dropna(
        subset=[*SESSION_KEYS, "ts"]
    )


def filter_session_plays(events: DataFrame) -> DataFrame:
    """Return plays with a non-null session key, timestamp, artist and title. Duplicates are preserved."""
    return events.filter(is_play()).select(*SESSION_KEYS, *_PLAY_ORDER).dropna()


def build_track_transitions(events: DataFrame) -> DataFrame:
    """Return each distinct play from `filter_session_plays`, with the session's following play in `next`."""
    return steps(filter_session_plays(events), SESSION_KEYS, _PLAY_ORDER)


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its start and end times, event and play counts, and entry and exit pages."""
    sort_key = F.struct(*_EVENT_ORDER)
    return (
        filter_session_events(events)
        .distinct()
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_events"),
            F.count_if(is_play()).alias("n_plays"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive pages in a session, with each one's share of its source page's total."""
    transitions = (
        steps(
            filter_session_events(events.dropna(subset="page")),
            SESSION_KEYS,
            _EVENT_ORDER,
        )
        .select(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
        .dropna()
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("n_moves"))
    )
    return with_group_share(transitions, transitions, ["from_page"], "n_moves")


def compute_skip_rates(
    events: DataFrame, skip_threshold_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """Compute each track's rate of skips within `skip_threshold_ms`, among plays followed by a later session event."""
    event_times = steps(filter_session_events(events), SESSION_KEYS, ["ts"])
    event_gaps = event_times.select(
        *SESSION_KEYS, "ts", (F.col("next.ts") - F.col("ts")).alias("pause")
    )
    return (
        skew_join(
            filter_session_plays(events).distinct(), event_gaps, [*SESSION_KEYS, "ts"]
        )
        .groupBy("artist", "song")
        .agg(
            F.count("*").alias("n_plays"),
            F.count("pause").alias("n_followed"),
            F.count_if(F.col("pause") < skip_threshold_ms).alias("n_skipped"),
        )
        .withColumn("skip_rate", F.try_divide("n_skipped", "n_followed"))
    )
