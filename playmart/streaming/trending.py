"""Top artists by play count over 24-hour windows that slide every six hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    DAY_MS,
    HOUR_MS,
    to_second,
    utc_date,
    week_start_sql,
    week_start,
)
from playmart.functions.events import select_complete_plays
from playmart.functions.numbers import floor_div
from playmart.operators.joins import prefilter_match_candidates, union_all
from playmart.operators.ranking import top_k
from playmart.streaming.runner import StreamJob
from playmart.warehouse import Table, TableSpec, Warehouse

SLIDE_MS = 6 * HOUR_MS
TREND_FIELDS = ["page", "userid", "ts", "artist", "song"]

# Full play history, used to deduplicate redelivered plays however late they arrive.
SEEN_PLAYS = TableSpec(
    "seen_plays",
    {"userid": "bigint", "ts": "bigint", "artist": "string", "song": "string"},
).split_by_date("play_week", week_start_sql("ts"))
TRENDING_ARTISTS = TableSpec(
    "trending_artists",
    {
        "window_start": "timestamp_ntz",
        "place": "int",
        "artist": "string",
        "n_plays": "bigint",
    },
)


def track_trends(warehouse: Warehouse, events_df: DataFrame, k: int = 10) -> StreamJob:
    """Build a job that maintains the top `k` artists per window.

    Counts never decrease, so an artist can enter a ranking only through a new play. Each batch therefore recomputes
    counts only for the affected artists and days, and merges them with the stored rankings.
    """

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        plays_table = warehouse.table(SEEN_PLAYS)
        plays_table.append_new(batch_df, batch_label)
        counts_df = _count_plays_per_window(
            _plays_in_affected_windows(plays_table, plays_table.read_files(batch_label))
        )
        # A window with no new plays may get a partial count, which is too low to change its ranking.
        candidates_df = (
            union_all([counts_df, warehouse.table(TRENDING_ARTISTS).read()])
            .groupBy("window_start", "artist")
            .agg(F.greatest(F.sum("count"), F.max("n_plays")).alias("n_plays"))
        )
        warehouse.replace(
            TRENDING_ARTISTS,
            top_k(candidates_df, ["window_start"], [F.desc("n_plays"), "artist"], k),
        )

    return StreamJob(
        warehouse.table(TRENDING_ARTISTS),
        "track_trends",
        select_complete_plays(events_df),
        apply_batch,
    )


def _plays_in_affected_windows(
    plays_table: Table, new_plays_df: DataFrame
) -> DataFrame:
    """Return a superset of the stored plays that share an artist and a window with a new play."""
    day = utc_date("ts")
    artist_days_df = new_plays_df.select("artist", day.alias("day")).distinct()
    keys_df = artist_days_df.withColumn(
        "day", F.explode(F.array(*(F.date_add("day", offset) for offset in (-1, 0, 1))))
    )
    keys_per_week = dict(keys_df.groupBy(week_start("day")).count().collect())
    return prefilter_match_candidates(
        plays_table.read_partitions(keys_per_week).withColumn("day", day),
        keys_df,
        sum(keys_per_week.values()),
    )


def _count_plays_per_window(plays_df: DataFrame) -> DataFrame:
    """Pre-aggregate plays by artist and six-hour bucket, then explode each count into its four sliding windows."""
    bucket_counts_df = plays_df.groupBy(
        (floor_div("ts", SLIDE_MS) * SLIDE_MS).alias("slot"), "artist"
    ).count()
    window_starts = F.sequence(
        F.col("slot") - DAY_MS + SLIDE_MS, "slot", F.lit(SLIDE_MS)
    )
    windowed_df = bucket_counts_df.withColumn("start", F.explode(window_starts))
    return windowed_df.select(
        to_second("start").alias("window_start"), "artist", "count"
    )
