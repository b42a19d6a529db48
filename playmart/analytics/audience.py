"""Audience metrics. Each function takes songplay fact rows, either stored or derived on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import most_frequent, distinct_sketch, total
from playmart.functions.calendar import month_start, weekday
from playmart.runtime import literal_rows
from playmart.warehouse import TableSpec

LISTENER_SKETCHES = TableSpec(
    "listener_sketches",
    {
        "artist_id": "string",
        "play_date": "date",
        "n_plays": "bigint",
        "listeners": "binary",
        "month_start": "date",
    },
    partition_by=("month_start",),
)


def count_plays_by_hour_of_week(songplays: DataFrame) -> DataFrame:
    """Count plays and distinct listeners for each of the 168 hours of the week, zero-filling hours without plays."""
    counts = songplays.groupBy(
        weekday("start_time").alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(
        F.count("*").alias("n_plays"),
        F.count_if(F.col("level") == "free").alias("n_free"),
        F.count_if(F.col("level") == "paid").alias("n_paid"),
        F.count_distinct("user_id").alias("n_users"),
    )
    weekday_hours = [(day, hour) for day in range(7) for hour in range(24)]
    hour_spine = literal_rows(
        songplays.sparkSession, weekday_hours, weekday="int", hour="int"
    )
    return hour_spine.join(counts, ["weekday", "hour"], "left").fillna(0)


def rollup(songplays: DataFrame) -> DataFrame:
    """Roll up exact play, listener and song counts by year, month and level.

    `depth` is the number of columns that a row is grouped by.
    """
    dims = ["year", "month", "level"]
    dated_plays = songplays.withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )
    # A rollup with two distinct counts expands each row 12x, so pre-aggregate by user and by song first.
    pre_agg = dated_plays.groupingSets(
        [[*dims, "user_id"], [*dims, "song_id"]], *dims, "user_id", "song_id"
    ).count()
    totals = pre_agg.rollup(*dims).agg(
        (len(dims) - F.bit_count(F.grouping_id())).alias("depth"),
        total("count", where=F.col("user_id").isNotNull()).alias("n_plays"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("song_id").alias("n_songs"),
    )
    return totals.select("depth", *dims, "n_plays", "n_users", "n_songs")


def build_listener_profiles(songplays: DataFrame) -> DataFrame:
    """Return each listener's play, song, artist and active day counts, first and last play times, and top artist."""
    dims = ["song_id", "artist_id", "play_date"]
    # Each dimension has its own grouping set, in which the other dimensions are null.
    counts = (
        songplays.withColumn("play_date", F.col("start_time").cast("date"))
        .groupingSets([["user_id", dim] for dim in dims], "user_id", *dims)
        .agg(
            F.count("*").alias("n_plays"),
            F.min("start_time").alias("first"),
            F.max("start_time").alias("last"),
        )
    )
    return counts.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(
        total("n_plays", where=F.col("play_date").isNotNull()).alias("n_plays"),
        F.count("song_id").alias("n_songs"),
        F.count("artist_id").alias("n_artists"),
        F.count("play_date").alias("n_days"),
        F.min("first").alias("first_play"),
        F.max("last").alias("last_play"),
        most_frequent("artist_id", "n_plays").alias("top_artist_id"),
    )


def build_daily_listener_sketches(songplays: DataFrame) -> DataFrame:
    """Return the play count and a HyperLogLog listener sketch per artist and day. Sketches merge across any days."""
    return (
        songplays.dropna(subset="artist_id")
        .groupBy("artist_id", F.col("start_time").cast("date").alias("play_date"))
        .agg(
            F.count("*").alias("n_plays"), distinct_sketch("user_id").alias("listeners")
        )
        .withColumn("month_start", month_start("play_date"))
    )


def estimate_listeners(sketches: DataFrame) -> DataFrame:
    """Return plays and estimated distinct listeners per artist and month. A null month marks the all-time total."""
    grouped = sketches.groupingSets(
        [["artist_id", "month_start"], ["artist_id"]], "artist_id", "month_start"
    )
    listener_estimate = F.hll_sketch_estimate(F.hll_union_agg("listeners"))
    return grouped.agg(
        F.sum("n_plays").alias("n_plays"), listener_estimate.alias("listeners")
    )
