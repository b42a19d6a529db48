"""Song and artist popularity reports. Each function takes songplay fact rows, either stored or derived on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import month_start, week_start
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_k, with_group_share
from playmart.runtime import materialize


def build_weekly_chart(songplays: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's `top_n` songs by play count, with listener counts and the previous week's chart rank."""
    weekly_counts = (
        songplays.dropna(subset="song_id")
        .groupBy(week_start("start_time").alias("week_start"), "song_id")
        .agg(
            F.count("*").alias("n_plays"), F.count_distinct("user_id").alias("n_users")
        )
    )
    chart = top_k(weekly_counts, ["week_start"], [F.desc("n_plays"), "song_id"], top_n)
    previous_week_window = (
        Window.partitionBy("song_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_rank = F.first("place").over(previous_week_window).alias("previous_place")
    return chart.select(
        "week_start", "place", "song_id", "n_plays", "n_users", previous_rank
    )


def rank_artists_by_location(songplays: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` artists by play count per listener location, with their share of that location's plays."""
    counts = (
        songplays.dropna(subset=["location", "artist_id"])
        .groupBy("location", "artist_id")
        .agg(F.count("*").alias("n_plays"))
    )
    ranked = top_k(counts, ["location"], [F.desc("n_plays"), "artist_id"], top_n)
    return with_group_share(
        ranked.select("location", "place", "artist_id", "n_plays"),
        counts,
        ["location"],
        "n_plays",
    )


def count_plays_by_release_decade(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays by level and release decade, using each song's earliest known year. Year 0 means unknown."""
    min_year = F.min("year")
    decades = (
        songs.filter(F.col("year") > 0)
        .groupBy("song_id")
        .agg((min_year - min_year % 10).alias("decade"))
    )
    counts = (
        skew_join(
            songplays.groupBy("song_id", "level").count(), decades, ["song_id"], "left"
        )
        .groupBy("level", "decade")
        .agg(F.sum("count").alias("n_plays"))
    )
    return counts.withColumn(
        "share", F.col("n_plays") / F.sum("n_plays").over(Window.partitionBy("level"))
    )


def compute_monthly_artist_shares(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's monthly plays, listening time and share of total time, using each song's max duration."""
    per_song = (
        songplays.dropna(subset=["song_id", "artist_id"])
        .groupBy(month_start("start_time").alias("month_start"), "artist_id", "song_id")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if(F.col("level") == "paid").alias("n_paid"),
        )
    )
    durations = songs.groupBy("song_id").agg(
        F.max("duration").cast("bigint").alias("duration")
    )
    per_artist = (
        skew_join(per_song, durations, ["song_id"])
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            F.sum("n_paid").alias("n_paid"),
            F.sum(F.col("n_plays") * F.col("duration")).alias("seconds"),
        )
    )
    per_artist = materialize(per_artist, "artist-months")
    return with_group_share(per_artist, per_artist, ["month_start"], "seconds")


def count_plays_by_artist_origin(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Count plays, artists and listeners by artist origin, using each artist's minimum (latitude, longitude) pair."""
    origins = (
        artists.dropna(subset=["latitude", "longitude"])
        .groupBy("artist_id")
        .agg(F.min(F.struct("latitude", "longitude")).alias("origin"))
    )
    return (
        skew_join(
            songplays.groupBy("artist_id", "user_id").count(),
            origins,
            ["artist_id"],
            "left",
        )
        .groupBy("origin.latitude", "origin.longitude")
        .agg(
            F.sum("count").alias("n_plays"),
            F.count_distinct("artist_id").alias("n_artists"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
