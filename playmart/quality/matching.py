"""Reports on plays dropped or duplicated by the catalogue join, and on alternative match rules.

Plays are pre-aggregated by track before joining to the catalogue, reducing each hot key to a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.events import is_play, track_join_keys
from playmart.functions.numbers import floor_div, round_whole
from playmart.functions.text import normalise
from playmart.operators.joins import skew_join
from playmart.operators.similarity import edit_distance_join
from playmart.plans.star import (
    TRACK_COLUMNS,
    build_catalogue,
    distinct_catalogue_tracks,
    plays,
)
from playmart.runtime import materialize
from playmart.warehouse.constraints import filter_valid_rows
from playmart.warehouse.schema import SONGPLAYS, TableSpec

COMPLETE_SONGPLAYS = TableSpec(
    "complete_songplays",
    {**SONGPLAYS.inputs, "matched": "boolean"},
    bucket_by="user_id",
)

MATCH_RULES = ("exact", "whole_seconds", "within_2s", "any_length")

_TRACK_NAME_COLUMNS = ["artist", "song"]


def reconcile_events(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count staged events per delivery day by outcome: loaded into the fact table, or the first exclusion reason."""
    event_counts = events.groupBy(
        "log_day",
        *track_join_keys(),
        F.coalesce(is_play(), F.lit(False)).alias("is_play"),
        (F.isnull("ts") | F.isnull("userid")).alias("is_invalid"),
    ).count()
    catalogue = distinct_catalogue_tracks(songs).withColumn("is_known", F.lit(True))
    outcome = (
        F.when(~F.col("is_play"), "other_page")
        .when(F.isnull("artist") | F.isnull("song") | F.isnull("seconds"), "incomplete")
        .when(F.isnull("is_known"), "unmatched")
        .when(F.col("is_invalid"), "rejected")
        .otherwise("loaded")
    )
    outcome_counts = [
        total("count", where=F.col("outcome") == name).alias(f"n_{name}")
        for name in ("other_page", "incomplete", "unmatched", "rejected", "loaded")
    ]
    return (
        skew_join(event_counts, catalogue, TRACK_COLUMNS, "left")
        .withColumn("outcome", outcome)
        .groupBy("log_day")
        .agg(F.sum("count").alias("n_events"), *outcome_counts)
        .withColumn(
            "loaded_share",
            F.try_divide("n_loaded", F.col("n_events") - F.col("n_other_page")),
        )
    )


def summarise_unmatched_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played tracks that match no staged song, with play and user counts and the mismatched join key."""
    catalogue = build_catalogue(songs)
    play_events = (
        events.filter(is_play())
        .select(*track_join_keys(), "userid")
        .dropna(subset=TRACK_COLUMNS)
    )
    play_counts = play_events.groupBy(*TRACK_COLUMNS).agg(
        F.count("*").alias("n_events"), F.count_distinct("userid").alias("n_users")
    )
    unmatched = skew_join(
        play_counts, distinct_catalogue_tracks(songs), TRACK_COLUMNS, "left_anti"
    )
    for join_keys, flag in (
        (_TRACK_NAME_COLUMNS, "knows_title"),
        (["artist"], "knows_artist"),
    ):
        unmatched = skew_join(
            unmatched,
            catalogue.select(*join_keys).distinct().withColumn(flag, F.lit(True)),
            join_keys,
            "left",
        )
    reason = (
        F.when(F.col("knows_title"), "duration")
        .when(F.col("knows_artist"), "title")
        .otherwise("artist")
    )
    return unmatched.select(
        *TRACK_COLUMNS, "n_events", "n_users", reason.alias("reason")
    )


def find_ambiguous_tracks(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return tracks with multiple song ids, and their play counts. Each such play fans out to multiple fact rows."""
    ambiguous_tracks = (
        build_catalogue(songs)
        .dropna(subset=[*TRACK_COLUMNS, "song_id"])
        .groupBy(*TRACK_COLUMNS)
        .agg(
            F.count_distinct("song_id").alias("n_song_ids"),
            F.min("song_id").alias("first_song_id"),
            F.max("song_id").alias("last_song_id"),
        )
        .filter(F.col("n_song_ids") > 1)
    )
    play_counts = (
        plays(events).groupBy(*TRACK_COLUMNS).agg(F.count("*").alias("n_events"))
    )
    report = ambiguous_tracks.join(play_counts, TRACK_COLUMNS, "left").fillna(
        {"n_events": 0}
    )
    return report.withColumnsRenamed({"artist": "artist_name", "song": "title"})


def compare_match_rules(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count matched and ambiguous plays under each of `MATCH_RULES`. Input durations must be unrounded."""
    play_counts = materialize(
        events.filter(is_play()).groupBy(*_TRACK_NAME_COLUMNS, "length").count(),
        "played-lengths",
    )
    catalogue = songs.filter(F.col("song_id").isNotNull()).select(
        F.col("artist_name").alias("artist"),
        F.col("title").alias("song"),
        F.col("duration").alias("length"),
        "song_id",
    )
    seconds = round_whole("length").alias("seconds")
    # One song lookup table per rule. Every column except song_id is a join key.
    lookups = {
        "exact": catalogue,
        "whole_seconds": catalogue.select(*_TRACK_NAME_COLUMNS, seconds, "song_id"),
        "within_2s": _join_within_tolerance(play_counts, catalogue, 2),
        "any_length": catalogue.select(*_TRACK_NAME_COLUMNS, "song_id"),
    }
    match_counts = play_counts.select("*", seconds)
    for rule in MATCH_RULES:
        join_keys = [name for name in lookups[rule].columns if name != "song_id"]
        match_counts = skew_join(
            match_counts,
            lookups[rule]
            .groupBy(*join_keys)
            .agg(F.count_distinct("song_id").alias(rule)),
            join_keys,
            "left",
        )
    return match_counts.agg(
        F.array(*map(_match_rule_totals, MATCH_RULES)).alias("rules")
    ).select(F.inline("rules"))


def _join_within_tolerance(
    played_tracks: DataFrame, catalogue: DataFrame, tolerance: int
) -> DataFrame:
    """Join played tracks to songs with the same artist and title and a duration within `tolerance` seconds."""
    # Widen the radius, since a difference just above the tolerance can be rounded down to it.
    radius = tolerance + 1
    binned_songs = catalogue.distinct().withColumn(
        "band", _explode_nearby_bins(F.floor("length"), radius)
    )
    binned_plays = played_tracks.withColumn(
        "band", _duration_bin(F.floor("length"), radius)
    )
    pairs = skew_join(
        binned_plays,
        binned_songs.withColumnRenamed("length", "duration"),
        [*_TRACK_NAME_COLUMNS, "band"],
    )
    return pairs.filter(F.abs(F.col("length") - F.col("duration")) <= tolerance).select(
        *_TRACK_NAME_COLUMNS, "length", "song_id"
    )


def _duration_bin(seconds: Column, radius: int) -> Column:
    """Bin a duration so that a range join within `radius` seconds can run as an equi-join."""
    return floor_div(seconds, 2 * radius + 1)


def _explode_nearby_bins(seconds: Column, radius: int) -> Column:
    """Explode a duration into one row per bin within `radius` seconds (at most two bins)."""
    return F.explode(
        F.sequence(
            _duration_bin(seconds - radius, radius),
            _duration_bin(seconds + radius, radius),
        )
    )


def _match_rule_totals(rule: str) -> Column:
    n_songs = F.col(rule)
    return F.struct(
        F.lit(rule).alias("match_rule"),
        total("count").alias("n_events"),
        total("count", where=n_songs > 0).alias("n_matched"),
        total("count", where=n_songs > 1).alias("n_ambiguous"),
        total(F.col("count") * n_songs).alias("n_pairs"),
    )


def complete_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the fact rows plus the unmatched plays, which have null ids and `matched` set to false."""
    catalogue = build_catalogue(songs).withColumn("matched", F.lit(True))
    joined = skew_join(
        filter_valid_rows(SONGPLAYS, plays(events)), catalogue, TRACK_COLUMNS, "left"
    )
    return (
        joined.fillna({"matched": False}).select(*COMPLETE_SONGPLAYS.columns).distinct()
    )


def find_fuzzy_matches(
    events: DataFrame, songs: DataFrame, max_edits: int = 2, max_seconds: int = 2
) -> DataFrame:
    """Return the closest staged song for each unmatched track, ignoring case and leading or trailing spaces.

    The artist must match, the title must be within `max_edits` edits and the duration within `max_seconds`.
    Candidates are ranked by title edit distance, then duration difference, then lowest song id.
    """
    catalogue = build_catalogue(songs)
    played_tracks = plays(events).select(*TRACK_COLUMNS).dropna().distinct()
    unmatched = skew_join(
        played_tracks, distinct_catalogue_tracks(songs), TRACK_COLUMNS, "left_anti"
    )

    seconds = F.col("seconds")
    artist_key = normalise("artist").alias("artist_key")
    binned_tracks = unmatched.select(
        *TRACK_COLUMNS,
        artist_key,
        normalise("song").alias("played_title"),
        _duration_bin(seconds, max_seconds).alias("band"),
    )
    binned_songs = (
        catalogue.dropna(subset=[*TRACK_COLUMNS, "song_id"])
        .groupBy(artist_key, normalise("song").alias("title"), "seconds")
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("band", _explode_nearby_bins(seconds, max_seconds))
        .withColumnRenamed("seconds", "duration")
    )
    pairs = edit_distance_join(
        binned_tracks,
        binned_songs,
        ["artist_key", "band"],
        "played_title",
        "title",
        max_edits,
    )
    duration_diff = F.abs(seconds - F.col("duration")).cast("int")
    sort_key = F.struct(
        F.col("distance").alias("title_distance"),
        duration_diff.alias("seconds_apart"),
        "song_id",
    )
    best_matches = (
        pairs.filter(duration_diff <= max_seconds)
        .groupBy(*TRACK_COLUMNS)
        .agg(F.min(sort_key).alias("best"))
    )
    return best_matches.select(
        *TRACK_COLUMNS, "best.song_id", "best.title_distance", "best.seconds_apart"
    )
