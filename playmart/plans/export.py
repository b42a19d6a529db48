"""Denormalised export of the fact table and its dimension attributes, for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import calendar_fields
from playmart.operators.joins import skew_join
from playmart.plans.star import Star, with_track_key, build_keyed_catalogue, plays
from playmart.warehouse.constraints import filter_valid_rows
from playmart.warehouse.schema import ARTISTS, SONGPLAYS, SONGS, USERS, TableSpec

WIDE_SONGPLAYS = TableSpec(
    "wide_songplays",
    {
        **SONGPLAYS.inputs,
        "title": "string",
        "artist_name": "string",
        "gender": "string",
        "year": "int",
        "month": "int",
        "weekday": "int",
    },
    partition_by=("year", "month"),
)


def denormalise_songplays(star: Star) -> DataFrame:
    """Join matched plays to their dimension attributes, producing exactly one distinct row per songplay.

    Dimension keys are not unique, so each dimension is first reduced to its minimum value per key. Songs and artists
    are joined to the catalogue before matching to avoid extra shuffles of the plays. Time attributes are derived
    from `start_time`, so the time dimension needs no join. Deduplicating plays is left to the writer.
    """
    users, songs, artists = map(star.valid_candidates, (USERS, SONGS, ARTISTS))
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    artist_names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    genders = users.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(
        F.min("gender").alias("gender")
    )
    tracks = skew_join(build_keyed_catalogue(star.songs), titles, ["song_id"], "left")
    tracks = skew_join(tracks, artist_names, ["artist_id"], "left")
    valid_plays = skew_join(
        with_track_key(filter_valid_rows(SONGPLAYS, plays(star.events))),
        genders,
        ["user_id"],
        "left",
    )
    wide_df = skew_join(valid_plays, tracks, ["track_key"])
    return wide_df.withColumns(calendar_fields("start_time")).select(
        *WIDE_SONGPLAYS.columns
    )
