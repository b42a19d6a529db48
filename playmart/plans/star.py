"""Transformations that derive the fact table and the four dimensions from staged events and songs.

Deduplication compares entire rows, so a key with conflicting attributes keeps one row per version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import calendar_fields, to_second
from playmart.functions.events import is_play, track_join_keys
from playmart.functions.text import digest
from playmart.operators.joins import prefilter_match_candidates, skew_join
from playmart.runtime import materialize
from playmart.sources.dataset import Dataset
from playmart.warehouse import TableSpec, Warehouse
from playmart.warehouse.constraints import filter_valid_rows, find_not_null_violations
from playmart.warehouse.schema import (
    ARTISTS,
    QUARANTINE_TABLES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)

# Join keys for exact matching of plays to catalogue records. Durations are in whole seconds.
TRACK_COLUMNS = ["artist", "song", "seconds"]

# Source event columns for the fact table.
PLAY_FIELDS = [
    "page",
    "artist",
    "song",
    "length",
    "ts",
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
]
# Source event columns for the user dimension, in the dimension's column order.
USER_FIELDS = ["userid", "firstname", "lastname", "gender", "level"]
# Source event columns for the time dimension and its quarantine table.
TIME_FIELDS = ["ts", "userid", "sessionid", "iteminsession", "page"]


def plays(events: DataFrame) -> DataFrame:
    """Select the track join keys and event-derived fact columns from play events."""
    return events.filter(is_play()).select(
        *track_join_keys(),
        to_second("ts").alias("start_time"),
        F.col("userid").cast("string").alias("user_id"),
        "level",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def with_track_key(df: DataFrame) -> DataFrame:
    """Replace `TRACK_COLUMNS` with the hashed `track_key`, which costs less than half as much to shuffle."""
    return df.withColumn("track_key", _track_key()).drop(*TRACK_COLUMNS)


def build_catalogue(songs: DataFrame) -> DataFrame:
    """Return the distinct tracks in staged songs with their ids. A track may have multiple ids."""
    return _select_catalogue_tracks(songs).distinct()


def build_keyed_catalogue(songs: DataFrame) -> DataFrame:
    """Return the catalogue keyed by `track_key`, excluding tracks with null join keys, which never match."""
    return with_track_key(
        _select_catalogue_tracks(songs).dropna(subset=TRACK_COLUMNS)
    ).distinct()


def _track_key() -> Column:
    """Return a hash of the track columns, or empty bytes if any is null.

    The artist is length-prefixed to keep the boundary between artist and title unambiguous.
    """
    hash_input = F.concat_ws(":", "seconds", F.octet_length("artist"), "artist", "song")
    is_complete = F.isnotnull("artist") & F.isnotnull("song") & F.isnotnull("seconds")
    return F.coalesce(F.when(is_complete, digest(hash_input)), F.lit(b""))


def _select_catalogue_tracks(songs: DataFrame) -> DataFrame:
    return songs.select(
        F.col("artist_name").alias("artist"),
        F.col("title").alias("song"),
        F.col("duration").cast("bigint").alias("seconds"),
        "song_id",
        "artist_id",
    )


def distinct_catalogue_tracks(songs: DataFrame) -> DataFrame:
    """Return the distinct tracks in staged songs, without ids."""
    return build_catalogue(songs).select(*TRACK_COLUMNS).distinct()


def filter_plays_by_match(
    events: DataFrame, songs: DataFrame, matched: bool
) -> DataFrame:
    """Return the staged plays that match a staged song, or the unmatched plays if `matched` is false.

    The input schema is preserved. Distinct tracks are joined first so that other plays can be filtered during the scan.
    """
    keyed_plays = events.filter(is_play()).withColumn(
        "seconds", F.col("length").cast("bigint")
    )
    keyed_plays = keyed_plays.withColumn("track_key", _track_key())
    play_keys = keyed_plays.select("track_key").distinct()
    catalogue_keys = build_keyed_catalogue(songs).select("track_key").distinct()
    filter_keys = materialize(
        play_keys.join(
            catalogue_keys, "track_key", "left_semi" if matched else "left_anti"
        ),
        "chosen-tracks",
    )
    filtered_plays = skew_join(
        prefilter_match_candidates(keyed_plays, filter_keys, filter_keys.count()),
        filter_keys,
        ["track_key"],
        "left_semi",
    )
    return filtered_plays.select(events.columns)


def user_columns() -> list[Column]:
    """Return the event columns aliased to the user dimension's schema."""
    return [
        F.col(source_col).alias(target_col)
        for source_col, target_col in zip(USER_FIELDS, USERS.columns)
    ]


def _songplays(star: Star) -> DataFrame:
    """Inner-join plays to the catalogue, producing one row per play and matching (song_id, artist_id) pair."""
    matched_plays = skew_join(
        with_track_key(plays(star.events)),
        build_keyed_catalogue(star.songs),
        ["track_key"],
    )
    return matched_plays.select(*SONGPLAYS.inputs)


def _build_users_dim(star: Star) -> DataFrame:
    """Select user attributes from events. Logged-out events have no user id and are skipped rather than rejected."""
    return star.events.filter(F.col("userid").isNotNull()).select(user_columns())


def _build_songs_dim(star: Star) -> DataFrame:
    return star.songs.select(*SONGS.columns)


def _build_artists_dim(star: Star) -> DataFrame:
    attributes = [
        F.col(f"artist_{name}").alias(name)
        for name in ("name", "location", "latitude", "longitude")
    ]
    return star.songs.select("artist_id", *attributes)


def _build_time_dim(star: Star) -> DataFrame:
    """Build one row per event second across all pages, deduplicating first so calendar fields are computed once."""
    timestamps = star.events.select(to_second("ts").alias("start_time")).distinct()
    return timestamps.withColumns(calendar_fields("start_time"))


_TABLE_BUILDERS = {
    SONGPLAYS.name: _songplays,
    USERS.name: _build_users_dim,
    SONGS.name: _build_songs_dim,
    ARTISTS.name: _build_artists_dim,
    TIME.name: _build_time_dim,
}


@dataclass(frozen=True)
class Star:
    """Star tables defined as lazy queries over staged events and songs. Only the fact table needs both inputs."""

    events: DataFrame | None = None
    songs: DataFrame | None = None

    @classmethod
    def of_history(cls, spark: SparkSession, data_dir: str) -> Star:
        dataset = Dataset(spark, data_dir)
        return cls(dataset.staged_events(), dataset.staged_songs())

    @classmethod
    def of_staging(cls, warehouse: Warehouse) -> Star:
        return cls(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))

    def candidates(self, spec: TableSpec) -> DataFrame:
        """Return a star table's rows before not-null validation and deduplication."""
        return _TABLE_BUILDERS[spec.name](self)

    def valid_candidates(self, spec: TableSpec) -> DataFrame:
        """Return the candidates that satisfy the not-null constraints, for writers that do their own deduplication."""
        return filter_valid_rows(spec, self.candidates(spec))

    def rows(self, spec: TableSpec) -> DataFrame:
        """Return a star table's valid, deduplicated rows, without surrogate keys."""
        return self.valid_candidates(spec).distinct()

    def rejects(self, spec: TableSpec) -> DataFrame:
        """Return the rejected rows for a star table's entry in `QUARANTINE_TABLES`.

        The filter is applied during the scan, so few rows are shuffled.
        """
        if spec.name != TIME.name:
            return find_not_null_violations(spec, self.candidates(spec))
        null_ts_events = self.events.filter(F.col("ts").isNull()).withColumn(
            "violated", F.lit(TIME.primary_key)
        )
        return null_ts_events.select(*QUARANTINE_TABLES[TIME.name].columns)
