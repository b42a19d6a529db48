"""Song and artist tables with exactly one row per key, so joins do not fan out."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import most_frequent
from playmart.functions.numbers import round_whole
from playmart.warehouse import TableSpec, Warehouse
from playmart.warehouse.schema import ARTISTS, SONGS

CURRENT_SONGS = TableSpec(
    "current_songs",
    {**SONGS.columns, "action": "string"},
    primary_key="song_id",
    sort_by="song_id",
)
CANONICAL_ARTISTS = replace(
    ARTISTS, name="canonical_artists", columns={**ARTISTS.columns, "n_songs": "bigint"}
)

# Song attributes, in tie-breaking order for versions that have no timestamp.
_ATTRIBUTES = ["year", "duration", "title", "artist_id"]


def seed_songs(warehouse: Warehouse, songs: DataFrame) -> None:
    """Create the song table if it does not exist, keeping each staged song's maximum version by `_ATTRIBUTES`."""
    if not warehouse.exists(CURRENT_SONGS):
        deduplicated = (
            songs.dropna(subset="song_id")
            .groupBy("song_id")
            .agg(F.max(F.struct(*_ATTRIBUTES)).alias("song"))
        )
        warehouse.replace(
            CURRENT_SONGS,
            deduplicated.select("song_id", "song.*", F.lit("inserted").alias("action")),
        )


def upsert_songs(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert each song from its most recently modified file. `action` records this merge's effect on each row."""
    attributes = F.struct(*_ATTRIBUTES)
    latest_attributes = F.max_by(
        attributes, F.struct("modified_at", "file_path")
    ).alias("new")
    updates = changes.dropna(subset="song_id").groupBy("song_id").agg(latest_attributes)
    joined = (
        warehouse.read(CURRENT_SONGS)
        .select("song_id", attributes.alias("old"))
        .join(updates, "song_id", "full")
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged = joined.withColumn("song", F.coalesce(new, old)).select(
        "song_id", "song.*", action.alias("action")
    )
    warehouse.replace(CURRENT_SONGS, merged)


def build_canonical_artists(records: DataFrame) -> DataFrame:
    """Return one row per artist with the most frequent name, location and coordinates in its distinct records."""
    latitude = round_whole("artist_latitude")
    longitude = round_whole("artist_longitude")
    position = F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    attributes = (
        records.dropna(subset="artist_id")
        .distinct()
        .select(
            "artist_id",
            F.nullif("artist_name", F.lit("")).alias("name"),
            F.nullif("artist_location", F.lit("")).alias("location"),
            F.when(latitude.isNotNull() & longitude.isNotNull(), position).alias(
                "position"
            ),
            "song_id",
        )
    )
    # Each attribute is counted in its own grouping set, in which the other attributes are null.
    value_counts = attributes.groupingSets(
        [["artist_id", name] for name in attributes.columns[1:]], *attributes.columns
    ).count()
    mode_exprs = [
        most_frequent(name, "count").alias(name)
        for name in ("name", "location", "position")
    ]
    artists = value_counts.groupBy("artist_id").agg(
        *mode_exprs, F.count("song_id").alias("n_songs")
    )
    return artists.select("artist_id", "name", "location", "position.*", "n_songs")
