"""Column expressions and filters for log events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_play() -> Column:
    """Return whether an event is the start of a track."""
    return F.col("page") == "NextSong"


def is_error() -> Column:
    """Return whether an event's request failed."""
    return F.col("status") >= 400


def track_join_keys() -> list[Column]:
    """Return the keys that join a staged event to the catalogue: artist, song and length in whole seconds."""
    return [
        F.col("artist"),
        F.col("song"),
        F.col("length").cast("bigint").alias("seconds"),
    ]


def select_complete_plays(events: DataFrame) -> DataFrame:
    """Select the user, timestamp, artist and song of plays where all four are non-null. Duplicates are kept."""
    return events.filter(is_play()).select("userid", "ts", "artist", "song").dropna()
