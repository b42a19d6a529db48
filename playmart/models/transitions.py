"""A first-order Markov model of track transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import build_track_transitions
from playmart.operators.ranking import top_k, with_group_share
from playmart.warehouse import TableSpec

NEXT_TRACKS = TableSpec(
    "next_tracks",
    {
        "artist": "string",
        "song": "string",
        "place": "int",
        "next_artist": "string",
        "next_song": "string",
        "n_moves": "bigint",
        "probability": "double",
    },
)


def top_next_tracks(events: DataFrame, k: int = 3) -> DataFrame:
    """Return each track's `k` most frequent successors within sessions, excluding self-transitions."""
    transition_counts = (
        build_track_transitions(events)
        .filter("next.artist != artist OR next.song != song")
        .groupBy(
            "artist",
            "song",
            F.col("next.artist").alias("next_artist"),
            F.col("next.song").alias("next_song"),
        )
        .agg(F.count("*").alias("n_moves"))
    )
    track_keys = ["artist", "song"]
    top_successors = top_k(
        transition_counts,
        track_keys,
        [F.desc("n_moves"), "next_artist", "next_song"],
        k,
    )
    return with_group_share(
        top_successors, transition_counts, track_keys, "n_moves", "probability"
    )
