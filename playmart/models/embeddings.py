"""Song embeddings learned from play sequences: songs played next to the same songs get similar vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import HOUR_MS, SECOND_MS, to_epoch_seconds
from playmart.functions.vectors import l2_norm, vector_sum
from playmart.models.factors import fit_implicit_als, matrix_ids
from playmart.operators.joins import skew_join
from playmart.operators.sequences import steps
from playmart.runtime import literal_rows, materialize
from playmart.warehouse import TableSpec

SONG_VECTORS = TableSpec(
    "song_vectors",
    {
        "song_id": "string",
        "artist_id": "string",
        "basis": "string",
        "embedding": "array<double>",
    },
    primary_key="song_id",
)


def embed_songs(songplays: DataFrame, songs: DataFrame, dim: int = 16) -> DataFrame:
    """Return an L2-normalised embedding for every catalogue song, so inner product equals cosine similarity.

    `basis` records the source: the song's own 'plays', or the 'artist' mean as a fallback. With 'none' the embedding
    is all zeros and has zero similarity to every song. Duplicate `songplays` count once.
    """
    catalogue = (
        songs.dropna(subset="song_id")
        .groupBy("song_id")
        .agg(F.min("artist_id").alias("artist_id"))
    )
    catalogue = materialize(
        catalogue.join(_train_song_embeddings(songplays, dim), "song_id", "left"),
        "song-vectors",
    )
    artist_means = _normalised_mean_vector(
        catalogue.dropna(subset="vector"), "artist_id", dim
    )
    song_vec = F.col("vector")
    artist_vec = F.col("artist_vector")
    return skew_join(
        catalogue,
        artist_means.toDF("artist_id", "artist_vector"),
        ["artist_id"],
        "left",
    ).select(
        "song_id",
        "artist_id",
        F.when(song_vec.isNotNull(), "plays")
        .when(artist_vec.isNotNull(), "artist")
        .otherwise("none")
        .alias("basis"),
        F.coalesce(song_vec, artist_vec, F.array_repeat(F.lit(0.0), dim)).alias(
            "embedding"
        ),
    )


def _count_adjacent_plays(songplays: DataFrame) -> DataFrame:
    """Count consecutive plays of each song pair in either order, keyed with `song_id` < `neighbour`."""
    session_keys = ["user_id", "session_id"]
    plays = songplays.select(
        *session_keys, to_epoch_seconds("start_time").alias("second"), "song_id"
    ).dropna()
    transitions = steps(
        materialize(plays, "session-songs"),
        session_keys,
        ["second", "song_id"],
        HOUR_MS // SECOND_MS,
    )
    song_cols = ["song_id", "next.song_id"]
    pair_cols = [
        F.least(*song_cols).alias("song_id"),
        F.greatest(*song_cols).alias("neighbour"),
    ]
    return (
        transitions.filter("song_id != next.song_id")
        .select(pair_cols)
        .groupBy("song_id", "neighbour")
        .count()
    )


def _train_song_embeddings(songplays: DataFrame, dim: int) -> DataFrame:
    """Factorise the co-occurrence matrix with ALS, which unlike Word2Vec doesn't need all vectors in one process."""
    counts = materialize(_count_adjacent_plays(songplays), "song-neighbours")
    if counts.isEmpty():
        return literal_rows(
            songplays.sparkSession, [], song_id="string", vector="array<double>"
        )
    ids = matrix_ids(
        counts.select(F.explode(F.array("song_id", "neighbour")).alias("song_id")),
        "song_id",
        "id",
    )
    entries = skew_join(
        skew_join(counts, ids, ["song_id"]),
        ids.toDF("neighbour_id", "neighbour"),
        ["neighbour"],
    )
    entries = materialize(
        entries.select("id", "neighbour_id", F.log1p("count").alias("strength")),
        "neighbour-matrix",
    )
    symmetric_entries = entries.union(entries.select("neighbour_id", "id", "strength"))
    model = fit_implicit_als(
        symmetric_entries, dim, confidence=20.0, regularisation=0.1
    )
    # The matrix is symmetric, so a song's row and column factors have the same meaning and can be averaged.
    vectors = _normalised_mean_vector(
        model.userFactors.union(model.itemFactors).toDF("id", "vector"), "id", dim
    )
    return vectors.join(ids, "id").select("song_id", "vector")


def _normalised_mean_vector(vectors: DataFrame, key: str, dim: int) -> DataFrame:
    sums = (
        vectors.groupBy(key)
        .agg(vector_sum("vector", dim).alias("vector"))
        .withColumn("length", l2_norm("vector"))
    )
    unit_vector = F.transform("vector", lambda value: value / F.col("length"))
    return sums.filter(F.col("length") > 0).select(key, unit_vector.alias("vector"))
