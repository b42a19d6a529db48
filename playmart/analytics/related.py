"""Artist relationships based on session co-occurrence, shared names and play transitions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.sessions import (
    SESSION_KEYS,
    filter_session_plays,
    build_track_transitions,
)
from playmart.functions.text import normalise
from playmart.operators.baskets import frequent_itemsets, frequent_pairs
from playmart.operators.graphs import connected_components, page_rank
from playmart.operators.joins import skew_join
from playmart.runtime import materialize


def compute_artist_cooccurrence(
    songplays: DataFrame, min_sessions: int = 3
) -> DataFrame:
    """Return artist id pairs that co-occur in at least `min_sessions` sessions, with their Jaccard similarity."""
    items = songplays.dropna(subset=["session_id", "artist_id"]).select(
        F.col("user_id").cast("bigint"), "session_id", F.col("artist_id").alias("item")
    )
    pairs = frequent_pairs(
        materialize(items.distinct(), "session-artists"),
        ["user_id", "session_id"],
        min_sessions,
    )
    n_both = F.col("n_both")
    return pairs.select(
        F.col("item_a").alias("artist_a"),
        F.col("item_b").alias("artist_b"),
        n_both.alias("n_sessions"),
        (n_both / (F.col("n_a") + F.col("n_b") - n_both)).alias("jaccard"),
    )


def find_frequent_artist_sets(
    events: DataFrame, min_sessions: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return all itemsets of two or more artists that meet both the `min_sessions` and `min_support` thresholds."""
    items = filter_session_plays(events).select(
        *SESSION_KEYS, F.col("artist").alias("item")
    )
    items = materialize(items.distinct(), "session-artists")
    n_sessions = items.select(*SESSION_KEYS).distinct().count()
    itemsets = frequent_itemsets(
        items, SESSION_KEYS, max(min_sessions, math.ceil(n_sessions * min_support))
    )
    return itemsets.select(
        F.col("items").alias("artists"),
        F.size("items").alias("set_size"),
        F.col("n_baskets").alias("n_sessions"),
        F.try_divide("n_baskets", F.lit(n_sessions)).alias("support"),
    )


def group_artists_by_shared_name(records: DataFrame) -> DataFrame:
    """Group artist ids into connected components by shared name, ignoring case and surrounding spaces."""
    artists = records.dropna(subset="artist_id")
    names = (
        artists.select("artist_id", normalise("artist_name").alias("name"))
        .filter(F.col("name") != "")
        .distinct()
    )
    # Linking each id to the smallest id with the same name yields the same components as linking every pair.
    edges = skew_join(
        names, names.groupBy("name").agg(F.min("artist_id").alias("first_id")), ["name"]
    )
    components = connected_components(
        edges.select("artist_id", "first_id")
    ).withColumnRenamed("node", "artist_id")
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).count()
    artist_groups = (
        artists.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .withColumn("group_id", F.coalesce("root", "artist_id"))
    )
    group_size = (F.coalesce("count", F.lit(0)) + 1).alias("group_size")
    return skew_join(artist_groups, non_root_counts, ["group_id"], "left").select(
        "artist_id", "group_id", group_size
    )


def compute_artist_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank for all played artists, weighting edges by the number of in-session artist transitions."""
    # Keep plays with no transition to another artist, with a null target, so that their artists still become nodes.
    target = F.nullif(F.col("next.artist"), F.col("artist")).alias("target")
    edges = (
        build_track_transitions(events)
        .groupBy(F.col("artist").alias("source"), target)
        .agg(F.count("*").alias("weight"))
    )
    edges = materialize(edges, "artist-flows")
    nodes = edges.select(F.col("source").alias("node")).distinct()
    return page_rank(nodes, edges.dropna(subset="target")).withColumnRenamed(
        "node", "artist"
    )
