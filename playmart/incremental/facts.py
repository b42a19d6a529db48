"""Incremental fact table loads that handle late events, duplicate events and late-arriving songs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play, track_join_keys
from playmart.incremental.batches import collect_distinct_dates
from playmart.incremental.star import merge_table, filter_to_played_songs
from playmart.operators.joins import prefilter_match_candidates, skew_join
from playmart.plans.inserts import quarantine
from playmart.plans.star import PLAY_FIELDS, Star, filter_plays_by_match
from playmart.runtime import run_concurrently, materialize
from playmart.warehouse import TableSpec, Warehouse
from playmart.warehouse.revisions import PartitionRewriter
from playmart.warehouse.schema import (
    SONGPLAYS,
    SONGPLAYS_BY_DAY,
    SONGPLAYS_BY_MONTH,
    STAGING_EVENTS,
    STAGING_SONGS,
)

PENDING_PLAYS = TableSpec(
    "pending_plays", {name: STAGING_EVENTS.columns[name] for name in PLAY_FIELDS}
)

MATCH_FIELDS = ["artist_name", "title", "duration", "song_id", "artist_id"]
# Accumulated state for both sides of the join. Matched plays are retained because a later song may also match them.
WAITING_PLAYS = TableSpec(
    "waiting_plays",
    {**PENDING_PLAYS.columns, "batch": "string"},
    partition_by=("batch",),
)
KNOWN_SONGS = TableSpec(
    "known_songs", {name: STAGING_SONGS.columns[name] for name in MATCH_FIELDS}
)
# Index of the track hashes in each batch of `waiting_plays`.
PLAYED_TRACKS = TableSpec("played_tracks", {"track": "bigint", "batch": "string"})

_MERGED_PREFIX = "merged-"


def merge_batch(warehouse: Warehouse, batch: Star, batch_date: dt.date) -> None:
    """Insert a batch's new songplays, with ids greater than all existing ones.

    The ledger records a checksum of the batch's events, so an unchanged batch is skipped and a changed one is re-merged.
    """
    table = warehouse.table(SONGPLAYS_BY_MONTH)
    n_events, checksum = batch.events.agg(
        F.count("*"), F.sum(F.xxhash64(*PLAY_FIELDS).cast("decimal(28)"))
    ).first()
    entry = f"{_MERGED_PREFIX}{batch_date}_{n_events}_{checksum}"
    if entry not in table.ledger:
        merge_table(warehouse, batch, SONGPLAYS_BY_MONTH)
        table.ledger.record(
            entry,
            next_id=table.next_id(),
            place=len(table.ledger.entries()),
            date=str(batch_date),
        )


def with_first_batch(warehouse: Warehouse) -> DataFrame:
    """Return the stored songplays with the batch that inserted each row, derived from the ledger's id ranges."""
    table = warehouse.table(SONGPLAYS_BY_MONTH)
    merges = [
        table.ledger[entry]
        for entry in table.ledger.entries()
        if entry.startswith(_MERGED_PREFIX)
    ]
    batches = [
        (merge["next_id"], merge["date"])
        for merge in sorted(merges, key=lambda merge: merge["place"])
    ]
    candidates = [
        F.when(F.col("songplay_id") < next_id, batch_date)
        for next_id, batch_date in batches
    ]
    first_batch = F.coalesce(*candidates, F.lit(None)).cast("date")
    return table.read().select(*SONGPLAYS.columns, first_batch.alias("first_batch"))


def append_by_day(warehouse: Warehouse, batch: Star) -> None:
    """Append a batch's new songplays to the day-partitioned table without rewriting existing files."""
    table = warehouse.table(SONGPLAYS_BY_DAY)
    run_concurrently(
        warehouse.spark,
        [
            lambda: table.append_new(batch.valid_candidates(SONGPLAYS)),
            lambda: quarantine(warehouse, batch, SONGPLAYS),
        ],
    )


def backfill(warehouse: Warehouse, late_batch: Star) -> None:
    """Merge late events into the day-partitioned table, rewriting only the partitions that have new rows."""
    late_batch = filter_to_played_songs(late_batch)

    def rewrite_affected_partitions() -> None:
        rewriter = PartitionRewriter(warehouse.table(SONGPLAYS_BY_DAY))
        with rewriter.table.missing(late_batch.valid_candidates(SONGPLAYS)) as new_rows:
            new_songplays = materialize(
                SONGPLAYS_BY_DAY.with_derived(new_rows), "gained-songplays"
            )
        if affected_dates := collect_distinct_dates(new_songplays, "play_date"):
            rewriter.revise(
                rewriter.table.read_partitions(affected_dates).unionByName(
                    new_songplays
                )
            )

    run_concurrently(
        warehouse.spark,
        [
            rewrite_affected_partitions,
            lambda: quarantine(warehouse, late_batch, SONGPLAYS),
        ],
    )


def store_unmatched_plays(warehouse: Warehouse, batch: Star) -> None:
    """Append the batch's otherwise valid plays that have no matching song to the pending table."""
    unmatched = filter_plays_by_match(
        batch.events.dropna(subset=["ts", "userid"]), batch.songs, matched=False
    )
    warehouse.table(PENDING_PLAYS).append_new(unmatched)


def rematch_pending_plays(warehouse: Warehouse, new_songs: DataFrame) -> DataFrame:
    """Move the pending plays that match newly staged songs to the fact table, and return their songplays.

    The pending table is updated last, so an interrupted run loses no data.
    """
    pending = warehouse.table(PENDING_PLAYS).read()
    recovered = materialize(
        Star(pending, new_songs).rows(SONGPLAYS), "recovered-songplays"
    )
    if not recovered.isEmpty():
        warehouse.table(SONGPLAYS_BY_MONTH).append_new(recovered)
        warehouse.replace(
            PENDING_PLAYS, filter_plays_by_match(pending, new_songs, matched=False)
        )
    return recovered


def join_batch_incrementally(warehouse: Warehouse, batch: Star, label: str) -> None:
    """Insert songplays by joining the batch's plays to all known songs, and its new songs to all stored plays.

    Both inputs are first written under `label` and joined from those files, so a retry treats the same songs as
    new. Earlier batches are read only if they contain a play of a new song's track.
    """
    plays_table, track_index, songs_table = warehouse.companions(
        SONGPLAYS_BY_MONTH, WAITING_PLAYS, PLAYED_TRACKS, KNOWN_SONGS
    )
    new_plays = batch.events.filter(is_play()).withColumn("batch", F.lit(label))
    tracks = new_plays.select(
        F.xxhash64(*track_join_keys()).alias("track"), "batch"
    ).distinct()
    write_tasks = [
        lambda: plays_table.append_once(new_plays, label, is_placed=True),
        lambda: track_index.append_once(tracks, label),
        lambda: songs_table.append_new(batch.songs, label),
    ]
    run_concurrently(warehouse.spark, write_tasks)

    track_hash = F.xxhash64(
        "artist_name", "title", F.col("duration").cast("bigint")
    ).alias("track")
    new_tracks = songs_table.read_files(label).select(track_hash)
    matched_tracks = materialize(
        skew_join(
            track_index.read().filter(F.col("batch") != label),
            new_tracks,
            ["track"],
            "semi",
        ),
        "sung",
    )
    # Collects at most one row per earlier batch.
    match_counts = dict(matched_tracks.groupBy("batch").count().collect())
    # False positives are harmless: rejoining those plays only produces songplays that already exist.
    earlier_plays = plays_table.read_partitions(match_counts).withColumn(
        "track", F.xxhash64(*track_join_keys())
    )
    candidate_plays = prefilter_match_candidates(
        earlier_plays, matched_tracks.select("track"), sum(match_counts.values())
    ).drop("track")
    merge_table(
        warehouse,
        Star(
            plays_table.read_partitions([label]).unionByName(candidate_plays),
            songs_table.read(),
        ),
        SONGPLAYS_BY_MONTH,
    )
