"""Insert-only merges that add new rows to an existing star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from playmart.ingest.staging import parse_and_validate, parse_and_validate_songs
from playmart.operators.joins import prefilter_match_candidates
from playmart.plans.inserts import insert_new
from playmart.plans.star import Star, plays
from playmart.runtime import run_concurrently, materialize
from playmart.sources.delivery import Delivery
from playmart.warehouse import Table, TableSpec, Warehouse
from playmart.warehouse.schema import (
    DIMENSIONS,
    SONGPLAYS,
    SONGPLAYS_BY_MONTH,
    STAGING_SONGS,
)

_SEED_MARKER_FILE = "history.done"


def merge_delivery(
    warehouse: Warehouse, delivery: Delivery, strict: bool = False
) -> Star:
    """Merge a raw delivery into the star schema and return its valid records. Safe to rerun after an interruption."""
    batch = Star(
        parse_and_validate(warehouse, delivery.logs, strict),
        parse_and_validate_songs(warehouse, delivery.song_files, strict),
    )
    merge_staged(warehouse, batch, strict)
    return batch


def seed_from_history(warehouse: Warehouse, history: Star) -> None:
    """Merge historical data only once, since a second merge would match its events to songs delivered later."""
    ledger = warehouse.table(SONGPLAYS_BY_MONTH).ledger
    if _SEED_MARKER_FILE not in ledger:
        merge_staged(warehouse, history)
        ledger.record(_SEED_MARKER_FILE)


def merge_staged(warehouse: Warehouse, new: Star, strict: bool = False) -> None:
    """Merge typed events and songs. The events are matched against every song staged so far."""

    def merge_facts() -> None:
        staged_songs = warehouse.table(STAGING_SONGS)
        staged_songs.append_new(new.songs)
        merge_table(
            warehouse, Star(new.events, staged_songs.read()), SONGPLAYS_BY_MONTH, strict
        )

    dimension_tasks = (
        partial(merge_table, warehouse, new, spec, strict) for spec in DIMENSIONS
    )
    run_concurrently(warehouse.spark, [merge_facts, *dimension_tasks])


def merge_table(
    warehouse: Warehouse, new: Star, spec: TableSpec, strict: bool = False
) -> Table:
    """Insert a batch's new rows into one star schema table."""
    return insert_new(
        warehouse,
        filter_to_played_songs(new) if spec.name == SONGPLAYS.name else new,
        spec,
        strict,
    )


def filter_to_played_songs(batch: Star) -> Star:
    """Prefilter the catalogue by the batch's titles at scan time, to avoid shuffling all of it for a small batch."""
    titles = materialize(
        plays(batch.events)
        .select(F.xxhash64("artist", "song").alias("_title"))
        .distinct(),
        "titles",
    )
    songs = batch.songs.withColumn("_title", F.xxhash64("artist_name", "title"))
    return Star(
        batch.events,
        prefilter_match_candidates(songs, titles, titles.count()).drop("_title"),
    )
