"""Incremental jobs on a data directory. Without `warehouse_dir` they write to a temporary warehouse.

Each job can be rerun with the same `warehouse_dir` after an interruption and produces the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.incremental import catalogue, facts, users
from playmart.incremental.batches import iter_monthly_batches
from playmart.incremental.star import merge_delivery, merge_table, seed_from_history
from playmart.ingest.staging import parse_and_validate
from playmart.plans.star import Star
from playmart.quality.validation import count_table_rows
from playmart.runtime import run_concurrently, materialize
from playmart.sources.dataset import Dataset
from playmart.sources.delivery import Delivery, song_source
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import SONGPLAYS_BY_DAY, SONGPLAYS_BY_MONTH, STAR_TABLES

BACKFILL_FROM = dt.date(2021, 1, 25)


def append_new_delivery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the archived delivery into the star schema built from historical data, skipping existing rows.

    New plays are matched against existing and new songs; rematching existing plays is handled by
    `rematch_late_songs`. Returns each table's row counts before and after the merge, and the number added.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def count_rows(output_col: str) -> DataFrame:
        return count_table_rows(warehouse, STAR_TABLES).select(
            "table_name", F.col("n_rows").alias(output_col)
        )

    seed_from_history(warehouse, Star.of_history(spark, data_dir))
    counts_before = materialize(count_rows("rows_before"), "sizes")
    merge_delivery(warehouse, Delivery.archived_in(spark, data_dir))
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return counts_before.join(count_rows("rows_after"), "table_name").select(
        "table_name", "rows_before", rows_added, "rows_after"
    )


def incremental_songplays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table one delivery month at a time, deduplicating plays that are redelivered in a later month.

    Completed months are recorded and skipped after a restart, unless their events have changed. Returns the table,
    with the month that inserted each row as `first_batch`. Later months get higher ids.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = Star.of_history(spark, data_dir)
    for month, events in iter_monthly_batches(history.events):
        facts.merge_batch(warehouse, Star(events, history.songs), month)
    return facts.with_first_batch(warehouse)


def backfill_songplay_days(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = BACKFILL_FROM,
) -> DataFrame:
    """Write songplays partitioned by play date, then backfill the events delivered on or after the cutoff.

    Only partitions with new rows are rewritten, so consumers know which days to reread. Returns each day's row
    counts before and after the backfill, and whether it was rewritten.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = Star.of_history(spark, data_dir)

    def count_rows_by_day(output_col: str) -> DataFrame:
        return (
            warehouse.read(SONGPLAYS_BY_DAY)
            .groupBy("play_date")
            .agg(F.count("*").alias(output_col))
        )

    is_late = F.col("log_day") >= cutoff
    facts.append_by_day(warehouse, Star(history.events.filter(~is_late), history.songs))
    counts_before = materialize(count_rows_by_day("rows_before"), "sizes")
    facts.backfill(warehouse, Star(history.events.filter(is_late), history.songs))
    daily_counts = counts_before.join(
        count_rows_by_day("rows_after"), "play_date", "right"
    ).fillna({"rows_before": 0})
    return daily_counts.withColumn(
        "rewritten", F.col("rows_before") != F.col("rows_after")
    )


def rematch_late_songs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rematch unmatched historical plays against the songs in the archived delivery.

    Plays are held in `pending_plays` and moved to the fact table once a song matches. Returns the recovered songplays.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = Star.of_history(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: merge_table(warehouse, history, SONGPLAYS_BY_MONTH),
            lambda: facts.store_unmatched_plays(warehouse, history),
        ],
    )
    new_songs = parse_and_validate(
        warehouse, song_source(spark, Dataset(spark, data_dir).location("song_files"))
    )
    return facts.rematch_pending_plays(warehouse, new_songs)


def upsert_current_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert `current_users` one delivery month at a time, keeping one row per user so joins do not fan out.

    Each row comes from the user's latest event by event time, not arrival time. Returns the table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for _, events in iter_monthly_batches(Dataset(spark, data_dir).log_events()):
        users.upsert_users(warehouse, events)
    return warehouse.table(users.CURRENT_USERS).read().drop("last_item")


def user_level_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update `level_history`, the SCD Type 2 history of users' subscription levels, one delivery month at a time.

    Each level change starts a numbered version that is valid until the next one starts. A late event may
    split existing versions or shift their boundaries. Returns the table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for month, events in iter_monthly_batches(Dataset(spark, data_dir).log_events()):
        users.merge_level_history(warehouse, events, month)
    return warehouse.table(users.LEVEL_HISTORY).read()


def upsert_song_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert delivered song files into `current_songs`, which is seeded from historical data and has one row per song.

    A song's most recently modified file overwrites all its attributes. Returns the table; `action` indicates whether
    this merge inserted a row, updated it or left it unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = Dataset(spark, data_dir)
    catalogue.seed_songs(warehouse, dataset.staged_songs())
    catalogue.upsert_songs(
        warehouse,
        parse_and_validate(
            warehouse, song_source(spark, dataset.location("song_files"))
        ),
    )
    return warehouse.read(catalogue.CURRENT_SONGS)


def canonical_artists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return one row per artist, so joins on the artist id do not fan out.

    Name, location and coordinates each take the most frequent value among the artist's distinct records.
    """
    artists = catalogue.build_canonical_artists(Dataset(spark, data_dir).song_records())
    return (
        Warehouse(spark, warehouse_dir)
        .replace(catalogue.CANONICAL_ARTISTS, artists)
        .read()
    )
