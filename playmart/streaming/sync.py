"""End-to-end incremental load, run as a chain of streams that ingest only previously unprocessed raw files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.ingest.staging import load_records, report_hidden_files
from playmart.runtime import setting_at_most
from playmart.sources.delivery import get_read_mode, read_raw_records
from playmart.sources.files import WHOLE_FILES, Prefix, file_stream
from playmart.sources.mounted import stream_new_paths, is_mounted, read_paths
from playmart.sources.records import Source
from playmart.streaming.loading import refresh_star
from playmart.streaming.runner import MAX_FILES_PER_BATCH, StreamJob, run_jobs
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.schema import STAGING_EVENTS, STAGING_SONGS

# Song files contain one record each.
SONG_FILES_PER_BATCH = 1_000_000
# By default, a file stream launches one listing task per file in a batch.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def sync(
    warehouse: Warehouse,
    log_prefix: Prefix,
    mapping: Sequence[str],
    song_prefix: Prefix,
    song_format: str = "single",
    log_format: str = "lines",
) -> None:
    """Stage new files under both prefixes and merge the newly staged rows into the star schema.

    The result is identical to a full load of all files, regardless of arrival order or interrupted runs.
    Processed files are tracked by path, so a corrected file needs a new name.
    """

    def stage_logs(batch_df: DataFrame, batch_label: str) -> None:
        load_records(
            warehouse,
            Source.logs(read_raw_records(log_prefix, log_format, batch_df), mapping),
            load_id=batch_label,
        )

    events_table = warehouse.table(STAGING_EVENTS)
    songs_table = warehouse.table(STAGING_SONGS)
    new_logs_df = log_prefix.arrivals(get_read_mode(log_format), MAX_FILES_PER_BATCH)
    staging_jobs = [
        StreamJob(events_table, "stage_logs", new_logs_df, stage_logs),
        _stage_songs(warehouse, song_prefix, song_format),
    ]
    with setting_at_most(
        warehouse.spark, _LISTING_TASKS, warehouse.spark.sparkContext.defaultParallelism
    ):
        # Run sequentially because both jobs write to the error table.
        for job in staging_jobs:
            run_jobs([job])
    report_hidden_files(warehouse, "log", log_prefix.hidden_files())
    report_hidden_files(warehouse, "song", song_prefix.hidden_files())
    run_jobs(
        refresh_star(
            warehouse,
            _stream_appended_rows(events_table),
            _stream_appended_rows(songs_table),
            name="sync",
        )
    )


def _stage_songs(
    warehouse: Warehouse, song_prefix: Prefix, song_format: str
) -> StreamJob:
    """Build a job that stages new song files.

    Executors list and read whole files directly where possible, unless Spark's file source already has a checkpoint.
    """
    table = warehouse.table(STAGING_SONGS)
    read_mode = get_read_mode(song_format)
    name = "stage_songs"
    seen_files_dir = table.ledger.folder / "seen_files"
    checkpoint_dir = table.ledger.folder / f"checkpoints/{name}"
    use_direct_read = (
        read_mode == WHOLE_FILES
        and is_mounted(song_prefix)
        and (seen_files_dir.exists() or not checkpoint_dir.exists())
    )

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        files_df = read_paths(batch_df) if use_direct_read else batch_df
        load_records(
            warehouse,
            Source.songs(read_raw_records(song_prefix, song_format, files_df)),
            load_id=batch_label,
        )

    if use_direct_read:
        return StreamJob(
            table,
            name,
            stream_new_paths(song_prefix, seen_files_dir, SONG_FILES_PER_BATCH),
            apply_batch,
        )
    return StreamJob(
        table, name, song_prefix.arrivals(read_mode, SONG_FILES_PER_BATCH), apply_batch
    )


def _stream_appended_rows(table: Table) -> DataFrame:
    return file_stream(table.spark, table.read().schema, MAX_FILES_PER_BATCH).parquet(
        table.folder.uri
    )
