"""Streaming loads into the staging tables and the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.incremental.facts import MATCH_FIELDS, join_batch_incrementally
from playmart.incremental.star import merge_table
from playmart.ingest.staging import LOAD_ERRORS
from playmart.operators.joins import union_all
from playmart.plans.star import (
    PLAY_FIELDS,
    TIME_FIELDS,
    USER_FIELDS,
    Star,
    user_columns,
)
from playmart.runtime import cached, run_concurrently
from playmart.sources.files import RawRecords
from playmart.sources.records import Source, accepted
from playmart.streaming.runner import StreamJob
from playmart.warehouse import TableSpec, Warehouse
from playmart.warehouse.schema import (
    ARTISTS,
    SONGPLAYS_BY_MONTH,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
)

STAGED_LINES = TableSpec(
    "staging_event_lines",
    {"file_path": "string", "line_no": "bigint", **STAGING_EVENTS.columns},
)
USER_VERSIONS = TableSpec(
    "user_versions", {**USERS.columns, "first_ts": "bigint", "last_ts": "bigint"}
)
USER_CHANGES = TableSpec("user_version_changes", USER_VERSIONS.columns)
COMPACTION_RATIO = 0.25

# The event columns required by the five star tables and their reject tables.
STAR_FIELDS = [*PLAY_FIELDS, *USER_FIELDS, *TIME_FIELDS]


def stage_lines(
    warehouse: Warehouse, lines_df: DataFrame, mapping: Sequence[str]
) -> StreamJob:
    """Build a job that stages a stream of (file_path, line_no, text) log lines and quarantines rejected ones."""
    source = Source.logs(RawRecords(lines_df), mapping)

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df) as parsed_df:
            writes = [
                lambda: warehouse.table(STAGED_LINES).append_once(
                    accepted(parsed_df), batch_label
                ),
                lambda: warehouse.table(LOAD_ERRORS).append_once(
                    source.errors(parsed_df), batch_label
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    return StreamJob(
        warehouse.table(STAGED_LINES), "stage_lines", source.parse(), apply_batch
    )


def feed_songplays(
    warehouse: Warehouse, events_df: DataFrame, songs_df: DataFrame
) -> StreamJob:
    """Build a job that joins a stream of staged events to static staged songs and inserts new songplays."""

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        merge_table(warehouse, Star(batch_df, songs_df), SONGPLAYS_BY_MONTH)

    return StreamJob(
        warehouse.table(SONGPLAYS_BY_MONTH),
        "feed_songplays",
        events_df.filter(is_play()),
        apply_batch,
    )


def user_versions(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by `track_users`, merging in changes that have not been compacted yet."""
    (changes_table,) = warehouse.companions(USER_VERSIONS, USER_CHANGES)
    return _aggregate_user_versions(
        warehouse.read(USER_VERSIONS).unionByName(changes_table.read())
    )


def track_users(warehouse: Warehouse, events_df: DataFrame) -> StreamJob:
    """Build a job that tracks every version of each user, with first-seen and last-seen timestamps.

    Each batch appends its user versions to a change table, which is compacted into the main table once it reaches
    `COMPACTION_RATIO` of that table's size. This keeps the amortized rewrite cost proportional to the batch size.
    Duplicates and replayed batches do not affect the result.
    """

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        (changes_table,) = warehouse.companions(USER_VERSIONS, USER_CHANGES)
        changes_table.append(_aggregate_user_versions(batch_df))
        if (
            changes_table.folder.size()
            >= COMPACTION_RATIO * warehouse.open(USER_VERSIONS).folder.size()
        ):
            warehouse.replace(USER_VERSIONS, user_versions(warehouse))
            warehouse.replace(USER_CHANGES, batch_df.limit(0))

    versions_df = events_df.dropna(subset="userid").select(
        *user_columns(), F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts")
    )
    return StreamJob(
        warehouse.table(USER_VERSIONS), "track_users", versions_df, apply_batch
    )


def refresh_star(
    warehouse: Warehouse,
    events_df: DataFrame,
    songs_df: DataFrame,
    name: str = "refresh",
) -> list[StreamJob]:
    """Build one job per star table to refresh it from streams of staged events and songs.

    `name` prefixes the checkpoint names, so other streams into the same warehouse must use a different value.
    """

    def build_merge_job(
        spec: TableSpec, input_name: str, stream_df: DataFrame
    ) -> StreamJob:
        def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
            merge_table(warehouse, Star(**{input_name: batch_df}), spec)

        return StreamJob(
            warehouse.table(spec), f"{name}_{spec.name}", stream_df, apply_batch
        )

    return [
        _join_streams(
            warehouse,
            events_df.filter(is_play()).select(PLAY_FIELDS),
            songs_df.select(MATCH_FIELDS),
            name,
        ),
        build_merge_job(USERS, "events", events_df.select(USER_FIELDS)),
        build_merge_job(TIME, "events", events_df.select(TIME_FIELDS)),
        build_merge_job(SONGS, "songs", songs_df),
        build_merge_job(ARTISTS, "songs", songs_df),
    ]


def _aggregate_user_versions(df: DataFrame) -> DataFrame:
    return df.groupBy(*USERS.columns).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def _join_streams(
    warehouse: Warehouse, plays_df: DataFrame, songs_df: DataFrame, name: str
) -> StreamJob:
    """Build a job that joins plays to songs. Both streams share one query so that a race cannot miss a match."""

    def apply_batch(batch_df: DataFrame, batch_label: str) -> None:
        join_batch_incrementally(
            warehouse,
            Star(batch_df.filter("is_play"), batch_df.filter("NOT is_play")),
            batch_label,
        )

    union_df = union_all(
        [
            plays_df.withColumn("is_play", F.lit(True)),
            songs_df.withColumn("is_play", F.lit(False)),
        ]
    )
    return StreamJob(
        warehouse.table(SONGPLAYS_BY_MONTH), f"{name}_songplays", union_df, apply_batch
    )
