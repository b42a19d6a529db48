"""Streaming entry points. Each job processes a data directory in micro-batches and returns its output table.

Checkpoints are stored in the warehouse, so a job rerun with the same `warehouse_dir` resumes where it left off,
whether it was interrupted or new files have arrived. Set `every` (e.g. '5 minutes') to keep the job running at that
trigger interval. A single-file table may gain rows between runs, but cannot be streamed with `every`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.star import PLAY_FIELDS, USER_FIELDS
from playmart.quality.validation import count_table_rows
from playmart.sources.dataset import as_records, to_staging_types
from playmart.streaming import activity, loading, trending, visits
from playmart.streaming.runner import StreamRunner
from playmart.warehouse.schema import SONGPLAYS_BY_MONTH, STAR_TABLES


def stream_load_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream raw log lines into staging using the batch load's rules, so that staging never lags by a day.

    Each accepted line is written to `staging_event_lines` exactly once, with all its typed columns. Rejected lines
    go to `load_errors`. Returns the file path, line number and main columns of each staged line.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, every)
    lines_df = as_records(runner.stream("log_lines"))
    runner.run(
        loading.stage_lines(runner.warehouse, lines_df, runner.dataset.log_mapping())
    )
    staged_df = runner.warehouse.table(loading.STAGED_LINES).read()
    return staged_df.select(
        "file_path", "line_no", "userid", "sessionid", "ts", "page", "song", "length"
    )


def stream_songplays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream plays into the fact table, joining them to a snapshot of the song catalogue taken at job start.

    Redelivered plays are deduplicated however late they arrive. Returns the fact rows without their IDs.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, every)
    events_df = to_staging_types(runner.stream("log_events", PLAY_FIELDS))
    runner.run(
        loading.feed_songplays(
            runner.warehouse, events_df, runner.dataset.staged_songs()
        )
    )
    return (
        runner.warehouse.table(SONGPLAYS_BY_MONTH)
        .read()
        .select(*SONGPLAYS_BY_MONTH.inputs)
    )


def stream_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `user_versions`: the user dimension rows with their first-seen and last-seen timestamps.

    A late event may move a row's first-seen timestamp earlier. Small batches are buffered in `user_version_changes`
    until the compaction threshold is reached. Returns the table with pending changes applied.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, every)
    runner.run(
        loading.track_users(
            runner.warehouse, runner.stream("log_events", [*USER_FIELDS, "ts"])
        )
    )
    return loading.user_versions(runner.warehouse)


def stream_star_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh the star schema from event and song streams, with the same result as a full rebuild.

    Unmatched plays are retained indefinitely until their song arrives. Returns each star table's row count.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, every)
    events_df = runner.stream("log_events", loading.STAR_FIELDS)
    songs_df = runner.stream("song_records")
    runner.run(
        *loading.refresh_star(
            runner.warehouse, to_staging_types(events_df), to_staging_types(songs_df)
        )
    )
    return count_table_rows(runner.warehouse, STAR_TABLES).drop("table_no")


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `hourly_activity`: event, play and error counts per UTC hour for an operations dashboard.

    An event delivered more than two days after its event date counts only as late and goes to `late_events`, so the
    other metrics for older hours stay stable. Returns the table.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, every)
    warehouse = runner.warehouse
    events_df = runner.stream("log_events")
    runner.run(
        activity.count_hours(warehouse, events_df),
        activity.set_aside_late(warehouse, events_df),
    )
    return warehouse.table(activity.HOURLY_ACTIVITY).read()


def stream_listening_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `visits` by sessionizing each user's events. An inactivity gap of over 30 minutes ends a visit.

    Logged session IDs are ignored. Returns each visit's first and last timestamps, event count and play count.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, every)
    runner.run(
        visits.track_visits(
            runner.warehouse, runner.stream("log_events", visits.VISIT_FIELDS)
        )
    )
    return runner.warehouse.table(visits.VISITS).read().select(*visits.VISITS.inputs)


def stream_trending_artists(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `trending_artists`: the top ten artists by play count in each 24-hour sliding window.

    Windows start at 00:00, 06:00, 12:00 and 18:00 UTC. Redelivered plays are deduplicated, and late plays update the
    rankings of their windows. Returns the table.
    """
    runner = StreamRunner(spark, data_dir, warehouse_dir, every)
    runner.run(
        trending.track_trends(
            runner.warehouse, runner.stream("log_events", trending.TREND_FIELDS)
        )
    )
    return runner.warehouse.table(trending.TRENDING_ARTISTS).read()
