"""Tests for streaming restarts and late-arriving data. Final stream output is tested alongside all other jobs."""

import datetime as dt
import json
import os
from contextlib import contextmanager
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.errors import SourceError
from playmart.expected import build_expected_sql
from playmart.functions.calendar import DAY_MS
from playmart.incremental.facts import WAITING_PLAYS
from playmart.ingest.staging import LOAD_ERRORS
from playmart.plans.star import Star
from playmart.quality.validation import audit
from playmart.sources.files import Prefix
from playmart.streaming import activity, jobs, loading, trending, visits
from playmart.streaming.runner import StreamJob
from playmart.streaming.sync import sync
from playmart.warehouse.schema import QUARANTINE_TABLES, SONGPLAYS, STAGING_EVENTS, TIME
from tests import samples
from tests.compare import (
    assert_matches_sql,
    list_table_files,
    local_path,
    collect_sorted_rows,
    unreadable,
)
from tests.samples import (
    MAPPING,
    NEW_YEAR_MS,
    make_arrow_table,
    make_event,
    make_log_line,
    song,
    write_files,
)


class StreamingSourceFolder:
    """A source directory that tests append Parquet files to for streaming jobs to consume."""

    def __init__(self, warehouse, root):
        self.warehouse, self.root = warehouse, root
        for name in ("log_events", "song_records", "log_lines", "log_paths"):
            (root / f"{name}.parquet").mkdir(parents=True)
        self.add(
            log_paths=[
                {"ordinal": ordinal, "json_path": path}
                for ordinal, path in enumerate(MAPPING, 1)
            ]
        )

    def add(self, **tables):
        for name, rows in tables.items():
            table_dir = self.root / f"{name}.parquet"
            pq.write_table(
                make_arrow_table(name, rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )

    def catch_up(self, job, **options):
        return job(
            self.warehouse.spark, str(self.root), self.warehouse.folder.uri, **options
        )


@pytest.fixture
def folder(warehouse, tmp_path):
    return StreamingSourceFolder(warehouse, tmp_path / "data")


@contextmanager
def after_each_batch(action):
    """Call `action(batch_df, label)` after each micro-batch is applied, before it is committed to the checkpoint."""
    original_start = StreamJob.start

    def start_with_hook(job, every=None):
        def apply_batch(batch_df, label):
            job.apply_batch(batch_df, label)
            action(batch_df, label)

        return original_start(replace(job, apply_batch=apply_batch), every)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "start", start_with_hook)
        yield


@contextmanager
def stopped_in_second_batch(job_name=""):
    def inject_failure(batch_df, label):
        if label.endswith(f"{job_name}-1"):
            raise ConnectionError("stopped for the test")

    with after_each_batch(inject_failure), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        yield


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            jobs.stream_load_events,
            [
                (loading.STAGED_LINES, "line_no", [1, 1]),
                (LOAD_ERRORS, "file_path", ["1.json", "2.json"]),
            ],
        ),
        (
            jobs.stream_songplays,
            [
                (SONGPLAYS, "user_id", ["1", "2"]),
                (QUARANTINE_TABLES["songplays"], "violated", ["user_id"]),
            ],
        ),
        (
            jobs.stream_star_refresh,
            [(SONGPLAYS, "user_id", ["1", "2"]), (TIME, "year", [2021])],
        ),
        (jobs.stream_users, [(loading.USER_VERSIONS, "user_id", [1, 2])]),
        (
            jobs.stream_hourly_activity,
            [
                (activity.HOURLY_ACTIVITY, "n_events", [4]),
                (activity.HOURLY_ACTIVITY, "n_late", [2]),
                (activity.LATE_EVENTS, "userid", [1, 1]),
            ],
        ),
        (jobs.stream_listening_sessions, [(visits.VISITS, "n_events", [1, 3])]),
        (
            jobs.stream_trending_artists,
            [(trending.TRENDING_ARTISTS, "n_plays", [2, 2, 2, 2])],
        ),
    ],
)
def test_batch_replay_is_idempotent(warehouse, folder, job, expected):
    def add_source_files(userid):
        events = [
            make_event(userid=userid),
            make_event(userid=None),
            make_event(log_day=dt.date(2021, 1, 4)),
        ]
        # The second line is synthetic and intentionally malformed.
        numbered_lines = enumerate([make_log_line(), "{broken"], 1)
        lines = [
            {"file_path": f"{userid}.json", "line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]
        folder.add(log_events=events, log_lines=lines, song_records=[song()])

    add_source_files(1)
    folder.catch_up(job)
    add_source_files(2)
    with stopped_in_second_batch():
        folder.catch_up(job)
    folder.catch_up(job)
    for spec, column, values in expected:
        assert collect_sorted_rows(warehouse.read(spec), column) == [
            (value,) for value in values
        ]


def test_single_file_backlog_resumes_from_failed_batch(spark, odd_dir, warehouse):
    with stopped_in_second_batch():
        jobs.stream_listening_sessions(spark, odd_dir, warehouse.folder.uri)
    labels = []
    with after_each_batch(lambda batch_df, label: labels.append(label)):
        result_df = jobs.stream_listening_sessions(spark, odd_dir, warehouse.folder.uri)
    assert labels == ["track_visits-1", "track_visits-2"]
    assert_matches_sql(
        result_df, odd_dir, build_expected_sql(jobs.stream_listening_sessions)
    )


def test_single_file_source_picks_up_appended_rows(spark, warehouse, tmp_path):
    for n_events in (1, 3, 3):
        data_dir = samples.write_data_folder(
            tmp_path / "data", log_events=[make_event()] * n_events
        )
        visits_df = jobs.stream_listening_sessions(
            spark, data_dir, warehouse.folder.uri
        )
        assert collect_sorted_rows(visits_df, "n_events") == [(n_events,)]


def test_single_file_source_rejects_trigger_interval_removed_rows_and_changed_path(
    spark, warehouse, tmp_path
):
    def run_stream(folder_name, userid, **options):
        data_dir = samples.write_data_folder(
            tmp_path / folder_name, log_events=[make_event(userid=userid)]
        )
        jobs.stream_users(spark, data_dir, warehouse.folder.uri, **options)

    run_stream("data", 1)
    with pytest.raises(SourceError, match="single file"):
        run_stream("data", 1, every="1 second")
    with pytest.raises(SourceError, match="has lost rows"):
        run_stream("data", 2)
    with pytest.raises(SourceError, match="follows the file"):
        run_stream("other", 1)


def test_small_user_batch_does_not_read_base_table(spark, warehouse):
    def apply(start_id, end_id, ts):
        attribute_exprs = [
            f"'x' AS {name}" for name in ("first_name", "last_name", "gender", "level")
        ]
        ts_exprs = [f"{ts} AS {name}" for name in ("first_ts", "last_ts")]
        job.apply_batch(
            spark.range(start_id, end_id).selectExpr(
                "id AS user_id", *attribute_exprs, *ts_exprs
            ),
            "batch",
        )

    job = loading.track_users(warehouse, samples.make_events_df(spark, []))
    apply(0, 50_000, ts=5)
    with unreadable(list_table_files(warehouse.open(loading.USER_VERSIONS))):
        apply(-1, 1, ts=3)
    versions_df = loading.user_versions(warehouse).filter("user_id < 2")
    assert collect_sorted_rows(versions_df, "user_id", "first_ts", "last_ts") == [
        (-1, 3, 3),
        (0, 3, 5),
        (1, 5, 5),
    ]
    apply(0, 30_000, ts=7)
    assert (
        warehouse.read(loading.USER_CHANGES).isEmpty()
        and warehouse.read(loading.USER_VERSIONS).count() == 50_001
    )


def test_new_song_reads_only_batches_with_matching_plays(warehouse, folder):
    folder.add(log_events=[make_event(song="Other")])
    folder.catch_up(jobs.stream_star_refresh)
    with unreadable(list_table_files(warehouse.open(WAITING_PLAYS))):
        for tables in ({"log_events": [make_event()]}, {"song_records": [song()]}):
            folder.add(**tables)
            folder.catch_up(jobs.stream_star_refresh)
    assert warehouse.read(SONGPLAYS).count() == 1


def test_new_visits_do_not_read_other_weeks(warehouse, folder):
    folder.add(log_events=[make_event(ts=NEW_YEAR_MS - 20 * DAY_MS)])
    folder.catch_up(jobs.stream_listening_sessions)
    with unreadable(list_table_files(warehouse.open(visits.VISITS))):
        for userid in (1, 2):
            folder.add(log_events=[make_event(userid=userid)])
            visits_df = folder.catch_up(jobs.stream_listening_sessions)
    assert collect_sorted_rows(visits_df, "userid") == [(1,), (1,), (2,)]


def test_sync_loads_bundled_files_and_reports_hidden_files(spark, warehouse, tmp_path):
    songs = json.dumps(song(), indent=1) + json.dumps(song(song_id="S2"))
    write_files(
        tmp_path / "raw",
        {
            "log/1": make_log_line() + make_log_line(userid=2),
            "songs/1": songs,
            "songs/_2": songs,
        },
    )
    logs, songs = (
        Prefix.of(spark, f"{tmp_path}/raw/{name}") for name in ("log", "songs")
    )
    sync(warehouse, logs, MAPPING, songs, song_format="bundled", log_format="bundled")
    assert warehouse.read(SONGPLAYS).count() == 4
    assert collect_sorted_rows(warehouse.read(LOAD_ERRORS), "file_path", "reason") == [
        ("songs/_2", "hidden_name")
    ]


@pytest.mark.parametrize("begun_by_file_stream", [False, True])
def test_sync_checkpoints_song_paths_only_for_file_streams(
    spark, warehouse, tmp_path, monkeypatch, begun_by_file_stream
):
    files = {
        f"songs/{i}/a b/{i}.json": json.dumps(song(song_id=f"S{i}")) for i in range(40)
    }
    # The malformed file is synthetic test data.
    write_files(
        tmp_path / "raw",
        files
        | {"songs_2/é+%41.json": "{broken", "songs/empty": "", "other/1": "{broken"},
    )
    logs, songs = (
        Prefix.of(spark, f"{tmp_path}/raw/{name}") for name in ("log", "songs")
    )
    if begun_by_file_stream:
        with monkeypatch.context() as patch:
            patch.setattr("playmart.streaming.sync.is_mounted", lambda prefix: False)
            sync(warehouse, logs, MAPPING, songs)
    sync(warehouse, logs, MAPPING, songs)
    assert Star.of_staging(warehouse).songs.count() == 40
    assert collect_sorted_rows(warehouse.read(LOAD_ERRORS), "file_path") == [
        ("songs_2/é+%41.json",)
    ]
    (checkpoint_file,) = local_path(warehouse.folder.uri).rglob(
        "stage_songs/sources/0/0"
    )
    assert ("39.json" in checkpoint_file.read_text()) == begun_by_file_stream


def test_job_with_trigger_interval_picks_up_new_files_while_running(warehouse, folder):
    folder.add(log_events=[make_event(userid=1)])
    with after_each_batch(
        lambda batch_df, label: folder.add(log_events=[make_event(userid=2)])
    ), stopped_in_second_batch():
        folder.catch_up(jobs.stream_users, every="1 second")
    assert collect_sorted_rows(warehouse.read(loading.USER_VERSIONS), "user_id") == [
        (1,),
        (2,),
    ]


def test_play_joins_to_every_matching_late_arriving_song(warehouse, folder):
    batches = [
        {"log_events": [make_event()]},
        {"song_records": [song()]},
        {"song_records": [song(song_id="S2")]},
    ]
    for n_songplays, tables in enumerate(batches):
        folder.add(**tables)
        folder.catch_up(jobs.stream_star_refresh)
        assert warehouse.read(SONGPLAYS).count() == n_songplays


def test_late_event_merges_visits_across_week_boundary(warehouse, folder):
    monday_ts = NEW_YEAR_MS + 3 * DAY_MS
    before_ts = monday_ts - visits.IDLE_TIMEOUT_MS
    after_ts = monday_ts + visits.IDLE_TIMEOUT_MS
    old_ts = monday_ts - 9 * DAY_MS
    folder.add(log_events=[make_event(ts=ts) for ts in (old_ts, before_ts, after_ts)])
    folder.catch_up(jobs.stream_listening_sessions)
    files_before = list_table_files(warehouse.open(visits.VISITS))
    folder.add(log_events=[make_event(ts=monday_ts, page="Home")])
    merged_df = folder.catch_up(jobs.stream_listening_sessions)
    assert collect_sorted_rows(merged_df) == [
        (1, old_ts, old_ts, 1, 1),
        (1, before_ts, after_ts, 3, 2),
    ]
    assert len(files_before & list_table_files(warehouse.open(visits.VISITS))) == 1


def test_visit_after_idle_gap_preserves_earlier_visits_in_same_week(folder):
    for ts in (NEW_YEAR_MS, NEW_YEAR_MS + DAY_MS):
        folder.add(log_events=[make_event(ts=ts)])
        visits_df = folder.catch_up(jobs.stream_listening_sessions)
    assert collect_sorted_rows(visits_df, "first_ts") == [
        (NEW_YEAR_MS,),
        (NEW_YEAR_MS + DAY_MS,),
    ]


def test_late_play_updates_artist_ranking_only_in_affected_windows(warehouse, folder):
    other_artist_plays = [
        make_event(artist=f"Rival {i}", userid=userid)
        for i in range(10)
        for userid in (1, 2)
    ]
    folder.add(
        log_events=[
            *other_artist_plays,
            make_event(artist="Zed"),
            make_event(artist="Zed", userid=2),
        ]
    )
    assert (
        folder.catch_up(jobs.stream_trending_artists).filter("artist = 'Zed'").isEmpty()
    )
    folder.add(
        log_events=[
            make_event(artist="Zed"),
            make_event(artist="Zed", ts=NEW_YEAR_MS - 3 * trending.SLIDE_MS),
        ]
    )
    rankings_df = folder.catch_up(jobs.stream_trending_artists).filter(
        "artist = 'Zed' AND n_plays > 1"
    )
    assert collect_sorted_rows(rankings_df) == [
        (dt.datetime(2020, 12, 31, 6), 1, "Zed", 3)
    ]


def test_sync_loads_raw_files_exactly_once_and_matches_full_rebuild(
    spark, warehouse, tmp_path
):
    def catch_up():
        sync(
            warehouse,
            Prefix.of(spark, f"{tmp_path}/raw/log"),
            MAPPING,
            Prefix.of(spark, f"{tmp_path}/raw/songs/"),
        )

    write_files(
        tmp_path / "raw",
        {
            "log/a/1.json": make_log_line(song="Later"),
            "songs/1.json": json.dumps(song()),
        },
    )
    catch_up()
    # The first line is synthetic and intentionally malformed.
    late_files = {
        "log_retry/2.json": f"{{broken\n{make_log_line(userid=2)}",
        "songs/B/2.json": json.dumps(song(title="Later")),
    }
    write_files(tmp_path / "raw", late_files)
    os.utime(tmp_path / "raw/log_retry/2.json", (1, 1))
    for failing_job in ("stage_logs", "stage_songs", "sync_songplays"):
        with stopped_in_second_batch(failing_job):
            catch_up()
    for _ in range(2):
        catch_up()
        assert collect_sorted_rows(warehouse.read(STAGING_EVENTS), "userid") == [
            (1,),
            (2,),
        ]
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id") == [("1",), ("2",)]
    assert collect_sorted_rows(warehouse.read(LOAD_ERRORS), "file_path", "line_no") == [
        ("log_retry/2.json", 1)
    ]
    audit_df = audit(warehouse, Star.of_staging(warehouse))
    assert (
        collect_sorted_rows(audit_df, "n_missing", "n_unexpected", "n_repeated")
        == [(0, 0, 0)] * 5
    )


def test_hourly_activity_limits_state_files_regardless_of_shuffle_partitions(
    spark, settings, warehouse, folder
):
    settings({"spark.sql.shuffle.partitions": "500"})
    folder.add(log_events=[make_event()])
    folder.catch_up(jobs.stream_hourly_activity)
    assert len(list(local_path(warehouse.folder.uri).rglob("*.delta"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_batches_run_with_adaptive_execution(folder):
    aqe_flags = []
    folder.add(log_events=[make_event()])
    with after_each_batch(
        lambda batch_df, label: aqe_flags.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
    ):
        folder.catch_up(jobs.stream_songplays)
    assert aqe_flags == ["true"]
