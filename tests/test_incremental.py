import datetime as dt

import pytest

from playmart.expected import build_expected_sql
from playmart.functions.calendar import DAY_MS
from playmart.incremental import facts, jobs, users
from playmart.incremental.star import filter_to_played_songs
from playmart.warehouse.ledger import Ledger
from playmart.warehouse.schema import SONGPLAYS, SONGPLAYS_BY_DAY
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    list_table_files,
    collect_sorted_rows,
    unreadable,
)
from tests.samples import (
    NEW_YEAR_MS,
    make_event,
    make_events_df,
    song,
    make_star_schema,
    write_sparse_folder,
)

JANUARY = dt.date(2021, 1, 1)
FEBRUARY = dt.date(2021, 2, 1)


def test_batches_insert_each_play_exactly_once_after_failure(
    spark, odd_dir, warehouse, monkeypatch
):
    original_record = Ledger.record

    def fail_before_recording_january(ledger, entry, /, **details):
        if str(JANUARY) in entry:
            raise ConnectionError
        original_record(ledger, entry, **details)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Ledger, "record", fail_before_recording_january)
        jobs.incremental_songplays(spark, odd_dir, warehouse.folder.uri)
    stored_df = jobs.incremental_songplays(spark, odd_dir, warehouse.folder.uri)

    expected_sql = """
        SELECT * REPLACE (date_trunc('month', first_day)::DATE AS first_day)
        FROM matches WHERE start_time IS NOT NULL AND user_id IS NOT NULL
    """
    assert_rows_equal(
        stored_df.drop("songplay_id"), query_duckdb(odd_dir, expected_sql)
    )
    ids, batches = zip(
        *sorted(collect_sorted_rows(stored_df, "songplay_id", "first_batch"))
    )
    assert (
        len(set(ids)) == len(ids)
        and list(batches) == sorted(batches)
        and len(set(batches)) == 2
    )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        jobs.incremental_songplays(spark, odd_dir, warehouse.folder.uri)
    )


def test_append_new_delivery_is_idempotent(spark, odd_dir, warehouse):
    first_run = collect_sorted_rows(
        jobs.append_new_delivery(spark, odd_dir, warehouse.folder.uri)
    )
    stored_rows = collect_sorted_rows(warehouse.read(SONGPLAYS))
    second_run_df = jobs.append_new_delivery(spark, odd_dir, warehouse.folder.uri)
    assert_rows_equal(
        second_run_df,
        [(name, row_count, 0, row_count) for name, _, _, row_count in first_run],
    )
    assert collect_sorted_rows(warehouse.read(SONGPLAYS)) == stored_rows


def test_monthly_batch_with_new_events_is_merged_again(spark, warehouse, monkeypatch):
    for n_events in (1, 3):
        batch = make_star_schema(
            spark, [make_event(userid=userid) for userid in range(n_events)], [song()]
        )
        facts.merge_batch(warehouse, batch, JANUARY)
    monkeypatch.delattr(facts, "merge_table")
    facts.merge_batch(warehouse, batch, JANUARY)
    assert collect_sorted_rows(
        facts.with_first_batch(warehouse), "user_id", "first_batch"
    ) == [(user, JANUARY) for user in "012"]


def test_catalog_prefilter_preserves_all_matches(spark, odd_dir, warehouse):
    batch = make_star_schema(
        spark,
        [make_event(), make_event(song="Seen", page="Home")],
        [song(), song(title="Seen"), song(title=None)],
    )
    assert collect_sorted_rows(filter_to_played_songs(batch).songs, "title") == [
        ("Intro",)
    ]
    stored_df = jobs.incremental_songplays(spark, odd_dir, warehouse.folder.uri)
    assert_rows_equal(
        stored_df.select(*SONGPLAYS.inputs), query_duckdb(odd_dir, "FROM songplays")
    )


def test_backfill_rewrites_only_partitions_with_new_rows(spark, warehouse):
    def make_event_on_day(day, **overrides):
        return make_event(ts=NEW_YEAR_MS + (day - 1) * DAY_MS, **overrides)

    facts.append_by_day(
        warehouse,
        make_star_schema(
            spark,
            [make_event_on_day(1), make_event_on_day(2), make_event_on_day(3)],
            [song()],
        ),
    )
    table = warehouse.open(SONGPLAYS_BY_DAY)
    files_before = list_table_files(table)
    late_batch = make_star_schema(
        spark,
        [make_event_on_day(2), make_event_on_day(3, userid=2), make_event_on_day(4)],
        [song()],
    )
    facts.backfill(warehouse, late_batch)
    files_after = list_table_files(table)
    unchanged_partitions = {path.split("/")[-2] for path in files_before & files_after}
    assert unchanged_partitions == {"play_date=2021-01-01", "play_date=2021-01-02"}
    assert sorted(row.play_date.day for row in table.read().collect()) == [
        1,
        2,
        3,
        3,
        4,
    ]
    facts.backfill(warehouse, late_batch)
    assert list_table_files(table) == files_after


def test_rematched_plays_move_from_pending_to_fact_table(spark, warehouse):
    events = [
        make_event(),
        make_event(song="Later"),
        make_event(song="Never"),
        make_event(song="Later", userid=None),
    ]
    facts.store_unmatched_plays(warehouse, make_star_schema(spark, events, [song()]))
    new_songs_df = make_star_schema(
        spark, [], [song(song_id="S2"), song(song_id="S3", title="Later")]
    ).songs
    assert collect_sorted_rows(
        facts.rematch_pending_plays(warehouse, new_songs_df), "song_id"
    ) == [("S3",)]
    assert facts.rematch_pending_plays(warehouse, new_songs_df).isEmpty()
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "song_id") == [("S3",)]
    assert collect_sorted_rows(warehouse.read(facts.PENDING_PLAYS), "song") == [
        ("Never",)
    ]


def test_late_event_does_not_overwrite_newer_user_record(spark, warehouse):
    for ts, level in [(20, None), (10, "paid"), (20, None)]:
        users.upsert_users(
            warehouse, make_events_df(spark, [make_event(ts=ts, level=level)])
        )
        assert collect_sorted_rows(
            warehouse.read(users.CURRENT_USERS), "last_ts", "level"
        ) == [(20, None)]


def test_late_event_splits_existing_scd2_version(spark, warehouse):
    on_time_events = [
        make_event(ts=10),
        make_event(ts=30),
        make_event(ts=40, level="paid"),
        make_event(userid=2, ts=5),
    ]
    users.merge_level_history(warehouse, make_events_df(spark, on_time_events), JANUARY)
    for _ in range(2):
        users.merge_level_history(
            warehouse,
            make_events_df(spark, [make_event(ts=20, level="paid")]),
            FEBRUARY,
        )
        assert_rows_equal(
            warehouse.read(users.LEVEL_HISTORY),
            [
                (1, 1, "free", 10, 20, False),
                (1, 2, "paid", 20, 30, False),
                (1, 3, "free", 30, 40, False),
                (1, 4, "paid", 40, None, True),
                (2, 1, "free", 5, None, True),
            ],
        )


def test_unchanged_level_observation_starts_new_version_after_late_split(
    spark, warehouse
):
    for day, (ts, level) in enumerate([(10, "free"), (30, "free"), (20, "paid")], 1):
        users.merge_level_history(
            warehouse,
            make_events_df(spark, [make_event(ts=ts, level=level)]),
            JANUARY.replace(day=day),
        )
    assert collect_sorted_rows(
        warehouse.read(users.LEVEL_HISTORY), "version", "valid_from_ts"
    ) == [(1, 10), (2, 20), (3, 30)]


def test_level_change_does_not_read_observations_from_earlier_periods(spark, warehouse):
    users.merge_level_history(warehouse, make_events_df(spark, [make_event()]), JANUARY)
    later_ts = NEW_YEAR_MS + 90 * DAY_MS
    with unreadable(list_table_files(warehouse.open(users.LEVEL_OBSERVATIONS))):
        events = [make_event(ts=later_ts, level="paid"), make_event(ts=5, level="paid")]
        users.merge_level_history(warehouse, make_events_df(spark, events), FEBRUARY)
    version_starts = collect_sorted_rows(
        warehouse.read(users.LEVEL_HISTORY), "version", "valid_from_ts"
    )
    assert version_starts == [(1, 5), (2, NEW_YEAR_MS), (3, later_ts)]


@pytest.mark.parametrize(
    "job",
    [jobs.user_level_history, jobs.upsert_current_users, jobs.backfill_songplay_days],
)
def test_sparse_out_of_order_batches_match_expected_sql(spark, tmp_path, job):
    data_dir = write_sparse_folder(tmp_path / "sparse")
    assert_matches_sql(job(spark, data_dir), data_dir, build_expected_sql(job))


def test_song_catalog_upsert_is_idempotent(spark, odd_dir, warehouse):
    first_run = collect_sorted_rows(
        jobs.upsert_song_catalog(spark, odd_dir, warehouse.folder.uri)
    )
    assert {row[-1] for row in first_run} == {"inserted", "updated", "unchanged"}
    second_run_df = jobs.upsert_song_catalog(spark, odd_dir, warehouse.folder.uri)
    assert_rows_equal(second_run_df, [(*row[:-1], "unchanged") for row in first_run])
