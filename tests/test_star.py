import datetime as dt
from itertools import groupby

import pytest

from playmart.errors import RejectedRowsError
from playmart.plans import jobs
from playmart.plans.inserts import insert
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import (
    ARTISTS,
    QUARANTINE_TABLES,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from tests.compare import (
    assert_rows_equal,
    query_duckdb,
    list_table_files,
    local_path,
    collect_sorted_rows,
)
from tests.samples import NEW_YEAR_MS, make_event, song, make_star_schema


def test_plays_join_songs_on_rounded_duration_and_exact_text(spark):
    unmatched_overrides = [
        {"page": "nextsong"},
        {"song": "Intro "},
        {"artist": "ana"},
        {"length": 200.5},
        {"song": None},
    ]
    events = [
        make_event(),
        make_event(ts=NEW_YEAR_MS + 300),
        *(make_event(userid=2, **overrides) for overrides in unmatched_overrides),
    ]
    songs = [
        song(),
        song(),
        song(song_id=None, duration=200.49),
        song(song_id="S3", title=None),
    ]
    expected = [
        (dt.datetime(2021, 1, 1), "1", "free", song_id, "A1", 1, None, None)
        for song_id in ("S1", None)
    ]
    assert_rows_equal(make_star_schema(spark, events, songs).rows(SONGPLAYS), expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fact_table_contains_all_songplays_with_unique_surrogate_keys(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    facts = jobs.build_songplays(spark, data_dir)
    assert_rows_equal(
        facts.drop("songplay_id"), query_duckdb(data_dir, "FROM songplays")
    )
    assert (
        facts.filter("songplay_id >= 0").select("songplay_id").distinct().count()
        == facts.count()
        > 0
    )


@pytest.mark.parametrize(
    ("spec", "violated"),
    [
        (SONGPLAYS, {"both", "start_time", "user_id"}),
        (SONGS, {"song_id"}),
        (ARTISTS, {"artist_id"}),
        (TIME, {"start_time"}),
    ],
)
def test_null_keys_fail_strict_insert_and_are_quarantined_otherwise(
    spark, warehouse, spec, violated
):
    events = [
        make_event(),
        make_event(ts=None),
        make_event(userid=None),
        make_event(ts=None, userid=None),
    ]
    star = make_star_schema(
        spark, events, [song(), song(song_id=None, artist_id=None, title="Other")]
    )
    with pytest.raises(RejectedRowsError):
        insert(warehouse, star, spec, strict=True)
    assert warehouse.read(spec).count() == 0
    assert insert(warehouse, star, spec).read().count() == 1
    assert {
        row.violated for row in warehouse.read(QUARANTINE_TABLES[spec.name]).collect()
    } == violated


def test_events_with_null_timestamp_are_quarantined_once(spark, warehouse):
    star = make_star_schema(
        spark,
        [
            make_event(),
            make_event(ts=None, iteminsession=4),
            make_event(ts=None, userid=None, page="Home"),
        ],
        [],
    )
    for _ in range(2):
        insert(warehouse, star, TIME)
    quarantined_rows = collect_sorted_rows(
        warehouse.read(QUARANTINE_TABLES["time"]), "userid", "iteminsession", "page"
    )
    assert quarantined_rows == [(1, 4, "NextSong"), (None, None, "Home")]


def test_each_user_maps_to_one_bucket(spark, medium_dir):
    report = jobs.layout_songplays_by_user(spark, medium_dir, buckets=5)
    assert_rows_equal(
        report.drop("bucket"),
        query_duckdb(
            medium_dir, "SELECT user_id, count(*), 1 FROM songplays GROUP BY 1"
        ),
    )
    assert {row.bucket for row in report.collect()} == set(range(5))


def test_songs_are_bucketed_by_artist_and_sorted_by_id(spark, odd_dir):
    layout = jobs.layout_songs_sorted(spark, odd_dir, buckets=3)
    assert_rows_equal(
        layout.select(*SONGS.columns), query_duckdb(odd_dir, "FROM songs")
    )
    rows = layout.orderBy("file_name", "row_in_file").collect()
    assert len({(row.artist_id, row.bucket) for row in rows}) == len(
        {row.artist_id for row in rows}
    )
    for _, file_rows in groupby(rows, key=lambda row: row.file_name):
        positions, ids = zip(*((row.row_in_file, row.song_id) for row in file_rows))
        assert list(positions) == list(range(len(ids))) and list(ids) == sorted(ids)


def test_users_are_stored_sorted_by_id(spark, odd_dir, warehouse):
    jobs.build_users(spark, odd_dir, warehouse.folder.uri)
    stored_users = (
        warehouse.open(USERS)
        .read_files()
        .orderBy("_metadata.file_name", "_metadata.row_index")
    )
    ids = [row.user_id for row in stored_users.collect()]
    assert ids == sorted(ids)


def test_year_filter_prunes_other_partitions(spark, odd_dir, tmp_path):
    counts_by_year = {
        row.year: row.n_rows
        for row in jobs.layout_time_by_year(spark, odd_dir, str(tmp_path)).collect()
    }
    time_table = Warehouse(spark, str(tmp_path)).open(TIME)
    other_year_files = [
        uri for uri in list_table_files(time_table) if "/year=2021/" not in uri
    ]
    for uri in other_year_files:
        local_path(uri).write_text("made unreadable for the test")
    assert (
        other_year_files
        and len(time_table.read().filter("year = 2021").collect())
        == counts_by_year[2021]
    )


def test_export_overwrites_previous_output(spark, small_dir, odd_dir, warehouse):
    jobs.export_wide_songplays(spark, small_dir, warehouse.folder.uri)
    export = jobs.export_wide_songplays(spark, odd_dir, warehouse.folder.uri)
    assert_rows_equal(
        export.select(*SONGPLAYS.inputs), query_duckdb(odd_dir, "FROM songplays")
    )
