"""Tests for approximation accuracy, fuzzy matching against brute force, and data quality checks on invalid input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playmart.errors import RejectedRowsError
from playmart.functions.calendar import MINUTE_MS
from playmart.plans.inserts import load_history
from playmart.quality import deliveries, jobs, profiling, repairs, validation
from playmart.sources.dataset import Dataset
from playmart.warehouse.schema import SONGPLAYS
from tests.compare import (
    assert_rows_equal,
    query_duckdb,
    edit_distance,
    collect_sorted_rows,
)
from tests.samples import make_event, make_events_df, song, make_star_schema


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    key_queries = {
        "user": "userid FROM events",
        "session": "sessionid FROM events",
        "second": "start_time FROM events",
        "track": "artist || chr(0) || song FROM events",
        "song": "song_id FROM records",
        "artist": "artist_id FROM records",
    }
    report = {
        row.key_name: row
        for row in jobs.approx_key_cardinality(spark, data_dir).collect()
    }
    assert report.keys() == key_queries.keys()
    for name, key_query in key_queries.items():
        query = f"SELECT count(k), count(DISTINCT k) FROM (SELECT {key_query}) AS t (k)"
        ((n_rows, n_distinct),) = query_duckdb(data_dir, query)
        assert report[name].n_rows == n_rows
        assert report[name].n_distinct == pytest.approx(n_distinct, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT level, list(length ORDER BY length) FROM plays WHERE length IS NOT NULL GROUP BY ALL"
    lengths = dict(query_duckdb(data_dir, query))
    report = jobs.approx_play_length_quantiles(spark, data_dir).collect()
    assert len(report) == 4 * len(lengths)
    for level, percentile, n_events, seconds in report:
        assert n_events == len(lengths[level])
        ranks = [
            rank for rank, length in enumerate(lengths[level], 1) if length == seconds
        ]
        assert (
            min(abs(rank - percentile / 100 * n_events) for rank in ranks)
            <= 0.001 * n_events + 1
        )


def test_all_heavy_hitters_are_found_with_exact_counts(spark, data_dir):
    query = """
        SELECT artist, song, seconds, count(*) FROM plays WHERE COLUMNS('^(artist|song|seconds)$') IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
    """
    assert_rows_equal(
        jobs.approx_heavy_tracks(spark, data_dir), query_duckdb(data_dir, query)
    )


def test_heavy_hitters_at_threshold_are_found_in_long_tail(spark):
    """Cover a track spread evenly across partitions, one in a single partition, and one a play below the threshold."""
    title_expr = """CASE WHEN id % 500 = 0 THEN 'even' WHEN id <= 400 THEN 'local' WHEN id % 500 = 1 THEN 'short'
        ELSE CAST(id AS string) END AS song"""
    events = spark.range(200_000, numPartitions=8).selectExpr(
        "'NextSong' page", "'a' artist", "1D length", title_expr
    )
    assert collect_sorted_rows(
        profiling.find_heavy_hitter_tracks(events), "song", "n_events"
    ) == [("even", 400), ("local", 400)]


def test_fuzzy_matching_agrees_with_brute_force(spark, data_dir):
    def normalize(text):
        return text.strip(" ").lower()

    join_key = "artist, song, seconds"
    unmatched_tracks = query_duckdb(
        data_dir, f"SELECT {join_key} FROM plays EXCEPT SELECT {join_key} FROM records"
    )
    catalog = [
        row
        for row in query_duckdb(data_dir, f"SELECT {join_key}, song_id FROM records")
        if None not in row
    ]
    expected = []
    for artist, song, seconds in (
        track for track in unmatched_tracks if None not in track
    ):
        candidates = [
            (
                edit_distance(normalize(song), normalize(title)),
                abs(seconds - duration),
                song_id,
            )
            for artist_name, title, duration, song_id in catalog
            if abs(seconds - duration) <= 2
            and normalize(artist_name) == normalize(artist)
        ]
        if candidates and min(candidates)[0] <= 2:
            distance, duration_diff, song_id = min(candidates)
            expected.append((artist, song, seconds, song_id, distance, duration_diff))
    assert expected
    assert_rows_equal(jobs.recover_near_matches(spark, data_dir), expected)


def test_volume_check_flags_missing_low_and_high_volume_days(spark):
    first_day = dt.date(2021, 1, 4)
    daily_counts = [9] * 7 + [0, 5, 14, 6, 13, 9, 9, 9]
    events = [
        make_event(log_day=first_day + dt.timedelta(day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    report = deliveries.check_daily_volume(make_events_df(spark, events))
    statuses = [row.verdict for row in report.orderBy("log_day").collect()]
    assert statuses == ["no_baseline"] * 7 + ["missing", "low", "high"] + ["usual"] * 5


def test_imputation_recovers_held_out_values(spark, medium_dir):
    event_key = ["sessionid", "iteminsession"]
    events = Dataset(spark, medium_dir).log_events()
    is_held_out = F.pmod(F.xxhash64(*event_key), F.lit(20)) == 0
    ground_truth = (
        events.filter(is_held_out)
        .select(*event_key, "userid", "ts")
        .dropna()
        .distinct()
    )

    def mask_held_out(column):
        return events.withColumn(column, F.when(~is_held_out, F.col(column)))

    imputed_users = ground_truth.join(
        repairs.infer_missing_users(mask_held_out("userid")), [*event_key, "ts"]
    )
    assert (
        imputed_users.filter("proposed_userid = userid").count()
        > 0.9 * imputed_users.count()
    )
    assert (
        imputed_users.filter("proposed_userid != userid").count()
        < 0.01 * imputed_users.count()
    )
    imputed_times = ground_truth.join(
        repairs.interpolate_event_times(mask_held_out("ts")).drop("ts"),
        [*event_key, "userid"],
    )
    assert (
        imputed_times.filter(f"abs(proposed_ts - ts) < {10 * MINUTE_MS}").count()
        > 0.9 * imputed_times.count()
    )


def test_audit_detects_missing_unexpected_and_duplicate_rows(spark, warehouse):
    for userids in ([1, 2], [2]):
        load_history(
            warehouse,
            make_star_schema(
                spark, [make_event(userid=userid) for userid in userids], [song()]
            ),
        )
    report = validation.audit(
        warehouse,
        make_star_schema(
            spark, [make_event(userid=userid) for userid in (2, 3, 4)], [song()]
        ),
    )
    drift_counts = (3, 3, 2, 1, 1)
    duplicate_counts = (2, 1, 0, 0, 1)
    expected = {
        "songplays": drift_counts,
        "users": drift_counts,
        "songs": duplicate_counts,
        "artists": duplicate_counts,
        "time": duplicate_counts,
    }
    assert {row[0]: row[1:] for row in collect_sorted_rows(report)} == expected


def test_validation_does_not_modify_existing_warehouse(spark, warehouse):
    load_history(warehouse, make_star_schema(spark, [make_event()], [song()]))
    assert validation.find_duplicate_keys(warehouse).n_tables == 0
    assert (
        collect_sorted_rows(validation.count_table_rows(warehouse), "n_rows")
        == [(1,)] * 7
    )


def test_top_five_duplicate_keys_are_reported_with_numeric_tie_break(spark, warehouse):
    version_counts = {100: 3, 9: 2, 10: 2, 11: 2, 12: 2, 13: 2, 1: 1}
    events = [
        make_event(userid=userid, firstname=str(version))
        for userid, count in version_counts.items()
        for version in range(count)
    ]
    load_history(warehouse, make_star_schema(spark, events, [song(), song(year=1999)]))
    top_duplicates, n_tables = validation.find_duplicate_keys(warehouse)
    expected_users = [
        ("users", "user_id", rank, str(key), version_counts[key])
        for rank, key in enumerate([100, 9, 10, 11, 12], 1)
    ]
    assert_rows_equal(
        top_duplicates, [*expected_users, ("songs", "song_id", 1, "S1", 2)]
    )
    assert n_tables == 2


def test_strict_null_check_fails_before_writing_fact_table(spark, odd_dir, warehouse):
    with pytest.raises(RejectedRowsError):
        jobs.not_null_check(spark, odd_dir, warehouse.folder.uri, strict=True)
    assert not warehouse.exists(SONGPLAYS)
