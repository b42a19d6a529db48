"""Tests that evaluate models and approximations against holdout data or exact values."""

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from playmart.analytics.jobs import approx_artist_listeners
from playmart.functions.calendar import DAY_MS, midnight_ms
from playmart.models import anomalies, embeddings, jobs, propensity, rhythms
from playmart.plans.star import Star
from playmart.sources.dataset import Dataset
from playmart.warehouse.schema import SONGPLAYS
from tests.compare import assert_rows_equal, query_duckdb, collect_sorted_rows
from tests.samples import NEW_YEAR_MS, make_event, make_events_df


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area_under_curve(positive_scores, negative_scores):
    differences = np.subtract.outer(
        np.asarray(positive_scores), np.asarray(negative_scores)
    )
    return (np.sign(differences).mean() + 1) / 2


def songs_by_user(data_dir, comparison_op):
    query = f"""
        SELECT user_id::BIGINT, list(DISTINCT song_id) FROM songplays
        WHERE song_id IS NOT NULL AND start_time {comparison_op} DATE '{jobs.RECOMMENDATION_CUTOFF}' GROUP BY ALL
    """
    return {user: set(songs) for user, songs in query_duckdb(data_dir, query)}


def validate_recommendations(recommendations, train_songs):
    """Assert that recommendations are complete, unplayed and ranked by score, then return the song IDs per user."""
    rows_by_user = defaultdict(list)
    for row in recommendations.orderBy("place").collect():
        rows_by_user[row.user_id].append(row)
    known_songs = set().union(*train_songs.values())
    assert rows_by_user.keys() <= train_songs.keys()
    for user, songs in train_songs.items():
        expected_ranks = list(range(1, min(10, len(known_songs - songs)) + 1))
        assert [row.place for row in rows_by_user[user]] == expected_ranks
        assert len(
            {row.song_id for row in rows_by_user[user]} & (known_songs - songs)
        ) == len(expected_ranks)
        assert [row.score for row in rows_by_user[user]] == sorted(
            (row.score for row in rows_by_user[user]), reverse=True
        )
    return {
        user: {row.song_id for row in user_rows}
        for user, user_rows in rows_by_user.items()
    }


def test_recommendations_approach_popularity_baseline_with_higher_coverage(
    spark, medium_dir, tmp_path
):
    train_songs = songs_by_user(medium_dir, "<")
    holdout_songs = songs_by_user(medium_dir, ">=")
    als_recs = validate_recommendations(
        jobs.recommend_songs(spark, medium_dir, str(tmp_path)), train_songs
    )
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_recs = {
        user: set([song for song in ranked_songs if song not in songs][:10])
        for user, songs in train_songs.items()
    }

    def count_hits(recs_by_user):
        return sum(
            bool(songs & holdout_songs.get(user, set()))
            for user, songs in recs_by_user.items()
        )

    assert count_hits(als_recs) >= 0.9 * count_hits(baseline_recs) > 0
    assert len(set().union(*als_recs.values())) >= 2 * len(
        set().union(*baseline_recs.values())
    )
    (model_path,) = tmp_path.glob("models/recommendations/*/model")
    assert ALSModel.load(str(model_path)).userFactors.count() == len(train_songs)


def test_users_with_few_unplayed_songs_get_fewer_recommendations(spark, odd_dir):
    recs_by_user = validate_recommendations(
        jobs.recommend_songs(spark, odd_dir), songs_by_user(odd_dir, "<")
    )
    assert min(map(len, recs_by_user.values())) < 10


def test_song_embeddings_separate_holdout_transitions_from_random_pairs(
    spark, medium_dir
):
    star = Star.of_history(spark, medium_dir)
    train_plays = star.rows(SONGPLAYS).where("start_time < TIMESTAMP_NTZ '2021-01-11'")
    rows = embeddings.embed_songs(train_plays, star.songs).collect()
    assert sorted((row.song_id,) for row in rows) == sorted(
        query_duckdb(medium_dir, "SELECT DISTINCT song_id FROM songs")
    )
    assert all(
        np.linalg.norm(row.embedding) == pytest.approx(float(row.basis != "none"))
        for row in rows
    )

    vectors = {row.song_id: np.array(row.embedding) for row in rows}
    query = """
        SELECT song_id, lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time, song_id) AS next_id
        FROM songplays WHERE start_time >= DATE '2021-01-11' QUALIFY next_id != song_id ORDER BY ALL
    """
    current_vectors, next_vectors = (
        np.array([vectors[song] for song in song_ids])
        for song_ids in zip(*query_duckdb(medium_dir, query))
    )
    # Shuffling preserves song frequencies, so popularity alone gives an AUC of 0.5.
    shuffled = np.random.default_rng(0).permutation(next_vectors)
    assert (
        area_under_curve(
            (current_vectors * next_vectors).sum(axis=1),
            (current_vectors * shuffled).sum(axis=1),
        )
        > 0.65
    )


@pytest.mark.parametrize(
    ("question", "population", "outcome", "least_area"),
    [
        (propensity.CHURN, "bool_or(is_before)", "bool_and(is_before)", 0.65),
        (
            propensity.UPGRADE,
            "count_if(is_before AND level = 'free') > 0 AND count_if(is_before AND level = 'paid') = 0",
            "count_if(NOT is_before AND level = 'paid') > 0",
            0.6,
        ),
    ],
)
def test_predictions_meet_auc_threshold_without_data_leakage(
    spark, large_dir, warehouse, tmp_path, question, population, outcome, least_area
):
    cutoff = jobs.PREDICTION_CUTOFF
    events = Dataset(spark, large_dir).log_events()
    predictions = propensity.predict(warehouse, events, question, cutoff)
    query = f"""
        SELECT userid, {outcome}
        FROM (SELECT *, instant::DATE - DATE '{cutoff}' AS day, day < 0 AS is_before FROM events)
        WHERE userid IS NOT NULL AND day BETWEEN -28 AND 27 GROUP BY userid HAVING {population}
    """
    assert_rows_equal(predictions.drop("probability"), query_duckdb(large_dir, query))
    scores = {
        label: [row[2] for row in predictions.collect() if row[1] is label]
        for label in (True, False)
    }
    assert area_under_curve(scores[True], scores[False]) >= least_area
    (model_path,) = tmp_path.glob(f"warehouse/models/{question.name}/*/model")
    assert LogisticRegressionModel.load(str(model_path)).numFeatures == len(
        propensity.FEATURES
    )

    history_only_predictions = propensity.predict(
        warehouse, events.where(F.col("ts") < midnight_ms(cutoff)), question, cutoff
    )
    assert_rows_equal(
        history_only_predictions.drop(question.name),
        collect_sorted_rows(predictions.drop(question.name)),
    )


@pytest.mark.parametrize("days_ago", [[1], [1, 30]])
def test_predictions_handle_empty_or_single_class_training_data(
    spark, warehouse, days_ago
):
    events = make_events_df(
        spark, [make_event(ts=NEW_YEAR_MS - days * DAY_MS) for days in days_ago]
    )
    (row,) = propensity.predict(
        warehouse, events, propensity.CHURN, dt.date(2021, 1, 1)
    ).collect()
    assert row.churned and 0 < row.probability <= 0.5


def test_segments_explain_most_of_the_variance(spark, medium_dir, warehouse):
    segments = jobs.listener_segments(spark, medium_dir, warehouse.folder.uri)
    query = """
        SELECT userid, avg((part = 0)::INT), avg((part = 1)::INT), avg((part = 2)::INT), avg((part = 3)::INT)
        FROM (SELECT DISTINCT userid, ts, artist, song, hour(instant) // 6 AS part FROM plays)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY userid
    """
    assert_rows_equal(segments.drop("segment"), query_duckdb(medium_dir, query))
    listeners = segments.toPandas()
    shares = listeners[list(rhythms.DAY_PARTS)]
    within_cluster_sse = (
        ((shares - shares.groupby(listeners.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse <= 0.3 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert warehouse.read(rhythms.SEGMENT_CENTRES).count() == 4


def test_identical_listeners_share_a_segment(spark, warehouse):
    segments = rhythms.segment_listeners(
        warehouse, make_events_df(spark, [make_event(userid=1), make_event(userid=2)])
    )
    assert collect_sorted_rows(segments, "segment") == [(0,), (0,)]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_dir):
    cutoff = midnight_ms(jobs.FORECAST_CUTOFF)
    forecast = jobs.forecast_hourly_plays(spark, large_dir)
    query = f"""
        SELECT floor((ts - {cutoff}) / 3600000)::INT, count(*)
        FROM (SELECT DISTINCT userid, ts, artist, song FROM plays) WHERE COLUMNS(*) IS NOT NULL GROUP BY 1
    """
    hourly_counts = Counter(dict(query_duckdb(large_dir, query)))
    forecast_pdf = forecast.orderBy("hour_start").toPandas()
    assert list(forecast_pdf.n_plays) == [hourly_counts[hour] for hour in range(168)]
    baseline = np.mean([hourly_counts[hour] for hour in range(-28 * 24, 0)])
    assert (forecast_pdf.forecast - forecast_pdf.n_plays).abs().mean() <= 0.8 * (
        baseline - forecast_pdf.n_plays
    ).abs().mean()

    train_events = Dataset(spark, large_dir).log_events().where(F.col("ts") < cutoff)
    assert_rows_equal(
        rhythms.forecast_week(train_events, jobs.FORECAST_CUTOFF).drop("n_plays"),
        collect_sorted_rows(forecast.drop("n_plays")),
    )


def test_shared_and_bot_accounts_have_highest_anomaly_scores(spark, medium_dir):
    shared_account_id, bot_id = 77, -1
    # Simulate a bot that plays one track every 31 seconds for a day.
    bot_events = [
        make_event(userid=bot_id, ts=NEW_YEAR_MS + offset_ms)
        for offset_ms in range(0, DAY_MS, 31_000)
    ]
    scores = anomalies.score_account_anomalies(
        Dataset(spark, medium_dir).log_events().union(make_events_df(spark, bot_events))
    )
    top_anomalies = {
        row.userid: row.main_signal for row in scores.orderBy(F.desc("score")).take(2)
    }
    assert (
        top_anomalies.keys() == {shared_account_id, bot_id}
        and top_anomalies[bot_id] == "plays_per_track"
    )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_approx_listener_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT artist_id, date_trunc('month', start_time)::DATE AS month, count(*), count(DISTINCT user_id)
        FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id, ROLLUP (month)
    """
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.03, abs=1)
        for row in query_duckdb(data_dir, query)
    }
    assert {
        row[:3]: row[3] for row in approx_artist_listeners(spark, data_dir).collect()
    } == expected
