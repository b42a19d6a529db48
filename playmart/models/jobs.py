"""Model jobs over the history in a data directory. Without `warehouse_dir` they write to a temporary warehouse.

Data at or after a job's `cutoff` is excluded from training, so it can be used as a holdout set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.models import (
    anomalies,
    embeddings,
    propensity,
    recommendations,
    rhythms,
    transitions,
)
from playmart.plans.star import Star
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import SONGPLAYS

PREDICTION_CUTOFF = dt.date(2021, 1, 4)
RECOMMENDATION_CUTOFF = dt.date(2021, 1, 18)
FORECAST_CUTOFF = dt.date(2021, 1, 25)


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = RECOMMENDATION_CUTOFF,
) -> DataFrame:
    """Rank the top ten unplayed songs for each listener by factorising the user-song interaction matrix.

    Saves the model under `models/`, then writes and returns the `recommendations` table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    train_df = (
        Star.of_history(spark, data_dir)
        .rows(SONGPLAYS)
        .filter(F.col("start_time").cast("date") < cutoff)
    )
    return warehouse.replace(
        recommendations.RECOMMENDATIONS,
        recommendations.train_and_recommend(warehouse, train_df),
    ).read()


def song_embeddings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Embed every catalogue song so that songs played next to the same songs have similar vectors.

    Songs without adjacent plays fall back to their artist's mean (see `basis`). Writes and returns `song_vectors`.
    """
    star = Star.of_history(spark, data_dir)
    vectors = embeddings.embed_songs(star.valid_candidates(SONGPLAYS), star.songs)
    return (
        Warehouse(spark, warehouse_dir).replace(embeddings.SONG_VECTORS, vectors).read()
    )


def next_track_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return `next_tracks`, the three most frequent successors of each track, for autoplay.

    `probability` is a successor's share of all transitions from the track, excluding self-transitions.
    """
    model = transitions.top_next_tracks(Dataset(spark, data_dir).log_events())
    return (
        Warehouse(spark, warehouse_dir).replace(transitions.NEXT_TRACKS, model).read()
    )


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = PREDICTION_CUTOFF,
) -> DataFrame:
    """For each user active in the four weeks before the cutoff, predict the probability of no events in the next four.

    Saves the model under `models/`. `churned` holds the observed outcome.
    """
    events = Dataset(spark, data_dir).log_events()
    return propensity.predict(
        Warehouse(spark, warehouse_dir), events, propensity.CHURN, cutoff
    )


def predict_upgrade(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: dt.date = PREDICTION_CUTOFF,
) -> DataFrame:
    """For each free user in the four weeks before the cutoff, predict the probability of upgrading in the next four.

    Saves the model under `models/`. `upgraded` holds the observed outcome.
    """
    events = Dataset(spark, data_dir).log_events()
    return propensity.predict(
        Warehouse(spark, warehouse_dir), events, propensity.UPGRADE, cutoff
    )


def listener_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster listeners into four segments by their shares of night, morning, afternoon and evening plays.

    Returns each listener's shares and segment, and writes the cluster centres to `segment_centres`.
    """
    return rhythms.segment_listeners(
        Warehouse(spark, warehouse_dir), Dataset(spark, data_dir).log_events()
    )


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: dt.date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast play counts for the 168 hours from the cutoff using the preceding weeks' daily and weekly seasonality.

    `n_plays` holds the actual count for each hour.
    """
    return rhythms.forecast_week(Dataset(spark, data_dir).log_events(), cutoff)


def unusual_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for signs of sharing or automation, so that their plays can be excluded from charts and payouts.

    Returns the signal values, a non-negative anomaly score and the top contributing signal.
    """
    return anomalies.score_account_anomalies(Dataset(spark, data_dir).log_events())
