"""Propensity models that predict user behaviour in the four weeks after a cutoff from the four weeks before it.

Models are trained on earlier snapshots whose labels were fully observed by the cutoff.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.calendar import DAY_MS, midnight_ms
from playmart.functions.numbers import floor_div
from playmart.models.store import save_model
from playmart.operators.joins import union_all
from playmart.runtime import literal_rows, materialize
from playmart.warehouse import Warehouse

PERIOD_DAYS = 28
# Offsets of the training snapshots, in days before the cutoff.
TRAINING_LAGS = (PERIOD_DAYS, PERIOD_DAYS + 7)
# Feature columns in vector order. Each is transformed with log(1 + x).
FEATURES = (
    "events",
    "active_days",
    "recent_days",
    "idle_days",
    "paid_share",
    "offer_views",
)

_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class PredictionTask:
    """Defines the eligible population and the positive label as SQL predicates on a feature snapshot."""

    name: str
    population: str
    outcome: str


CHURN = PredictionTask("churned", population="events > 0", outcome="later_events = 0")
UPGRADE = PredictionTask(
    "upgraded",
    population="free_events > 0 AND paid_share = 0",
    outcome="later_paid_events > 0",
)


def predict(
    warehouse: Warehouse, events: DataFrame, task: PredictionTask, cutoff: dt.date
) -> DataFrame:
    """Train and save a model, and return each user's predicted probability and observed outcome."""
    daily_activity = materialize(_aggregate_daily_activity(events, cutoff), "user-days")
    history = daily_activity.filter(F.col("day") < 0)
    model = _fit_logistic_regression(
        union_all(_build_feature_snapshot(history, task, -lag) for lag in TRAINING_LAGS)
    )
    save_model(warehouse, task.name, model)
    predictions = model.transform(
        _with_feature_vector(_build_feature_snapshot(daily_activity, task, 0))
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select("userid", F.col("outcome").alias(task.name), probability)


def _aggregate_daily_activity(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Count events per user and day, where day 0 is the cutoff."""
    cutoff_ms = midnight_ms(cutoff)
    start_ms = cutoff_ms - (max(TRAINING_LAGS) + PERIOD_DAYS) * DAY_MS
    end_ms = cutoff_ms + PERIOD_DAYS * DAY_MS
    return (
        events.filter(
            F.col("userid").isNotNull() & F.col("ts").between(start_ms, end_ms - 1)
        )
        .groupBy("userid", floor_div(F.col("ts") - cutoff_ms, DAY_MS).alias("day"))
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("level") == "free").alias("n_free"),
            F.count_if(F.col("level") == "paid").alias("n_paid"),
            F.count_if(F.col("page") == "Upgrade").alias("n_offers"),
        )
    )


def _build_feature_snapshot(
    daily_activity: DataFrame, task: PredictionTask, as_of_day: int
) -> DataFrame:
    """Compute the features and outcome for each user in the task's population on `as_of_day`."""
    day_offset = F.col("day") - as_of_day
    in_lookback = day_offset < 0
    users = (
        daily_activity.filter(day_offset.between(-PERIOD_DAYS, PERIOD_DAYS - 1))
        .groupBy("userid")
        .agg(
            total("n_events", in_lookback).alias("events"),
            F.count_if(in_lookback).alias("active_days"),
            F.count_if(in_lookback & (day_offset >= -7)).alias("recent_days"),
            (-F.max(F.when(in_lookback, day_offset))).alias("idle_days"),
            F.try_divide(
                total("n_paid", in_lookback), total("n_events", in_lookback)
            ).alias("paid_share"),
            total("n_offers", in_lookback).alias("offer_views"),
            total("n_free", in_lookback).alias("free_events"),
            total("n_events", ~in_lookback).alias("later_events"),
            total("n_paid", ~in_lookback).alias("later_paid_events"),
        )
    )
    return users.filter(task.population).select(
        "userid", *FEATURES, F.expr(task.outcome).alias("outcome")
    )


def _with_feature_vector(users: DataFrame) -> DataFrame:
    return users.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURES)))
    )


def _fit_logistic_regression(examples: DataFrame) -> LogisticRegressionModel:
    """Fit with one low-weight prior example per class, so that training succeeds on single-class or empty data."""
    prior = literal_rows(examples.sparkSession, [(False,), (True,)], outcome="boolean")
    weighted = union_all(
        [
            examples.withColumn("weight", F.lit(1.0)),
            prior.withColumn("weight", F.lit(_PRIOR_WEIGHT)),
        ]
    )
    labelled = materialize(
        weighted.fillna(0).withColumn("label", F.col("outcome").cast("double")),
        "examples",
    )
    return LogisticRegression(regParam=0.05, maxIter=30, weightCol="weight").fit(
        _with_feature_vector(labelled)
    )
