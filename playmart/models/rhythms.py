"""Listener segmentation by time of day and play forecasting by hour of week."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.calendar import (
    HOUR_MS,
    HOURS_PER_WEEK,
    hour_of_day,
    midnight_ms,
    to_second,
)
from playmart.functions.events import select_complete_plays
from playmart.functions.numbers import floor_div, truncating_div
from playmart.runtime import run_concurrently, literal_rows, materialize
from playmart.warehouse import TableSpec, Warehouse

# Six-hour buckets starting at midnight UTC.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

SEGMENT_CENTRES = TableSpec(
    "segment_centres",
    {"segment": "int", **dict.fromkeys(DAY_PARTS, "double")},
    primary_key="segment",
)

_KMEANS_RUNS = 3


def segment_listeners(
    warehouse: Warehouse, events: DataFrame, n_segments: int = 4
) -> DataFrame:
    """Cluster listeners by their share of plays in each day part, and save the cluster centres."""
    day_part = truncating_div(hour_of_day("ts"), 6)
    shares = [
        (F.count_if(day_part == index) / F.count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    ]
    listeners = materialize(
        select_complete_plays(events).distinct().groupBy("userid").agg(*shares),
        "day-parts",
    )
    centres, segments = _fit_kmeans(listeners, n_segments)
    centre_rows = [(segment, *centre) for segment, centre in enumerate(centres)]
    warehouse.replace(
        SEGMENT_CENTRES,
        literal_rows(warehouse.spark, centre_rows, **SEGMENT_CENTRES.columns),
    )
    return segments


def _fit_kmeans(
    listeners: DataFrame, n_segments: int
) -> tuple[list[Sequence[float]], DataFrame]:
    """Fit k-means with several seeds and keep the lowest-cost model, to guard against poor local optima.

    K-means needs two distinct points; with fewer, all listeners are assigned to segment 0.
    """
    distinct_points = listeners.select(*DAY_PARTS).distinct().take(2)
    if len(distinct_points) < 2:
        return distinct_points, listeners.withColumn("segment", F.lit(0))
    points = listeners.withColumn("features", array_to_vector(F.array(*DAY_PARTS)))
    fit_tasks = (
        partial(KMeans(k=n_segments, seed=seed, predictionCol="segment").fit, points)
        for seed in range(_KMEANS_RUNS)
    )
    model = min(
        run_concurrently(points.sparkSession, fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    return model.clusterCenters(), model.transform(points).drop("features")


def forecast_week(
    events: DataFrame, cutoff: dt.date, n_weeks: int = 4, decay: float = 0.8
) -> DataFrame:
    """Return forecast and actual play counts for the 168 hours starting at the cutoff.

    The model is a Poisson regression on hour of day and day of week over the `n_weeks` before the cutoff, with each
    week weighted `decay` times the following week. It has a closed-form solution: hour total * day total / week total.
    """
    cutoff_ms = midnight_ms(cutoff)
    week_ms = HOURS_PER_WEEK * HOUR_MS
    offset_ms = F.col("ts") - cutoff_ms
    week_offset = floor_div(offset_ms, week_ms)
    weight = F.pow(decay, -week_offset - 1) / sum(decay**lag for lag in range(n_weeks))
    counts = (
        select_complete_plays(events)
        .filter(
            F.col("ts").between(cutoff_ms - n_weeks * week_ms, cutoff_ms + week_ms - 1)
        )
        .distinct()
        .groupBy(
            F.pmod(floor_div(offset_ms, HOUR_MS), F.lit(HOURS_PER_WEEK)).alias("slot")
        )
        .agg(
            F.count_if(week_offset == 0).alias("n_plays"),
            total(weight, where=week_offset < 0).alias("typical"),
        )
    )
    slots = literal_rows(
        events.sparkSession, [(slot,) for slot in range(HOURS_PER_WEEK)], slot="bigint"
    )
    hour_window = Window.partitionBy(F.col("slot") % 24)
    day_window = Window.partitionBy(truncating_div("slot", 24))
    hourly = (
        slots.join(counts, "slot", "left")
        .fillna(0)
        .withColumn("hour_total", F.sum("typical").over(hour_window))
    )
    day_share = F.try_divide(
        F.sum("typical").over(day_window), F.sum("hour_total").over(day_window)
    )
    return hourly.select(
        to_second(F.col("slot") * HOUR_MS + cutoff_ms).alias("hour_start"),
        "n_plays",
        F.coalesce(F.col("hour_total") * day_share, F.lit(0.0)).alias("forecast"),
    )
