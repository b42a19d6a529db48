"""Anomaly detection for shared and automated accounts, based on unusually high listening activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.calendar import HOUR_MS
from playmart.functions.events import is_play
from playmart.functions.numbers import floor_div
from playmart.runtime import materialize

# Locations, clients and multi-location hours indicate sharing; play rate, active hours and repeats indicate automation.
SIGNALS = (
    "n_locations",
    "n_clients",
    "parallel_hours",
    "peak_hourly_plays",
    "hours_per_day",
    "plays_per_track",
)

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816
# Lower bound on the deviation, so that tiny differences in a near-constant signal don't produce huge scores.
_MIN_DEVIATION = 0.25


def score_account_anomalies(events: DataFrame) -> DataFrame:
    """Return the `SIGNALS`, a non-negative `score` and the top contributing signal for each account with a play.

    Each signal is log-transformed and converted to a robust z-score, so outliers cannot mask themselves by inflating
    the deviation. The score is the L2 norm of the positive z-scores.
    """
    accounts = materialize(_compute_account_signals(events), "account-signals")
    quantiles = accounts.agg(
        *(
            F.percentile_approx(F.log1p(name), [0.5, 0.9]).alias(name)
            for name in SIGNALS
        )
    ).first()
    z_scores = {
        name: _positive_robust_z_score(name, *(quantiles[name] or (0.0, 0.0)))
        for name in SIGNALS
    }
    named_scores = [
        F.struct(z_score.alias("size"), F.lit(name).alias("name"))
        for name, z_score in z_scores.items()
    ]
    top_signal = F.greatest(*named_scores)
    score = F.sqrt(sum(z_score**2 for z_score in z_scores.values()))
    return accounts.withColumns(
        {
            "score": score,
            "main_signal": F.when(top_signal["size"] > 0, top_signal["name"]),
        }
    )


def _positive_robust_z_score(signal: str, median: float, p90: float) -> Column:
    deviation = max((p90 - median) / _P90_Z_SCORE, _MIN_DEVIATION)
    return F.greatest((F.log1p(signal) - median) / deviation, F.lit(0.0))


def _compute_account_signals(events: DataFrame) -> DataFrame:
    hour = floor_div("ts", HOUR_MS)
    location_hash = F.when(F.isnotnull("location"), F.xxhash64("location"))
    plays = (
        events.filter(is_play())
        .dropna(subset=["userid", "ts"])
        .select(
            "userid",
            "ts",
            F.xxhash64("artist", "song").alias("track"),
            "location",
            "useragent",
        )
        .distinct()
        .withColumns({"hour": hour, "day": floor_div(hour, 24), "place": location_hash})
    )
    dimensions = ["hour", "day", "track", "location", "useragent"]
    # One grouping set per dimension; the other dimensions are null in that set's rows.
    counts = plays.groupingSets(
        [["userid", dimension] for dimension in dimensions], "userid", *dimensions
    ).agg(
        F.count("*").alias("n_plays"),
        (F.min("place") != F.max("place")).alias("has_several_places"),
    )
    is_hourly_row = F.col("hour").isNotNull()
    n_plays = total("n_plays", where=is_hourly_row)
    return counts.groupBy("userid").agg(
        n_plays.alias("n_plays"),
        F.count("location").alias("n_locations"),
        F.count("useragent").alias("n_clients"),
        F.count_if(is_hourly_row & F.col("has_several_places")).alias("parallel_hours"),
        F.max(F.when(is_hourly_row, F.col("n_plays"))).alias("peak_hourly_plays"),
        (F.count("hour") / F.count("day")).alias("hours_per_day"),
        (n_plays / F.count("track")).alias("plays_per_track"),
    )
