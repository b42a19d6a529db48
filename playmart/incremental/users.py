"""Slowly changing user dimensions: current attributes (SCD Type 1) and subscription level history (SCD Type 2)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import DAY_MS
from playmart.operators.joins import skew_join, union_all
from playmart.operators.sequences import with_next, with_previous, with_running_total
from playmart.plans.star import user_columns
from playmart.runtime import materialize
from playmart.warehouse import Table, TableSpec, Warehouse
from playmart.warehouse.schema import USERS

CURRENT_USERS = TableSpec(
    "current_users",
    {**USERS.columns, "last_ts": "bigint", "last_item": "int"},
    primary_key="user_id",
    sort_by="user_id",
)

LEVEL_HISTORY = TableSpec(
    "level_history",
    {
        "user_id": "bigint",
        "version": "int",
        "level": "string",
        "valid_from_ts": "bigint",
        "valid_to_ts": "bigint",
        "is_current": "boolean",
    },
)

# All level observations are retained: when a late row splits a version, they determine where the old level resumes.
_PERIOD_MS = 30 * DAY_MS
LEVEL_OBSERVATIONS = TableSpec(
    "level_sightings",
    {"user_id": "bigint", "ts": "bigint", "level": "string", "period": "bigint"},
    derived={"period": f"ts div {_PERIOD_MS}"},
    partition_by=("period",),
)

# Sort order for selecting a user's latest row. Includes every column so tie-breaking is independent of arrival order.
_RECENCY_ORDER = ["last_ts", "last_item", "level", "last_name", "first_name", "gender"]


def upsert_users(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert the latest row for each user. A late event never overwrites a newer one."""
    updates = events.dropna(subset=["userid", "ts"]).select(
        *user_columns(),
        F.col("ts").alias("last_ts"),
        F.col("iteminsession").alias("last_item"),
    )
    candidates = updates.unionByName(warehouse.table(CURRENT_USERS).read())
    latest = candidates.groupBy("user_id").agg(
        F.max(F.struct(*_RECENCY_ORDER)).alias("latest")
    )
    warehouse.replace(CURRENT_USERS, latest.select("user_id", "latest.*"))


def merge_level_history(
    warehouse: Warehouse, events: DataFrame, batch_date: dt.date
) -> None:
    """Rebuild the level history of users whose batch events are not covered by their current version.

    Existing versions are used in place of earlier events, except in periods where the batch conflicts with a version.
    """
    observations_table = warehouse.table(LEVEL_OBSERVATIONS)
    history = warehouse.table(LEVEL_HISTORY).read()
    new_observations = events.select(
        F.col("userid").alias("user_id"), "ts", "level"
    ).dropna()
    observations_table.append_once(new_observations, f"batch-{batch_date}")

    spans = LEVEL_OBSERVATIONS.with_derived(new_observations).groupBy(
        "user_id", F.col("level").alias("seen_level"), "period"
    )
    spans = materialize(
        spans.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")),
        "level-spans",
    )
    changed_users = materialize(_find_changed_users(spans, history), "revised-users")
    version_starts = history.select(
        "user_id", F.col("valid_from_ts").alias("ts"), "level"
    )
    observations = union_all(
        [
            version_starts,
            new_observations,
            _find_conflicting_observations(observations_table, spans, history).drop(
                "period"
            ),
        ]
    )
    versions = build_level_versions(
        skew_join(observations, changed_users, ["user_id"], "left_semi")
    )
    warehouse.replace(
        LEVEL_HISTORY,
        skew_join(history, changed_users, ["user_id"], "left_anti").unionByName(
            versions
        ),
    )


def build_level_versions(observations: DataFrame) -> DataFrame:
    """Build numbered versions from (user_id, ts, level) rows. Ties on `ts` resolve to the maximum level."""
    partition_cols = ["user_id"]
    levels = observations.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
    changes = with_previous(levels, partition_cols, ["ts", "level"]).filter(
        "level IS DISTINCT FROM previous.level"
    )
    version_starts = materialize(changes.drop("previous"), "level-changes")
    numbered = with_running_total(
        version_starts, partition_cols, "ts", F.lit(1), "version"
    )
    return with_next(numbered, partition_cols, ["ts"]).select(
        "user_id",
        F.col("version").cast("int"),
        "level",
        F.col("ts").alias("valid_from_ts"),
        F.col("next.ts").alias("valid_to_ts"),
        F.col("next").isNull().alias("is_current"),
    )


def _find_changed_users(spans: DataFrame, history: DataFrame) -> DataFrame:
    """Return users who are new, or whose events predate their current version or have a different level."""
    joined = spans.join(history.filter("is_current"), "user_id", "left")
    return (
        joined.filter("seen_level IS DISTINCT FROM level OR first_ts < valid_from_ts")
        .select("user_id")
        .distinct()
    )


def _find_conflicting_observations(
    observations_table: Table, spans: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each user's observations from the period of a version conflict through the period that version ends in."""
    conflicts = skew_join(history, spans, ["user_id"]).filter(
        "seen_level <> level AND last_ts >= valid_from_ts AND (is_current OR first_ts < valid_to_ts)"
    )
    first_period = F.expr(f"greatest(first_ts, valid_from_ts) div {_PERIOD_MS}")
    last_period = F.expr(f"valid_to_ts div {_PERIOD_MS}")
    stored_periods = F.lit(observations_table.partition_values()).cast("array<bigint>")
    periods = F.filter(
        stored_periods,
        lambda period: period.between(first_period, F.coalesce(last_period, period)),
    )
    conflict_keys = materialize(
        conflicts.select("user_id", F.explode(periods).alias("period")).distinct(),
        "disputes",
    )
    affected_periods = [
        period for (period,) in conflict_keys.select("period").distinct().collect()
    ]
    return skew_join(
        observations_table.read_partitions(affected_periods),
        conflict_keys,
        ["user_id", "period"],
        "left_semi",
    )
