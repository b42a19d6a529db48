"""Data quality jobs for historical data in a data directory. Without `warehouse_dir` they use a temporary warehouse.

See `playmart.quality.validation` for checks on warehouse tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.calendar import SECOND_MS
from playmart.functions.numbers import truncating_div
from playmart.plans.inserts import require_valid
from playmart.plans.star import Star
from playmart.quality import deliveries, keys, matching, profiling, repairs
from playmart.runtime import materialize
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import (
    DIMENSIONS,
    QUARANTINE_TABLES,
    SONGPLAYS,
    STAR_TABLES,
)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dimension's primary key is unique and non-null before anything is written.

    Returns one row per dimension with counts of rows, null keys, distinct keys and duplicate keys, and a pass flag.
    """
    star = Star.of_history(spark, data_dir)
    return keys.check_primary_keys(
        {spec: star.candidates(spec).distinct() for spec in DIMENSIONS}
    )


def not_null_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find matched plays that are rejected from the fact table for a null timestamp or user id.

    They are appended to `rejected_songplays` and returned; `violated` identifies the violation. With `strict`, the
    first violation raises an error instead.
    """
    star = Star.of_history(spark, data_dir)
    if strict:
        require_valid(star, SONGPLAYS)
    spec = QUARANTINE_TABLES[SONGPLAYS.name]
    rejected_plays = materialize(
        star.rejects(SONGPLAYS).select(*spec.columns).distinct(), "refused-plays"
    )
    Warehouse(spark, warehouse_dir).table(spec).append_new(rejected_plays)
    return rejected_plays


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew in each table's distribution key (its bucket or partition column).

    Returns one row per table with such a key: row count, key cardinality, and the most frequent value with its share.
    """
    star = Star.of_history(spark, data_dir)
    return keys.distribution_skew(
        {spec: star.rows(spec) for spec in STAR_TABLES if spec.dist_key}
    )


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many songplays an inner join to each dimension would drop or duplicate.

    Returns one row per dimension with counts of distinct keys, unreferenced keys, orphaned songplays and the rows
    that the join would produce.
    """
    star = Star.of_history(spark, data_dir)
    return keys.check_join_coverage(
        star.rows(SONGPLAYS), {spec: star.rows(spec) for spec in DIMENSIONS}
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attribute conflicts that cause duplicate dimension keys, so that the source can be corrected.

    Returns one row per conflicting attribute of each user, song or artist.
    """
    star = Star.of_history(spark, data_dir)
    return keys.find_dimension_conflicts(star.events, star.songs)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the event and catalogue history with exact statistics, as an initial quality check.

    Returns row, null and distinct counts. For string columns, also returns counts of empty values and values too
    long to load, and the maximum length in bytes.
    """
    dataset = Dataset(spark, data_dir)
    event_profile = profiling.profile_columns(
        "log_events", dataset.log_events().drop("log_day")
    )
    return event_profile.unionByName(
        profiling.profile_columns("song_records", dataset.song_records())
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of users, sessions, seconds, tracks, songs and artists, to size buckets and memory.

    Scans each source once without shuffling its rows. Estimates are typically within 1%.
    """
    dataset = Dataset(spark, data_dir)
    events = dataset.log_events().withColumn("second", truncating_div("ts", SECOND_MS))
    event_keys = {
        "user": ["userid"],
        "session": ["sessionid"],
        "second": ["second"],
        "track": ["artist", "song"],
    }
    catalogue_keys = {"song": ["song_id"], "artist": ["artist_id"]}
    return profiling.estimate_key_cardinality(events, event_keys).unionByName(
        profiling.estimate_key_cardinality(dataset.song_records(), catalogue_keys)
    )


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of played track duration for each subscription level.

    Drift is an early sign that a player is reporting incorrect durations, which would break the catalogue join.
    """
    return profiling.play_length_quantiles(Dataset(spark, data_dir).log_events())


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks with at least 0.2% of all plays, and their play counts. These hot keys skew the catalogue join."""
    return profiling.find_heavy_hitter_tracks(Dataset(spark, data_dir).staged_events())


def songplay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered events with the plays that reach the fact table, for each delivery day.

    Each event has exactly one outcome: non-play page, incomplete track, unmatched track, rejected (null timestamp
    or user id) or loaded. `loaded_share` is the fraction of plays loaded.
    """
    star = Star.of_history(spark, data_dir)
    return matching.reconcile_events(star.events, star.songs)


def unmatched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played tracks that are missing from the catalogue, for its maintainers to review.

    Returns each track's play count, distinct user count and mismatch reason: artist, title or duration only.
    """
    star = Star.of_history(spark, data_dir)
    return matching.summarise_unmatched_tracks(star.events, star.songs)


def ambiguous_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogue tracks with multiple song ids, whose plays fan out to one row per id.

    Returns each track's song id count, minimum and maximum song id, and play count.
    """
    star = Star.of_history(spark, data_dir)
    return matching.find_ambiguous_tracks(star.events, star.songs)


def match_precision_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four duration matching rules: exact, whole seconds, within two seconds and any duration.

    Returns the number of matched plays, ambiguous plays and play-song pairs for each rule.
    """
    dataset = Dataset(spark, data_dir)
    return matching.compare_match_rules(dataset.log_events(), dataset.song_records())


def songplays_keep_unmatched(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite and return `complete_songplays`, for reporting on both matched and unmatched plays.

    It contains the fact rows plus the unmatched plays, which have null ids and `matched` set to false.
    """
    star = Star.of_history(spark, data_dir)
    songplays = matching.complete_songplays(star.events, star.songs)
    return (
        Warehouse(spark, warehouse_dir)
        .replace(matching.COMPLETE_SONGPLAYS, songplays)
        .read()
    )


def recover_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely song for each unmatched track using fuzzy matching.

    Ignores case and leading or trailing spaces, and allows a title edit distance of two and a duration difference of
    two seconds. Returns the best match for each track that has one, with both distances.
    """
    star = Star.of_history(spark, data_dir)
    return matching.find_fuzzy_matches(star.events, star.songs)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery day's rows by days late, to determine the lookback window for backfills.

    `n_repeats` counts duplicates of records delivered on the same day or earlier.
    """
    return deliveries.summarise_lateness(Dataset(spark, data_dir).log_events())


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with no log delivery, or with anomalous volume compared with the same weekday in recent weeks.

    A node that stops uploading reduces the row count without causing a load error. Returns each day's row count,
    baseline and status.
    """
    return deliveries.check_daily_volume(Dataset(spark, data_dir).log_events())


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log records from gaps in each session's item numbers, which players assign sequentially from 0.

    Returns each gap's session id, first and last missing item number, and size.
    """
    return deliveries.find_item_gaps(Dataset(spark, data_dir).log_events())


def propose_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer users for events with a null user id: plays rejected from the fact table, and pre-login page views.

    Returns each such event with its session's user, if there is exactly one. `basis` flags multiple users or none.
    """
    return repairs.infer_missing_users(Dataset(spark, data_dir).log_events())


def propose_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing or invalid timestamps, which cause events to be dropped or assigned to the wrong year.

    Returns each such event with its `fault` and a timestamp interpolated from adjacent events in the session, if any.
    """
    return repairs.interpolate_event_times(Dataset(spark, data_dir).log_events())
