"""Reporting jobs over a data folder's history. Dates are UTC, weeks start on Monday, and ties go to the smaller id.

Songplay reports derive the fact rows on the fly. The underlying functions also accept a stored fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import audience, charts, engagement, related, sessions
from playmart.plans.star import Star
from playmart.sources.dataset import Dataset
from playmart.warehouse import Warehouse
from playmart.warehouse.schema import ARTISTS, SONGPLAYS


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top twenty songs by songplays, for the published chart.

    Each row includes play and listener counts and the previous week's rank, which is null for new entries.
    """
    return charts.build_weekly_chart(Star.of_history(spark, data_dir).rows(SONGPLAYS))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five artists per listener location, with their share of that location's songplays."""
    return charts.rank_artists_by_location(
        Star.of_history(spark, data_dir).rows(SONGPLAYS)
    )


def release_decade_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songplays by subscription level and release decade, to show who listens to the back catalogue.

    The decade is null when none of the song's records has a release year.
    """
    star = Star.of_history(spark, data_dir)
    return charts.count_plays_by_release_decade(star.rows(SONGPLAYS), star.songs)


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's share of monthly listening time, for royalty allocation.

    Each songplay contributes the song's full duration. Rows also include total plays, paid plays and seconds played.
    """
    star = Star.of_history(spark, data_dir)
    return charts.compute_monthly_artist_shares(star.rows(SONGPLAYS), star.songs)


def plays_by_artist_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songplays, artists and listeners by artist origin in whole-degree coordinates, for plotting on a map.

    Artists without coordinates are grouped into one row with null coordinates, so play totals reconcile.
    """
    star = Star.of_history(spark, data_dir)
    return charts.count_plays_by_artist_origin(star.rows(SONGPLAYS), star.rows(ARTISTS))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, free and paid songplays and distinct listeners for all 168 hours of the week, for a heat map."""
    return audience.count_plays_by_hour_of_week(
        Star.of_history(spark, data_dir).rows(SONGPLAYS)
    )


def plays_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songplays, listeners and songs overall, per year, per month, and per month and level.

    Distinct counts are not additive, so each subtotal is computed exactly. `depth`, from 0 to 3, is the number of
    columns (year, month, level) that a row is grouped by.
    """
    return audience.rollup(Star.of_history(spark, data_dir).rows(SONGPLAYS))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each listener's songplays: play, song, artist and active day counts, and first and last play times.

    `top_artist_id` is the listener's most played artist.
    """
    return audience.build_listener_profiles(
        Star.of_history(spark, data_dir).rows(SONGPLAYS)
    )


def approx_artist_listeners(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each artist's distinct listeners per month and overall (null month). Play counts are exact.

    The estimates come from `listener_sketches`, which stores one HyperLogLog sketch per artist and day. That table
    can be queried for any other period without scanning songplays.
    """
    sketches = audience.build_daily_listener_sketches(
        Star.of_history(spark, data_dir).rows(SONGPLAYS)
    )
    sketch_table = Warehouse(spark, warehouse_dir).replace(
        audience.LISTENER_SKETCHES, sketches
    )
    return audience.estimate_listeners(sketch_table.read())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged user session: start and end times, event and play counts, and entry and exit pages."""
    return sessions.summarise_sessions(Dataset(spark, data_dir).log_events())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page transitions within sessions, with each one's share of all transitions from its source page."""
    return sessions.count_page_transitions(Dataset(spark, data_dir).log_events())


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's skip rate, where a skip is a play followed by another session event within 30 seconds.

    A play that ends its session has an unknown outcome, so it is excluded from the rate.
    """
    return sessions.compute_skip_rates(Dataset(spark, data_dir).log_events())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 28-day active user counts for each date with activity."""
    return engagement.count_active_users(Dataset(spark, data_dir).log_events())


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active user counts and retention rates by weekly registration cohort and weeks since registration."""
    return engagement.retention(Dataset(spark, data_dir).log_events())


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered conversion funnel from first free play to upgrade page to upgrade confirmation.

    Returns the user count at each step and the mean days to upgrade, by month of first free play.
    """
    return engagement.compute_upgrade_funnel(Dataset(spark, data_dir).log_events())


def subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paying users at the end of each day, which the user dimension can't provide as it keeps every level.

    Each day's net change is broken down into users first seen as paying, upgrades and downgrades.
    """
    return engagement.compute_subscriber_movements(
        Dataset(spark, data_dir).log_events()
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent plays, for audio server capacity planning.

    Assumes that every play runs its full length. Returns the plays started, the peak concurrency and its timestamp.
    """
    return engagement.compute_peak_concurrency(Dataset(spark, data_dir).staged_events())


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays, failed requests and users by subscription level and device type from the user agent."""
    return engagement.compute_device_usage(Dataset(spark, data_dir).log_events())


def artist_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist pairs that co-occur in at least three sessions, for "listeners also play" lists.

    `jaccard` divides the sessions with both artists by the sessions with either, to correct for popularity.
    """
    return related.compute_artist_cooccurrence(
        Star.of_history(spark, data_dir).rows(SONGPLAYS)
    )


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two or more artists played in the same session, to seed playlists.

    An itemset must occur in at least ten sessions and have a support of at least 0.001.
    """
    return related.find_frequent_artist_sets(Dataset(spark, data_dir).log_events())


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest artist ids to merge: those transitively linked by shared names, ignoring case and surrounding spaces.

    Returns every id with its group's smallest id and size.
    """
    return related.group_artists_by_shared_name(Dataset(spark, data_dir).song_records())


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by their centrality in the artist transition graph rather than by play count.

    Runs 20 iterations of PageRank over the artist transitions within sessions. Scores sum to 1.
    """
    return related.compute_artist_pagerank(Dataset(spark, data_dir).log_events())
