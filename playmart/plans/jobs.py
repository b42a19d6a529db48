"""Jobs that build the star schema from a data directory. Without `warehouse_dir` they write to a temporary warehouse.

Rows with a null in a required column are quarantined in a `rejected_<table>` table. With `strict`, such a row raises
an error instead, and nothing is written to its target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.ranking import with_row_index
from playmart.plans import layouts
from playmart.plans.export import WIDE_SONGPLAYS, denormalise_songplays
from playmart.plans.inserts import insert
from playmart.plans.load import LoadPipeline, refresh
from playmart.plans.star import Star
from playmart.quality.validation import summary, count_table_rows
from playmart.runtime import materialize
from playmart.sources.delivery import Delivery
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS


def build_songplays(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append historical plays to the `songplays` fact table and return its rows.

    Plays are inner-joined to the catalogue on exact title, artist and duration in whole seconds, producing one row
    per matching song. Timestamps are truncated to the second before deduplication. Ids are unique but not
    consecutive; use `number_songplays` for consecutive ids.
    """
    return insert(
        Warehouse(spark, warehouse_dir),
        Star.of_history(spark, data_dir),
        SONGPLAYS,
        strict,
    ).read()


def build_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append users from the event history to the `users` dimension and return its rows.

    A user whose name or level changed has one row per logged combination; `upsert_current_users` keeps only one.
    """
    return insert(
        Warehouse(spark, warehouse_dir), Star.of_history(spark, data_dir), USERS
    ).read()


def build_songs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append catalogue songs to the `songs` dimension and return its rows.

    Durations are rounded to whole seconds. A song id with conflicting attributes has one row per version.
    """
    return insert(
        Warehouse(spark, warehouse_dir), Star.of_history(spark, data_dir), SONGS, strict
    ).read()


def build_artists(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append catalogue artists to the `artists` dimension and return its rows.

    Coordinates are rounded to whole degrees. An artist id with multiple names or locations has one row per version;
    `canonical_artists` keeps only one.
    """
    return insert(
        Warehouse(spark, warehouse_dir),
        Star.of_history(spark, data_dir),
        ARTISTS,
        strict,
    ).read()


def build_time(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append each distinct event second, across all pages, to the `time` dimension and return its rows.

    Calendar fields are in UTC. The week is the ISO week, the year is the calendar year, and Sunday is weekday 0.
    """
    return insert(
        Warehouse(spark, warehouse_dir), Star.of_history(spark, data_dir), TIME, strict
    ).read()


def number_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with ids 0 to n-1, for consumers that need stable ids across rebuilds.

    Ids are assigned by sorting on all columns, starting with the timestamp, with nulls first.
    """
    return with_row_index(
        Star.of_history(spark, data_dir).rows(SONGPLAYS),
        list(SONGPLAYS.inputs),
        "songplay_id",
    )


def run_etl(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the archived delivery into both staging tables and all five star tables, and return the fact table.

    `playmart load` runs the same job with custom log, mapping and song paths.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    LoadPipeline(warehouse, Delivery.archived_in(spark, data_dir), strict=strict).run()
    return warehouse.read(SONGPLAYS)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fully rebuild a warehouse from the archived delivery: reset, load and validate.

    Returns row and duplicate key counts per table, and the number of tables with duplicates. Duplicate keys don't
    fail the run. `playmart refresh` runs the same job with custom paths.
    """
    return refresh(
        Warehouse(spark, warehouse_dir), Delivery.archived_in(spark, data_dir), strict
    )


def rerun_etl_appends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the archived delivery twice without a reset, to show the effect of an accidental rerun.

    Returns each table's row count after each run and its final duplicate key count: every table doubles, and only
    the fact table's ids stay unique. `playmart vacuum` repairs the star tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = Delivery.archived_in(spark, data_dir)
    LoadPipeline(warehouse, delivery).run()
    first = materialize(
        count_table_rows(warehouse).select(
            "table_name", F.col("n_rows").alias("rows_first")
        ),
        "sizes",
    )
    LoadPipeline(warehouse, delivery).run()
    second = summary(warehouse).select(
        "table_name", F.col("n_rows").alias("rows_second"), "n_duplicate_keys"
    )
    return first.join(second, "table_name")


def layout_songplays_by_user(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the fact table into `buckets` buckets by user, so that single-user queries scan only one bucket.

    Returns each user's play count, bucket count and bucket id, read from the written files.
    """
    warehouse = Warehouse(spark, warehouse_dir, buckets)
    return layouts.summarise_user_buckets(
        insert(warehouse, Star.of_history(spark, data_dir), SONGPLAYS)
    )


def layout_songs_sorted(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the song dimension into `buckets` buckets by artist, with each file sorted by song id for fast lookups.

    Returns the written rows with their bucket id, file name and row index within the file.
    """
    warehouse = Warehouse(spark, warehouse_dir, buckets)
    return layouts.read_with_file_positions(
        insert(warehouse, Star.of_history(spark, data_dir), SONGS)
    )


def layout_time_by_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the time dimension partitioned by calendar year to enable partition pruning.

    Returns each partition's row count and min/max timestamps. Incorrect clocks show up as extra year partitions.
    """
    return layouts.summarise_year_partitions(
        insert(Warehouse(spark, warehouse_dir), Star.of_history(spark, data_dir), TIME)
    )


def export_wide_songplays(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export songplays denormalised with title, artist name, gender and calendar fields, so analysts need no joins.

    Keeps one row per songplay, whereas a plain join would fan out on duplicate dimension keys. Each run overwrites
    `wide_songplays`, which is partitioned by year and month, and returns its rows.
    """
    wide_df = denormalise_songplays(Star.of_history(spark, data_dir))
    return (
        Warehouse(spark, warehouse_dir)
        .replace(WIDE_SONGPLAYS, wide_df, Table.append_distinct)
        .read()
    )
