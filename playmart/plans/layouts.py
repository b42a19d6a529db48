"""Reports on the physical layout of tables, based on their data files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.warehouse import Table


def read_with_file_positions(table: Table) -> DataFrame:
    """Read a bucketed table, adding `bucket`, `file_name` and `row_in_file` columns."""
    file_name = F.col("_metadata.file_name")
    return table.read_files().withColumns(
        {
            # Spark appends the bucket id to the file name, e.g. part-00003-<job>_00007.c000.snappy.parquet.
            "bucket": F.regexp_extract(file_name, r".*_(\d+)\.", 1).cast("int"),
            "file_name": file_name,
            "row_in_file": F.col("_metadata.row_index"),
        }
    )


def summarise_user_buckets(songplays: Table) -> DataFrame:
    """Return the play count, bucket count and lowest bucket id for each user."""
    bucket_counts = (
        read_with_file_positions(songplays).groupBy("user_id", "bucket").count()
    )
    return bucket_counts.groupBy("user_id").agg(
        F.sum("count").alias("n_plays"),
        F.count("*").cast("int").alias("n_buckets"),
        F.min("bucket").alias("bucket"),
    )


def summarise_year_partitions(time_dim: Table) -> DataFrame:
    """Return the row count and time range of each year partition of the time dimension."""
    time_bounds = [
        F.min("start_time").alias("first_time"),
        F.max("start_time").alias("last_time"),
    ]
    return (
        time_dim.read_files()
        .groupBy("year")
        .agg(F.count("*").alias("n_rows"), *time_bounds)
    )
