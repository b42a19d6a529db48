"""Consecutive row numbering within groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.runtime import materialize


def number_rows_by_group(
    df: DataFrame, group_key: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Number each group's rows from 0 and return (row, group, number), where `row` is a struct of all input columns.

    The group key must be non-null and have low cardinality. Rows are range-partitioned into roughly equal sizes, so a
    large group spans many tasks. So do rows with identical sort keys, as the source partition id is a tiebreaker.
    Range boundaries are sampled, so the partitions must be materialized before they are counted.
    """
    sort_keys = {
        f"key_{index}": key
        for index, key in enumerate([*order_by, F.spark_partition_id()])
    }
    keyed = df.select(
        F.struct("*").alias("row"),
        group_key.alias("group"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    partitioned = materialize(
        keyed.repartitionByRange("group", *sort_keys)
        .sortWithinPartitions("group", *sort_keys)
        .select(
            "row",
            "group",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        "ranges",
    )
    # This aggregate has fewer than (partitions + groups) rows, regardless of the table size.
    partition_stats = partitioned.groupBy("group", "range").agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("group").orderBy("range")
    ) - F.col("size")
    offsets = partition_stats.select(
        "group", "range", (preceding_count - F.col("first")).alias("shift")
    )
    with_offsets = partitioned.join(F.broadcast(offsets), ["group", "range"])
    return with_offsets.select(
        "row", "group", (F.col("serial") + F.col("shift")).alias("number")
    )


def unpack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into top-level columns, adding or replacing those in `extra_columns`."""
    row = F.col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
