"""Ranking operators: top-k rows per group and consecutive row indices over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.runtime import literal_rows, materialize


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    Spark plans this pattern with a window group limit before the shuffle, so a group's task receives at most
    `k` rows from each map task, regardless of the group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_group_share(
    df: DataFrame,
    full_df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    output_col: str = "share",
) -> DataFrame:
    """Add each row's `amount_col` as a fraction of its group's total in `full_df`, or null if that total is 0.

    The totals are joined in because a window would send each group to a single task. Keys must not be null.
    """
    totals = full_df.groupBy(*keys).agg(F.sum(amount_col).alias("_total"))
    return skew_join(df, totals, keys).select(
        *df.columns, F.try_divide(amount_col, "_total").alias(output_col)
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive 0-based row index, in the given order, as the first column.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of the preceding
    partitions. Range boundaries are sampled, so the partitions are materialized before they are counted.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "ranges",
    )
    # Collects one row per shuffle partition, regardless of the table size.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, rows_before = [], 0
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, rows_before - first_id))
        rows_before += n_rows
    joined = partitioned.join(
        F.broadcast(
            literal_rows(df.sparkSession, offsets, _range="int", _shift="bigint")
        ),
        "_range",
    )
    return joined.select(
        (F.col("_serial") + F.col("_shift")).alias(output_col), *df.columns
    )
