"""Window functions over ordered groups that may be too large for one task.

A plain window sends a whole group, such as a shared account, to one task. These operators split each group into
slices by sort order, process each slice separately, then resolve slice boundaries using at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import HOUR_MS
from playmart.functions.numbers import truncating_div
from playmart.operators.joins import union_all
from playmart.operators.ranking import with_row_index

# A slice of up to this many rows is too small to cause a straggler task.
SMALL_SLICE_ROWS = 20_000
_SAMPLED_PER_SMALL_SLICE = 20
_SLICES_PER_TASK = 16


def steps(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Select distinct `keys` and `order` values and add `next`: the group's next `order` values, null on its last row.

    The first column of `order` must be a non-null integer. `rows` is scanned twice, so it should be cheap to read.
    """
    rows = rows.select(*keys, *order)
    sliced = rows.withColumn("_slice", truncating_div(order[0], slice_width))
    max_slice_rows, rows_per_task = _estimate_slice_sizes(sliced, keys)
    if max_slice_rows > max(rows_per_task, SMALL_SLICE_ROWS):
        # An event burst or a stuck clock skews time-based slices, so sort globally and slice by row index instead.
        indexed = with_row_index(rows.distinct(), [*keys, *order], "_slice")
        rows_per_slice = max(rows_per_task // _SLICES_PER_TASK, SMALL_SLICE_ROWS)
        sliced = indexed.withColumn("_slice", truncating_div("_slice", rows_per_slice))
    return _with_adjacent_row(sliced, keys, order, "next")


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Add `next`, a struct of the `order` columns of the group's following row; null on its last row.

    The first column of `order` must be a non-null integer that is unique within a group, which bounds the slice size.
    """
    return _with_adjacent_row(
        rows.withColumn("_slice", truncating_div(order[0], slice_width)),
        keys,
        order,
        "next",
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Add `previous`, a struct of the `order` columns of the group's preceding row. See `with_next`."""
    return _with_adjacent_row(
        rows.withColumn("_slice", truncating_div(order[0], slice_width)),
        keys,
        order,
        "previous",
    )


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amount: Column,
    output_col: str,
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Add `output_col`: the group's cumulative sum of `amount` up to and including the row's `order_col` value.

    `order_col` must be a non-null integer with few ties within a group. Without keys the whole table is one group.
    """
    sliced = rows.withColumns(
        {"_slice": truncating_div(order_col, slice_width), "_amount": amount}
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each slice gets an offset row with the total of the preceding slices. It sorts first as its `order_col` is null.
    offsets = sliced.groupBy(*keys, "_slice").agg(
        F.sum(F.sum("_amount")).over(preceding_slices).alias("_amount")
    )
    running_total = F.sum("_amount").over(
        Window.partitionBy(*keys, "_slice").orderBy(order_col)
    )
    return (
        union_all([sliced, offsets])
        .select(*rows.columns, running_total.alias(output_col))
        .dropna(subset=order_col)
    )


def _estimate_slice_sizes(sliced: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Estimate the largest slice's row count and the mean rows per task from a sample. Affects performance only."""
    fraction = min(1.0, _SAMPLED_PER_SMALL_SLICE / SMALL_SLICE_ROWS)
    sizes = sliced.sample(fraction, seed=0).groupBy(*keys, "_slice").count()
    max_slice_rows, n_rows = (
        int((size or 0) / fraction)
        for size in sizes.agg(F.max("count"), F.sum("count")).first()
    )
    return max_slice_rows, n_rows // int(
        sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _with_adjacent_row(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], direction: str
) -> DataFrame:
    """Add the `order` values of the 'next' or 'previous' row, deduplicating each group on `order`."""
    columns = [column for column in sliced.columns if column != "_slice"]
    ordering = list(map(F.asc if direction == "next" else F.desc, order))
    current = F.struct(*order)
    adjacent = F.lead(F.struct(*order))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*ordering)
    windowed = sliced.withColumns(
        {
            "_inside": adjacent.over(slice_window),
            "_is_first": F.rank().over(slice_window) == 1,
        }
    )
    windowed = windowed.filter(~F.col("_inside").eqNullSafe(current))

    is_last = F.col("_inside").isNull()
    interior_rows = windowed.filter(~is_last).select(
        *columns, F.col("_inside").alias(direction)
    )
    boundary_rows = (
        windowed.filter(F.col("_is_first") | is_last)
        .withColumn(
            direction, adjacent.over(Window.partitionBy(*keys).orderBy(*ordering))
        )
        .filter(is_last)
        .select(*columns, direction)
    )
    return interior_rows.unionByName(boundary_rows)
