"""Aggregate expressions shared across reports. All support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import as_column

# 2**14 registers: at most 16 KB, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def total(col: Column | str, where: Column | None = None) -> Column:
    """Sum `col` over the rows matching `where`, returning 0 instead of null if there are none."""
    col = as_column(col)
    return F.coalesce(F.sum(col if where is None else F.when(where, col)), F.lit(0))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null `value_col` with the highest `count_col`, breaking ties by the smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col))
    )[value_col]


def distinct_sketch(col: Column | str) -> Column:
    """Build a HyperLogLog sketch of the distinct values in `col`, ignoring nulls and empty strings."""
    return F.hll_sketch_agg(col, _HLL_LG_CONFIG_K)
