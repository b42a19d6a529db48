"""Arithmetic on short vectors stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def l2_norm(vector: Column | str) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def vector_sum(vector: str, size: int) -> Column:
    """Sum fixed-size vectors element-wise across rows."""
    return F.array(*(F.sum(F.col(vector)[index]) for index in range(size)))
