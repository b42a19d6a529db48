"""Rounding and division that give the same results with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths, durations and coordinates are stored without a fractional part.
INTEGRAL_DECIMAL_TYPE = "decimal(18,0)"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_whole(value: Column | str) -> Column:
    """Round a double to a decimal with scale 0, rounding half away from zero.

    A direct cast gives the same result, but converts each value to a string and parses it back.
    """
    value = as_column(value)
    integral = value.cast("bigint")
    return (integral + ((value - integral) * 2).cast("bigint")).cast(
        INTEGRAL_DECIMAL_TYPE
    )


def truncating_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward zero."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    value = as_column(value)
    return truncating_div(value - F.pmod(value, F.lit(divisor)), divisor)
