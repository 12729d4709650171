"""Ratios and rounding that do not depend on Spark's floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE_DIGITS = 9
TOLERANCE = 10.0**-TOLERANCE_DIGITS


def round_to_tolerance(value: Column | str) -> Column:
    """Round off floating-point error, so that mathematically equal sums compare equal."""
    return F.round(value, TOLERANCE_DIGITS)


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round half away from zero, even if floating-point error left the value just short of the midpoint."""
    return F.round(round_to_tolerance(value), digits)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))
