"""Aggregation, division and rounding expressions shared by the reports.

Sums are exact. Division returns a double, or null if the divisor is 0. Rounding is half-even.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 if there are no non-null values."""
    if where is not None:
        value = F.when(where, F.col(value) if isinstance(value, str) else value)
    return null_to_zero(F.sum(value))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    return F.try_divide(as_double(dividend), as_double(divisor))


def mean(value: Column | str) -> Column:
    """Divide the exact sum by the count, avoiding ``avg``'s intermediate rounding of decimals."""
    return safe_divide(F.sum(value), F.count(value))


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer."""
    return F.rint(value).cast("long")


def truncated(value: Column) -> Column:
    """Truncate toward zero to an integer."""
    return value.cast("long")


def round_to(value: Column, places: int) -> Column:
    """Round a double to the given number of decimal places."""
    scale = float(10**places)
    return normalize_negative_zero(F.rint(value * scale) / scale)


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0 so that negative zero does not appear in exports."""
    return value + 0.0
