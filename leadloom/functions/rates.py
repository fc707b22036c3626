"""Percentage calculations and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole * 100`, or null when `whole` is 0."""
    return F.try_divide(part, whole) * 100


def percent_or_zero(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole * 100`, or 0 when `whole` is 0."""
    return F.coalesce(percent(part, whole), F.lit(0.0))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Set values within `tolerance` of zero to exactly zero, removing floating-point error."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def format_decimal(value: Column | str, digits: int = 1) -> Column:
    """Format `value` to `digits` decimals with half-even rounding and no thousands separator."""
    return F.call_function("format_number", value, F.lit("0." + "0" * digits))
