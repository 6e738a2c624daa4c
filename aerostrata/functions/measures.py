"""Aggregates and ratios with well-defined behavior for empty input and rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum of ``value``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the ratio of two integers rounded half up, or null if the denominator is 0.

    Uses decimal division so that floating-point error cannot affect the rounding of near ties.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(ratio, scale).cast("double")


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has more than one distinct ``value``, counting null as a value."""
    non_null_count = F.count(value)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(value) != F.max(value))
    )
