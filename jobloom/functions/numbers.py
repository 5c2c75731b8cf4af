"""Parsing, rounding and ratios that give the same result with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number as a double, or return null. A plain cast would accept ``45d`` and ``NaN``."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def round_half_even(number: Column | str, places: int = 0) -> Column:
    """Round half to even on the scaled double, as NumPy does, and never return negative zero.

    ``round`` and ``bround`` use the decimal representation and disagree with NumPy near ties.
    """
    number = col(number) if isinstance(number, str) else number
    scale = 10.0**places
    return rint(number * scale) / scale + 0.0


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage rounded to one decimal place, or null if the denominator is 0."""
    return round_half_even(try_divide(numerator, denominator) * 100, 1)


def percent_above(value: Column, baseline: Column) -> Column:
    """Return the percentage by which ``value`` exceeds ``baseline``, rounded to one decimal place."""
    return percent(value - baseline, baseline)


def growth_index(recent_share: Column, older_share: Column) -> Column:
    """Return the percent change between two shares, using a baseline of 0.001 if the older share is 0 or null."""
    return (
        recent_share / when(older_share > 0, older_share).otherwise(0.001) - 1
    ) * 100
