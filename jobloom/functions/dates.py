"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    trunc,
    try_to_date,
    when,
    year,
)

SECONDS_PER_DAY = 24 * 60 * 60
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def date_literal(value: date) -> Column:
    """Return a date literal, built from a string because a Python date would be converted via the JVM time zone."""
    return lit(value.isoformat()).cast("date")


def parse_date(text: Column) -> Column:
    """Parse a string in strict ``yyyy-MM-dd`` format as a date, or return null."""
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_date_as(text: Column, pattern: str) -> Column:
    """Parse a date with a Spark datetime pattern, dropping any time. Years outside 1 to 9999 return null."""
    parsed_date = try_to_date(text, pattern)
    is_valid = year(parsed_date).between(1, 9999)
    # Spark matches a pattern's quoted literals case-insensitively, so check for the exact case here.
    for literal in pattern.split("'")[1::2]:
        is_valid &= text.contains(literal)
    return when(is_valid, parsed_date)


def parse_time(text: Column) -> Column:
    """Parse a string in strict ``yyyy-MM-ddTHH:mm:ss`` format as a ``timestamp_ntz``, or return null."""
    return when(
        text.rlike(rf"\A{_ISO_DATE}T[0-9]{{2}}(:[0-9]{{2}}){{2}}\z"),
        text.try_cast("timestamp_ntz"),
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def is_older_than(date_col: Column, as_of: datetime, days: int) -> Column:
    """Check whether a date, taken at midnight, is more than ``days`` days before ``as_of``."""
    cutoff = as_of - timedelta(days=days)
    cutoff_date = (
        cutoff.date()
        if cutoff.time() == time.min
        else cutoff.date() + timedelta(days=1)
    )
    return date_col < date_literal(cutoff_date)


def posted_within(days: int) -> Column:
    """Check whether ``days_since_posted`` is at most ``days``; false if it is null."""
    return coalesce(col("days_since_posted") <= days, lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values, as a decimal."""
    return (end - start).cast("decimal(18, 6)")
