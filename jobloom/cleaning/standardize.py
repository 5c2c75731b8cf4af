"""Standardise missing values, work modes and dates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, nanvl, weekofyear

from jobloom.functions.dates import month_label, parse_date, parse_date_as
from jobloom.functions.text import column, map_lookup, tidy
from jobloom.rules import WORK_MODES


def normalize_strings(postings: DataFrame) -> DataFrame:
    """Trim every string column, and convert placeholder strings and NaN to null."""
    cleaners = {"string": tidy, "double": lambda value: nanvl(value, lit(None))}
    return postings.withColumns(
        {
            name: cleaners[dtype](column(name))
            for name, dtype in postings.dtypes
            if dtype in cleaners
        }
    )


def normalize_remote_type(
    postings: DataFrame, work_modes: Mapping[str, str] = WORK_MODES
) -> DataFrame:
    """Map known work mode aliases to their canonical name, ignoring case. Other values are left unchanged."""
    if "remote_type" not in postings.columns:
        return postings
    return postings.withColumn(
        "remote_type",
        coalesce(map_lookup(lower("remote_type"), work_modes), "remote_type"),
    )


def derive_calendar(
    postings: DataFrame,
    date_format: str | None = None,
    further_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse ``date_posted`` and add its month and ISO week. Unparseable dates become null.

    Tries ``date_format`` first (strict ``yyyy-MM-dd`` by default), then falls back to ``further_formats`` in order.
    """
    if "date_posted" not in postings.columns:
        return postings
    date_text = col("date_posted").cast("string")
    primary_date = (
        parse_date_as(date_text, date_format) if date_format else parse_date(date_text)
    )
    parsed_date = coalesce(
        primary_date,
        *[parse_date_as(date_text, pattern) for pattern in further_formats]
    )
    with_date = postings.withColumn("date_posted", parsed_date)
    return with_date.withColumns(
        {"year_month": month_label("date_posted"), "week": weekofyear("date_posted")}
    )


def standardize(
    postings: DataFrame,
    date_format: str | None = None,
    further_formats: Sequence[str] = (),
) -> DataFrame:
    """Normalise strings, then work modes, then dates."""
    return derive_calendar(
        normalize_remote_type(normalize_strings(postings)), date_format, further_formats
    )
