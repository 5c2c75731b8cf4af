"""Pre-aggregate rows into weighted counts that queries accept in place of raw rows, and attach group summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from jobloom.operators.joins import join_lookup

# Marks a DataFrame as pre-aggregated; holds the number of source rows that each row represents.
WEIGHT_COLUMN = "_counted_rows"


def to_weighted_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate to one row per key combination, weighted by its row count."""
    return df.groupBy(*keys).agg(row_count(df).alias(WEIGHT_COLUMN))


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts all rows, or those matching ``condition``, using row weights if present."""
    weight = col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else lit(1)
    return zeroifnull(F.sum(weight if condition is None else when(condition, weight)))


def with_summary_column(
    df: DataFrame, summary: DataFrame, name: str, by: Sequence[str]
) -> DataFrame:
    """Add the column ``name`` from a summary that has one row per ``by`` group, or a single row if ``by`` is empty."""
    if not by:
        return df.withColumn(name, summary.select(name).scalar())
    return join_lookup(df, summary.select(*by, name), by, "left")
