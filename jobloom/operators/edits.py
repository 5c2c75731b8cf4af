"""Blocking keys for matching strings within edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    shiftright,
    when,
)

_DIGEST_LENGTH = 64


def with_edit_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row into one row per ``pattern``: its text with a wildcard inserted or replacing one character.

    Two strings share a pattern if and only if they differ by at most one insertion, deletion or substitution.
    Strings with the same pattern differ only at the wildcard, so their number is bounded by the alphabet size.
    """
    exploded = df.withColumn("_cut", explode(sequence(lit(0), 2 * length(text_col))))
    position = shiftright("_cut", 1) + 1
    num_removed = col("_cut").bitwiseAND(1)
    remainder = overlay(text_col, lit(""), position, num_removed)
    remainder_key = when(
        length(text_col) - num_removed < _DIGEST_LENGTH, remainder
    ).otherwise(sha2(remainder, 256))
    return exploded.withColumn("pattern", concat_ws(":", remainder_key, position)).drop(
        "_cut"
    )
