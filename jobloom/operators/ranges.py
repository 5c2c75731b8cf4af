"""Predicates for splitting a table into contiguous ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx


def build_range_predicates(
    df: DataFrame, sort_key: Column, num_ranges: int
) -> list[Column]:
    """Build predicates for similarly sized ranges of a non-null ``sort_key``. Each row matches exactly one."""
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    boundaries = (
        df.select(percentile_approx(sort_key, probabilities, 100)).first()[0] or []
    )[:-1]
    lower_bounds = [lit(True)] + [sort_key > boundary for boundary in boundaries]
    upper_bounds = [sort_key <= boundary for boundary in boundaries] + [lit(True)]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
