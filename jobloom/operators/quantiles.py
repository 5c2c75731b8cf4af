"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module first aggregates rows
into a histogram of counts per group and value. While any group has too many values, the histogram is *narrowed*:
values are bucketed, and each run of buckets that contains no target rank is merged into a single value. No value
moves across a target rank, so the narrowed histogram has exactly the same quantiles as the input.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    floor,
    get,
    isnotnull,
    lit,
    log1p,
    percentile,
    signum,
    when,
)

from jobloom.operators.counts import WEIGHT_COLUMN
from jobloom.operators.joins import join_lookup
from jobloom.session import get_max_group_rows
from jobloom.sources.workspace import SizedTable, measure

# Buckets per unit of log(1 + |value|). Each pass splits a bucket into 8,192, down to double precision.
_RESOLUTIONS = (2.0**6, 2.0**19, 2.0**32, 2.0**45)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    *,
    weight: str | None = None,
    totals: Sequence[str] = (),
    narrow_first: bool = False,
) -> DataFrame:
    """Return one row per key with a column for each named quantile, using linear interpolation.

    ``count`` is the number of non-null values, weighted by the ``weight`` column if given. The columns in
    ``totals`` are also summed, including rows with a null value. Set ``narrow_first`` if the input is a cheap
    expansion of a smaller stored table: it is then read twice but never shuffled.
    """
    rows = rows.withColumn("_value", col(value) if isinstance(value, str) else value)
    occurrences = col(weight) if weight else lit(1)
    rows = rows.withColumn("count", when(isnotnull("_value"), occurrences).otherwise(0))
    sum_exprs = [F.sum(name).alias(name) for name in ("count", *totals)]

    for resolution in _RESOLUTIONS if narrow_first else (None, *_RESOLUTIONS):
        if resolution:
            rows = _narrow_histogram(
                rows, keys, sum_exprs, quantiles.values(), resolution
            )
        histogram = measure(rows.groupBy(*keys, "_value").agg(*sum_exprs))
        rows = histogram.rows
        if _groups_are_small(histogram, keys):
            break

    percentiles = percentile("_value", list(quantiles.values()), col("count"))
    return rows.groupBy(*keys).agg(
        *[get(percentiles, i).alias(name) for i, name in enumerate(quantiles)],
        *sum_exprs,
    )


def salary_quantiles(
    rows: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``salary_midpoint`` quantiles and ``count`` per key, excluding null keys and salaries."""
    non_null_df = rows.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "salary_midpoint"))
    )
    weight = WEIGHT_COLUMN if WEIGHT_COLUMN in rows.columns else None
    return exact_quantiles(
        non_null_df, keys, "salary_midpoint", quantiles, weight=weight
    )


def salary_medians(
    rows: DataFrame, *keys: str, name: str = "median_salary"
) -> DataFrame:
    """Compute the median salary per key using ``salary_quantiles``."""
    return salary_quantiles(rows, keys, {name: 0.5})


def _groups_are_small(histogram: SizedTable, keys: Sequence[str]) -> bool:
    max_group_rows = get_max_group_rows(histogram.rows.sparkSession)
    if histogram.count <= max_group_rows:
        return True
    return (
        histogram.rows.groupBy(*keys)
        .count()
        .filter(col("count") > max_group_rows)
        .isEmpty()
    )


def _narrow_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    sum_exprs: list[Column],
    probabilities: Collection[float],
    resolution: float,
) -> DataFrame:
    rows = rows.withColumn(
        "_bucket", floor(signum("_value") * log1p(F.abs("_value")) * resolution)
    )
    min_value = F.min("_value").alias("_value")
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy("_bucket"))
    target_ranks = [
        (F.sum("count").over(window) - 1) * probability for probability in probabilities
    ]
    contains_target = reduce(
        or_,
        [
            (cumulative_count - col("count") <= ceil(rank))
            & (floor(rank) < cumulative_count)
            for rank in target_ranks
        ],
    )
    bucket_summary = measure(
        rows.groupBy(*keys, "_bucket")
        .agg(min_value, *sum_exprs)
        .withColumn("_wanted", isnotnull("_bucket") & contains_target)
        .withColumn("_stretch", count_if("_wanted").over(window.orderBy("_bucket")))
        .groupBy(*keys, "_stretch", "_wanted")
        .agg(F.min("_bucket").alias("_bucket"), min_value, *sum_exprs)
    )
    target_buckets = replace(bucket_summary, rows=bucket_summary.rows.filter("_wanted"))
    merged_df = bucket_summary.rows.filter("NOT _wanted").drop(
        "_stretch", "_wanted", "_bucket"
    )
    target_df = join_lookup(
        rows, target_buckets, [*keys, "_bucket"], "left_semi", nulls_equal=True
    )
    return merged_df.unionByName(target_df.select(merged_df.columns))
