"""Compact, mergeable sketches for estimating percentiles and distinct counts without rescanning postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    when,
    xxhash64,
)

from jobloom.functions.dates import month_label, week_start

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# A KLL sketch of this size takes about 25 kB and has a rank error of at most about 0.3%.
_KLL_SIZE = 1024
# A HyperLogLog sketch with this many index bits takes at most 16 kB and has a standard error of 0.8%.
_HLL_BITS = 14


def summarize_salaries(postings: DataFrame) -> DataFrame:
    """Build a KLL sketch of salaries per role, location and month."""
    return (
        postings.dropna(subset=["salary_midpoint", "location"])
        .groupBy("role_category", "location", month_label("date_posted").alias("month"))
        .agg(
            count("*").alias("postings"),
            kll_sketch_agg_double("salary_midpoint", _KLL_SIZE).alias("sketch"),
        )
    )


def estimate_salary_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate percentiles per role and location across the given months. A null location marks the role's rollup."""
    keys = ["role_category", "location"]
    merged = summaries.groupingSets([keys, ["role_category"]], *keys).agg(
        F.sum("postings").alias("postings"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit(list(PERCENTILES.values()))
    )
    return merged.withColumns(
        {name: get(estimates, index) for index, name in enumerate(PERCENTILES)}
    ).drop("sketch")


def summarize_employers(postings: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of hiring companies per role and week."""
    # Hash the company names first because the sketch ignores empty strings.
    return postings.groupBy(
        "role_category", week_start("date_posted").alias("week_start")
    ).agg(
        count("*").alias("postings"),
        hll_sketch_agg(xxhash64("company"), _HLL_BITS).alias("sketch"),
    )


def estimate_hiring_companies(summaries: DataFrame) -> DataFrame:
    """Estimate distinct hiring companies per role, for each week and the trailing four-week window ending with it."""
    is_current_week = col("weeks_later") == 0
    weekly_sketch, trailing_sketch = (
        hll_union_agg(sketch)
        for sketch in (when(is_current_week, col("sketch")), "sketch")
    )
    return (
        summaries.withColumn("weeks_later", explode(sequence(lit(0), lit(3))))
        .withColumn("week_start", date_add("week_start", 7 * col("weeks_later")))
        .groupBy("role_category", "week_start")
        .agg(
            F.sum(when(is_current_week, col("postings"))).alias("postings"),
            hll_sketch_estimate(weekly_sketch).alias("companies"),
            hll_sketch_estimate(trailing_sketch).alias("companies_4_weeks"),
        )
        .dropna(subset="postings")
    )
