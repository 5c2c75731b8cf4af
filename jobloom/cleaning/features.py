"""Derived columns that analysts filter and group by."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from jobloom import rules
from jobloom.functions.dates import posted_within
from jobloom.functions.numbers import percent_above
from jobloom.functions.text import map_lookup
from jobloom.operators.joins import join_lookup
from jobloom.operators.projection import unique_column_name
from jobloom.operators.quantiles import salary_medians


def rank_seniority(
    postings: DataFrame, levels: Sequence[str] = rules.SENIORITY_LEVELS
) -> DataFrame:
    """Add ``seniority_rank``: the 1-based position of ``seniority`` in ``levels``."""
    if "seniority" not in postings.columns:
        return postings
    rank = map_lookup(
        col("seniority"),
        {level: position for position, level in enumerate(levels, 1)},
        "int",
    )
    return postings.withColumn(
        "seniority_rank", coalesce(rank, lit(rules.DEFAULT_SENIORITY_RANK))
    )


def compute_role_medians(postings: DataFrame) -> DataFrame:
    """Return the median salary per role as ``role_median``."""
    return salary_medians(postings, "role_category", name="role_median").drop("count")


def salary_vs_role_median(
    postings: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Add ``salary_vs_median_pct`` relative to ``medians``, which defaults to ``compute_role_medians(postings)``.

    Uses an aggregate and a join because there are few roles, and a window would process each role in a single task.
    """
    if not {"salary_midpoint", "role_category"} <= set(postings.columns):
        return postings
    medians = compute_role_medians(postings) if medians is None else medians
    median_col = unique_column_name(postings, "role_median")
    return (
        join_lookup(
            postings,
            medians.withColumnRenamed("role_median", median_col),
            ["role_category"],
            "left",
        )
        .withColumn(
            "salary_vs_median_pct",
            percent_above(col("salary_midpoint"), col(median_col)),
        )
        .drop(median_col)
    )


def flag_high_growth(
    postings: DataFrame, trends: Sequence[str] = rules.HIGH_GROWTH_TRENDS
) -> DataFrame:
    """Add ``is_high_growth_role``."""
    if "growth_trend" not in postings.columns:
        return postings
    return postings.withColumn(
        "is_high_growth_role",
        isnotnull("growth_trend") & col("growth_trend").isin(*trends),
    )


def flag_fresh(postings: DataFrame, days: int = rules.FRESH_DAYS) -> DataFrame:
    """Add ``is_fresh_posting``, based on the ``days_since_posted`` recorded at collection time."""
    if "days_since_posted" not in postings.columns:
        return postings
    return postings.withColumn("is_fresh_posting", posted_within(days))


def label_hiring_tier(
    postings: DataFrame, tiers: Mapping[str, str] = rules.HIRING_TIERS
) -> DataFrame:
    """Add ``hiring_tier``, a coarser grouping of ``company_tier``."""
    if "company_tier" not in postings.columns:
        return postings
    tier = map_lookup(col("company_tier"), tiers)
    return postings.withColumn(
        "hiring_tier", coalesce(tier, lit(rules.DEFAULT_HIRING_TIER))
    )


def engineer_features(
    postings: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Add all five features. Without ``medians``, ``postings`` is scanned twice, so materialise it first."""
    enriched_df = salary_vs_role_median(rank_seniority(postings), medians)
    return label_hiring_tier(flag_fresh(flag_high_growth(enriched_df)))
