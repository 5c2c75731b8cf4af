"""Salary statistics by skill, company tier, seniority, work mode, role and location. All quantiles are exact.

Inputs may be raw rows or weighted rows from ``to_weighted_rows``. With ``by``, results are computed per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc

from jobloom.functions.numbers import percent_above, round_half_even
from jobloom.functions.text import string_array
from jobloom.operators.counts import with_summary_column
from jobloom.operators.quantiles import salary_medians, salary_quantiles
from jobloom.operators.ranking import with_rank, with_rank_by_score, top
from jobloom.rules import MIN_GROUP_POSTINGS, MIN_SKILL_POSTINGS, SENIORITY_LEVELS


def market_median(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row with the median salary of all postings, which is null if no posting has a salary."""
    return salary_medians(postings, *by, name="market_median").drop("count")


def skill_salary_premium(
    postings: DataFrame,
    skills: DataFrame,
    k: int = 20,
    min_postings: int = MIN_SKILL_POSTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` skills by the premium of their median salary over the median of all postings."""
    skill_medians = salary_medians(skills, *by, "skill").filter(
        col("count") >= min_postings
    )
    premiums = (
        with_summary_column(
            skill_medians, market_median(postings, by), "market_median", by
        )
        .dropna(subset="market_median")
        .select(
            *by,
            "skill",
            "median_salary",
            col("count").alias("job_count"),
            percent_above(col("median_salary"), col("market_median")).alias(
                "salary_premium_pct"
            ),
            round_half_even("market_median").alias("market_median"),
        )
    )
    return top(premiums, k, desc("salary_premium_pct"), "skill", by=by)


def salary_by_company_tier(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the median salary per company tier and role, in whole dollars."""
    return _round_to_dollars(
        salary_medians(postings, *by, "company_tier", "role_category"), "median_salary"
    ).drop("count")


def salary_by_tier_overall(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank company tiers by their unrounded median salary."""
    tier_medians = salary_medians(postings, *by, "company_tier").drop("count")
    return with_rank(tier_medians, desc("median_salary"), "company_tier", by=by)


def salary_by_seniority(
    postings: DataFrame,
    levels: Sequence[str] = SENIORITY_LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute salary quartiles for each seniority level in ``levels``, sorted in that order."""
    quartiles = {"median": 0.5, "p25": 0.25, "p75": 0.75}
    filtered_postings = postings.filter(col("seniority").isin(*levels))
    level_order = array_position(string_array(levels), col("seniority")).cast("int")
    return (
        _round_to_dollars(
            salary_quantiles(filtered_postings, [*by, "seniority"], quartiles),
            *quartiles,
        )
        .select(*by, "seniority", level_order.alias("level_order"), *quartiles, "count")
        .orderBy(*by, "level_order")
    )


def remote_salary_gap(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the median salary per work mode and role, in whole dollars."""
    return _round_to_dollars(
        salary_medians(postings, *by, "remote_type", "role_category"), "median_salary"
    ).drop("count")


def remote_salary_overall(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the median ``salary_midpoint`` per work mode, in whole dollars."""
    medians = salary_medians(postings, *by, "remote_type", name="salary_midpoint")
    return _round_to_dollars(medians, "salary_midpoint").drop("count")


def salary_range_width(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank roles by the spread between their 10th and 90th salary percentiles."""
    quantiles = {"p10": 0.1, "p90": 0.9, "median": 0.5}
    spread = salary_quantiles(postings, [*by, "role_category"], quantiles)
    spread = spread.withColumn("range_width", col("p90") - col("p10"))
    return with_rank(
        _round_to_dollars(spread, *quantiles, "range_width"),
        desc("range_width"),
        "role_category",
        by=by,
    )


def location_salary_heat(
    postings: DataFrame, min_postings: int = MIN_GROUP_POSTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Rank locations by median salary, keeping those with at least ``min_postings`` salaries."""
    location_medians = salary_medians(postings, *by, "location").filter(
        col("count") >= min_postings
    )
    return _round_to_dollars(
        with_rank_by_score(location_medians, col("median_salary"), "location", by),
        "median_salary",
    )


def _round_to_dollars(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: round_half_even(name) for name in columns})
