"""Analyses that join skill rows to their postings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct

from jobloom.functions.dates import posted_within
from jobloom.functions.numbers import growth_index, round_half_even, share
from jobloom.operators.ranking import with_rank_by_score
from jobloom.rules import MIN_SKILL_POSTINGS, RECENT_DAYS


def join_posting_columns(
    skills: DataFrame, postings: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join skill rows to ``columns`` from their postings, since the skills table's copies may be stale."""
    return skills.select("job_id", "skill").join(
        postings.select("job_id", *columns), "job_id"
    )


def skill_growth_ranking(
    postings: DataFrame,
    skills: DataFrame,
    recent_days: int = RECENT_DAYS,
    min_postings: int = MIN_SKILL_POSTINGS,
) -> DataFrame:
    """Rank skills by the growth of their share of recent postings relative to their share of older ones."""
    is_recent = posted_within(recent_days)
    period_counts = [
        count_if(is_recent).alias("recent_jobs"),
        count_if(~is_recent).alias("older_jobs"),
    ]
    growth = (
        join_posting_columns(skills, postings, "days_since_posted")
        .groupBy("skill")
        .agg(*period_counts)
        .filter(col("recent_jobs") + col("older_jobs") >= min_postings)
        .withColumn("market", postings.select(struct(*period_counts)).scalar())
        .withColumns(
            {
                f"{period}_share": share(f"{period}_jobs", f"market.{period}_jobs")
                for period in ("recent", "older")
            }
        )
        .withColumn(
            "growth_index", growth_index(col("recent_share"), col("older_share"))
        )
        .drop("market")
    )
    # Floating-point error can make equal ratios differ, so round to six decimal places before ranking.
    return with_rank_by_score(growth, round_half_even("growth_index", 6), "skill")
