"""Demand metrics and trends for roles, work modes and skills.

Inputs may be raw rows or weighted rows from ``to_weighted_rows``. With ``by``, results are computed per group.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    lag,
    map_from_entries,
    struct,
    trunc,
    try_element_at,
    zeroifnull,
)

from jobloom.functions.dates import month_label, posted_within, week_start
from jobloom.functions.numbers import growth_index, percent, round_half_even, share
from jobloom.functions.text import column
from jobloom.operators.counts import row_count, with_summary_column
from jobloom.operators.joins import join_lookup
from jobloom.operators.ranking import with_rank, top
from jobloom.rules import AI_SKILLS, RECENT_DAYS
from jobloom.sources.workspace import measure


def role_growth_ranking(
    postings: DataFrame, recent_days: int = RECENT_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Rank roles by the growth of their share of recent postings relative to their share of older postings."""
    is_recent = posted_within(recent_days)
    role_counts = (
        postings.dropna(subset="role_category")
        .groupBy(*by, "role_category")
        .agg(
            row_count(postings, is_recent).alias("recent"),
            row_count(postings, ~is_recent).alias("older"),
        )
    )
    window = Window.partitionBy(*by)
    shares = role_counts.withColumns(
        {
            f"{period}_share": share(period, F.sum(period).over(window))
            for period in ("recent", "older")
        }
    )
    growth = shares.withColumn(
        "growth_index", growth_index(col("recent_share"), col("older_share"))
    )
    return with_rank(growth, desc("growth_index"), "role_category", by=by).select(
        *by,
        "role_category",
        *[
            round_half_even(name, 2).alias(name)
            for name in ("recent_share", "older_share", "growth_index")
        ],
        (col("recent") + col("older")).alias("total_jobs"),
        "rank",
    )


def remote_work_trend(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each work mode's share of monthly postings, zero-filling months in which a mode is absent.

    Work modes are free text and may have high cardinality, so months, which are bounded, are collected into arrays.
    """
    monthly_counts = (
        postings.dropna(subset=["date_posted", "remote_type"])
        .groupBy(*by, trunc("date_posted", "month").alias("month"), "remote_type")
        .agg(row_count(postings).alias("count"))
    )
    monthly_totals = monthly_counts.groupBy(*by, "month").agg(
        F.sum("count").alias("total")
    )
    all_months = monthly_totals.groupBy(*by).agg(
        collect_list(struct("month", "total")).alias("months")
    )
    counts_by_month = map_from_entries(collect_list(struct("month", "count")))
    mode_counts = monthly_counts.groupBy(*by, "remote_type").agg(
        counts_by_month.alias("counts")
    )
    grid = with_summary_column(mode_counts, all_months, "months", by).select(
        *by, "remote_type", "counts", inline("months")
    )
    posting_count = zeroifnull(try_element_at("counts", "month"))
    return grid.select(
        *by,
        month_label("month").alias("month"),
        "remote_type",
        posting_count.alias("postings"),
        percent(posting_count, "total").alias("share_pct"),
    )


def widen_remote_work_trend(
    trend: DataFrame, modes: Sequence[str] | None = None
) -> DataFrame:
    """Pivot the trend to one row per month, in ascending order, with one share column per given or observed mode.

    Column names are case-insensitive, so a mode that differs from an earlier one only in case gets a numeric suffix.
    """
    pivoted = (
        trend.groupBy("month")
        .pivot("remote_type", list(modes) if modes else None)
        .agg(F.max("share_pct"))
    )
    unique_names, name_counts = [], Counter()
    for name in pivoted.columns:
        unique_names.append(
            f"{name}_{name_counts[name.lower()]}" if name_counts[name.lower()] else name
        )
        name_counts[name.lower()] += 1
    share_cols = [zeroifnull(column(name)).alias(name) for name in unique_names[1:]]
    return pivoted.toDF(*unique_names).select("month", *share_cols).orderBy("month")


def hiring_velocity(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count postings per week (Monday to Sunday) and role."""
    return (
        postings.dropna(subset=["date_posted", "role_category"])
        .groupBy(*by, week_start("date_posted").alias("week_start"), "role_category")
        .agg(row_count(postings).alias("postings"))
        .withColumn("week_start", col("week_start").cast("string"))
    )


def weekly_hiring_total(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count postings per week and compute the percent change from the previous non-empty week."""
    weekly_totals = (
        postings.dropna(subset="date_posted")
        .groupBy(*by, week_start("date_posted").alias("monday"))
        .agg(row_count(postings).alias("total_postings"))
    )
    previous_total = lag("total_postings").over(
        Window.partitionBy(*by).orderBy("monday")
    )
    return weekly_totals.select(
        *by,
        col("monday").cast("string").alias("week_start"),
        "total_postings",
        ((col("total_postings") / previous_total - 1) * 100).alias("wow_change_pct"),
    )


def top_skills_overall(
    postings: DataFrame, skills: DataFrame, k: int = 25, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` skills by job count, with the percentage of all postings that require each."""
    skill_counts = (
        skills.dropna(subset="skill")
        .groupBy(*by, "skill")
        .agg(row_count(skills).alias("job_count"))
    )
    top_skills = top(skill_counts, k, desc("job_count"), "skill", by=by)
    posting_totals = postings.groupBy(*by).agg(row_count(postings).alias("jobs"))
    return with_summary_column(top_skills, posting_totals, "jobs", by).select(
        *by,
        "skill",
        "job_count",
        percent("job_count", "jobs").alias("pct_of_jobs"),
        "rank",
    )


def skills_by_role(skills: DataFrame, k: int = 8, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` skills by job count for each role."""
    role_skills = skills.dropna(subset=["role_category", "skill"])
    skill_counts = role_skills.groupBy(*by, "role_category", "skill").agg(
        row_count(skills).alias("count")
    )
    return top(skill_counts, k, desc("count"), "skill", by=[*by, "role_category"])


def llm_skill_cooccurrence(
    skills: DataFrame, seed_skills: Sequence[str] = AI_SKILLS, k: int = 15
) -> DataFrame:
    """Return the ``k`` non-seed skills that most often co-occur with any seed skill."""
    return cohort_skills(*build_seed_skill_cohort(skills, seed_skills), k)


def build_seed_skill_cohort(
    skills: DataFrame,
    seed_skills: Sequence[str] = AI_SKILLS,
    job_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the jobs that require any seed skill and their non-seed skill rows. Both retain ``job_columns``."""
    is_seed = col("skill").isin(*seed_skills)
    cohort = measure(skills.filter(is_seed).select("job_id", *job_columns).distinct())
    non_seed_skills = skills.filter(~is_seed).select("job_id", *job_columns, "skill")
    return cohort.rows, join_lookup(
        non_seed_skills, cohort, ["job_id"], "left_semi", nulls_equal=True
    )


def cohort_skills(
    cohort: DataFrame, others: DataFrame, k: int = 15, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` non-seed skills of a cohort from ``build_seed_skill_cohort``."""
    column_renames = {
        "job_count": "co_occurrence_count",
        "pct_of_jobs": "pct_of_llm_jobs",
    }
    return top_skills_overall(cohort, others, k, by).withColumnsRenamed(column_renames)
