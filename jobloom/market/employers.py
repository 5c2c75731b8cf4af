"""Per-employer hiring metrics. Data is aggregated before any window function, so large agencies do not cause skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    least,
    min_by,
    sort_array,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from jobloom.cleaning.features import compute_role_medians
from jobloom.functions.dates import posted_within, week_start
from jobloom.operators.joins import join_lookup
from jobloom.operators.ranking import top
from jobloom.rules import MIN_GROUP_POSTINGS, REMOTE
from jobloom.skills.postings import join_posting_columns


def company_hiring_profile(
    postings: DataFrame, skills: DataFrame, top_skills: int = 3
) -> DataFrame:
    """Return each employer's posting and location counts, top role, top skills and pay relative to role medians."""
    role_stats = postings.groupBy("company", "role_category").agg(
        count("*").alias("jobs"),
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("last_posted"),
        F.sum("salary_midpoint").alias("pay"),
        count("salary_midpoint").alias("salaries"),
    )
    company_stats = (
        join_lookup(
            role_stats, compute_role_medians(postings), ["role_category"], "left"
        )
        .groupBy("company")
        .agg(
            F.sum("jobs").alias("postings"),
            F.min("first_posted").alias("first_posted"),
            F.max("last_posted").alias("last_posted"),
            min_by("role_category", struct(-col("jobs"), "role_category")).alias(
                "top_role"
            ),
            try_divide(F.sum(col("pay") / col("role_median")), F.sum("salaries")).alias(
                "pay_index"
            ),
        )
    )
    location_counts = postings.groupBy("company").agg(
        count_distinct("location").alias("locations")
    )
    skill_counts = (
        join_posting_columns(skills, postings, "company")
        .groupBy("company", "skill")
        .count()
    )
    company_top_skills = (
        top(skill_counts, top_skills, desc("count"), "skill", by=["company"])
        .groupBy("company")
        .agg(
            sort_array(collect_list(struct("rank", "skill")))["skill"].alias(
                "top_skills"
            )
        )
    )
    return (
        company_stats.join(location_counts, "company")
        .join(company_top_skills, "company", "left")
        .withColumn("top_skills", coalesce("top_skills", array()))
        .select(
            "company",
            "postings",
            "locations",
            "first_posted",
            "last_posted",
            "top_role",
            "top_skills",
            "pay_index",
        )
    )


def return_to_office_shifts(
    postings: DataFrame, recent_days: int = 90, min_postings: int = MIN_GROUP_POSTINGS
) -> DataFrame:
    """Compare each employer's recent and older share of remote postings, and flag drops of 50% or more."""
    is_recent = posted_within(recent_days)
    is_remote = col("remote_type") == REMOTE
    period_counts = (
        postings.dropna(subset="remote_type")
        .groupBy("company")
        .agg(
            count_if(is_recent).alias("recent_postings"),
            count_if(~is_recent).alias("older_postings"),
            count_if(is_recent & is_remote).alias("recent_remote"),
            count_if(~is_recent & is_remote).alias("older_remote"),
        )
    )
    min_period_count = least("recent_postings", "older_postings")
    # Cross-multiply to compare the shares exactly, using decimals because the products can overflow 64 bits.
    recent_remote, older_remote = (
        col(name).cast("decimal(16, 0)") for name in ("recent_remote", "older_remote")
    )
    share_halved = 2 * recent_remote * col("older_postings") <= older_remote * col(
        "recent_postings"
    )
    return period_counts.filter(min_period_count > 0).select(
        "company",
        "recent_postings",
        "older_postings",
        (col("recent_remote") / col("recent_postings")).alias("recent_remote_share"),
        (col("older_remote") / col("older_postings")).alias("older_remote_share"),
        ((min_period_count >= min_postings) & (older_remote > 0) & share_halved).alias(
            "pulled_back"
        ),
    )


def company_hiring_surges(
    postings: DataFrame,
    baseline_weeks: int = 4,
    factor: float = 2.0,
    min_postings: int = 3,
) -> DataFrame:
    """Find weeks in which an employer posted at least ``factor`` times its mean over the preceding calendar weeks.

    The first ``baseline_weeks`` weeks of the table have an incomplete baseline and are excluded.
    """
    weekly_counts = postings.groupBy(
        "company", week_start("date_posted").alias("week_start")
    ).agg(count("*").alias("postings"))
    baseline_window = (
        Window.partitionBy("company")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    first_week = postings.select(week_start(F.min("date_posted"))).scalar()
    return (
        weekly_counts.withColumn(
            "baseline",
            zeroifnull(F.sum("postings").over(baseline_window)) / baseline_weeks,
        )
        .filter(datediff("week_start", first_week) >= 7 * baseline_weeks)
        .filter(
            (col("postings") >= min_postings)
            & (col("postings") >= factor * col("baseline"))
        )
        .withColumn("surge_ratio", try_divide("postings", "baseline"))
    )
