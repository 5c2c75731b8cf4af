"""Compute the dashboard's skill rankings, heatmaps and salary distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    inline,
    posexplode,
    struct,
    zeroifnull,
)

from jobloom.cleaning.features import compute_role_medians
from jobloom.dashboard.selections import SavedFilters
from jobloom.functions.pay import salary_band
from jobloom.functions.text import string_array
from jobloom.insights.demand import top_skills_overall
from jobloom.operators.counts import to_weighted_rows, row_count, with_summary_column
from jobloom.operators.quantiles import salary_medians
from jobloom.operators.ranking import with_rank_by_score, top
from jobloom.rules import MIN_GROUP_POSTINGS, SALARY_BANDS
from jobloom.schemas import FACETS
from jobloom.skills.postings import join_posting_columns
from jobloom.sources.workspace import checkpoint


def filtered_top_skills(
    postings: DataFrame, skills: DataFrame, saved_filters: SavedFilters, k: int = 25
) -> DataFrame:
    """Return the top ``k`` skills per saved filter, with the percentage of its postings that list each skill."""
    return top_skills_overall(
        *_count_by_filter(postings, skills, saved_filters), k, by=["filter_id"]
    )


def skill_role_heatmap(
    postings: DataFrame, skills: DataFrame, k: int = 25
) -> DataFrame:
    """Return the frequency of each top-``k`` skill per role, and its ``lift`` relative to all postings."""
    return _build_heatmap(
        postings, join_posting_columns(skills, postings, "role_category"), k, by=[]
    ).drop("rank")


def filtered_skill_role_heatmap(
    postings: DataFrame, skills: DataFrame, saved_filters: SavedFilters, k: int = 25
) -> DataFrame:
    """Return a heatmap per saved filter, based on its own postings and top skills, with each skill's ``rank``."""
    return _build_heatmap(
        *_count_by_filter(postings, skills, saved_filters), k, by=["filter_id"]
    )


def salary_band_distribution(postings: DataFrame) -> DataFrame:
    """Return each role's salary band distribution, including empty bands. Postings without a salary are excluded."""
    banded_postings = postings.select(
        "role_category", salary_band(col("salary_midpoint")).alias("band")
    ).dropna()
    role_counts = banded_postings.groupBy("role_category").agg(
        count("*").alias("total"),
        array([count_if(col("band") == label) for label in SALARY_BANDS]).alias(
            "counts"
        ),
    )
    band_counts = role_counts.select(
        "role_category", "total", posexplode("counts").alias("position", "postings")
    )
    running_total = F.sum("postings").over(
        Window.partitionBy("role_category").orderBy("position")
    )
    return band_counts.select(
        "role_category",
        get(string_array(SALARY_BANDS), "position").alias("salary_band"),
        (col("position") + 1).alias("band_order"),
        "postings",
        (col("postings") / col("total")).alias("share"),
        (running_total / col("total")).alias("cumulative_share"),
    )


def location_role_salary_heat(
    postings: DataFrame, min_postings: int = MIN_GROUP_POSTINGS
) -> DataFrame:
    """Rank each role's locations by median salary. ``pay_index`` is that median divided by the role's overall median."""
    location_medians = salary_medians(postings, "location", "role_category").filter(
        col("count") >= min_postings
    )
    with_pay_index = location_medians.join(
        compute_role_medians(postings), "role_category"
    ).select(
        "location",
        "role_category",
        col("count").alias("postings"),
        "median_salary",
        (col("median_salary") / col("role_median")).alias("pay_index"),
    )
    return with_rank_by_score(
        with_pay_index, col("median_salary"), "location", by=["role_category"]
    )


def _count_by_filter(
    postings: DataFrame, skills: DataFrame, saved_filters: SavedFilters
) -> tuple[DataFrame, DataFrame]:
    """Return posting counts and skill counts per facet cell, replicated for each filter that matches the cell."""
    mentions = to_weighted_rows(
        join_posting_columns(skills, postings, *FACETS), *FACETS, "skill"
    )
    return saved_filters.apply(
        to_weighted_rows(postings, *FACETS)
    ), saved_filters.apply(mentions)


def _build_heatmap(
    postings: DataFrame, mentions: DataFrame, k: int, by: list[str]
) -> DataFrame:
    skill_role_counts = checkpoint(
        mentions.groupBy(*by, "skill", "role_category").agg(
            row_count(mentions).alias("count")
        )
    )
    skill_totals = skill_role_counts.groupBy(*by, "skill").agg(
        F.sum("count").alias("skill_jobs")
    )
    skill_list = collect_list(struct("skill", "skill_jobs", "rank")).alias("leaders")
    top_skills = (
        top(skill_totals, k, desc("skill_jobs"), "skill", by=by)
        .groupBy(*by)
        .agg(skill_list)
    )
    role_totals = postings.groupBy(*by, "role_category").agg(
        row_count(postings).alias("role_jobs")
    )
    role_totals = role_totals.withColumn(
        "all_jobs", F.sum("role_jobs").over(Window.partitionBy(*by))
    )
    grid = with_summary_column(role_totals, top_skills, "leaders", by).select(
        *role_totals.columns, inline("leaders")
    )
    job_count = zeroifnull("count")
    share = job_count / col("role_jobs")
    return grid.join(skill_role_counts, [*by, "skill", "role_category"], "left").select(
        *by,
        "skill",
        "role_category",
        "rank",
        job_count.alias("job_count"),
        share.alias("share"),
        (share / (col("skill_jobs") / col("all_jobs"))).alias("lift"),
    )
