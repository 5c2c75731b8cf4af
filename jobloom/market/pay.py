"""Pay gaps between comparable postings, and salary transparency trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, struct, trunc, when, year

from jobloom.functions.dates import month_label
from jobloom.functions.numbers import is_finite
from jobloom.operators.quantiles import exact_quantiles, salary_medians
from jobloom.rules import ON_SITE, REMOTE

_LIKE_FOR_LIKE_KEYS = ("role_category", "seniority", "company_tier", "location")


def like_for_like_remote_gap(postings: DataFrame) -> DataFrame:
    """Compute each role's remote to on-site pay ratio, controlling for seniority, company tier and location.

    ``plain_ratio`` is the unadjusted ratio; the two differ when remote and on-site postings have a different job mix.
    """
    eligible = postings.filter(col("remote_type").isin(REMOTE, ON_SITE)).dropna(
        subset=list(_LIKE_FOR_LIKE_KEYS)
    )
    adjusted = (
        _remote_salary_ratio(eligible, _LIKE_FOR_LIKE_KEYS)
        .groupBy("role_category")
        .agg(
            count("*").alias("cells"),
            F.sum("remote").alias("remote_postings"),
            F.sum("onsite").alias("onsite_postings"),
            (F.sum(col("ratio") * col("remote")) / F.sum("remote")).alias("pay_ratio"),
        )
    )
    unadjusted = _remote_salary_ratio(eligible, ["role_category"]).select(
        "role_category", col("ratio").alias("plain_ratio")
    )
    return adjusted.join(unadjusted, "role_category")


def salary_transparency_trend(postings: DataFrame) -> DataFrame:
    """Compute the share of postings with a valid salary range and the median range width, per location and month."""
    salary_min = col("salary_min")
    salary_max = col("salary_max")
    range_width = when(
        (salary_min > 0) & (salary_min <= salary_max) & is_finite(salary_max),
        salary_max - salary_min,
    )
    postings_with_location = postings.dropna(subset="location").withColumns(
        {"month": trunc("date_posted", "month"), "postings": lit(1)}
    )
    monthly_stats = exact_quantiles(
        postings_with_location,
        ["location", "month"],
        range_width,
        {"median_width": 0.5},
        totals=["postings"],
    )
    disclosed_share = col("count") / col("postings")
    prev_month_window = (
        Window.partitionBy("location")
        .orderBy(year("month") * 12 + month("month"))
        .rangeBetween(-1, -1)
    )
    return monthly_stats.select(
        "location",
        month_label("month").alias("month"),
        "postings",
        col("count").alias("disclosed"),
        disclosed_share.alias("disclosed_share"),
        "median_width",
        F.max(disclosed_share).over(prev_month_window).alias("previous_share"),
    )


def _remote_salary_ratio(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the remote and on-site salary counts and the ratio of their medians, for each group that has both."""
    remote, onsite = (
        F.max(when(col("remote_type") == remote_type, struct("count", "median_salary")))
        for remote_type in (REMOTE, ON_SITE)
    )
    return (
        salary_medians(postings, *keys, "remote_type")
        .groupBy(*keys)
        .agg(
            remote["count"].alias("remote"),
            onsite["count"].alias("onsite"),
            (remote["median_salary"] / onsite["median_salary"]).alias("ratio"),
        )
        .dropna(subset="ratio")
    )
