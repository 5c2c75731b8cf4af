"""Compute the series and callouts of the dashboard's nine charts for all saved filters at once.

Postings are pre-aggregated by facet cell (a combination of facet values). Each aggregated row is then exploded into
one data point per chart, so all count charts share one aggregation and all salary charts one exact median calculation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    dense_rank,
    desc,
    inline,
    lit,
    printf,
    row_number,
    struct,
    when,
)

from jobloom.dashboard.panels import filtered_top_skills
from jobloom.dashboard.selections import SavedFilters
from jobloom.functions.dates import month_label, week_start
from jobloom.functions.pay import salary_band
from jobloom.functions.text import map_lookup, string_array
from jobloom.operators.quantiles import exact_quantiles
from jobloom.rules import MIN_GROUP_POSTINGS, SALARY_BANDS, SENIORITY_LEVELS
from jobloom.schemas import FACETS
from jobloom.sources.workspace import checkpoint

SINGLE_SERIES = "All"


@dataclass(frozen=True)
class Chart:
    """A chart type and its callout, a format string taking the label, series and value of the highest point."""

    kind: str
    callout: str


CHARTS = {
    "role_mix": Chart("donut", "%1$s is the largest role, with %3$,.0f postings."),
    "salary_bands": Chart(
        "bar", "The most common salary band is %1$s, with %3$,.0f postings."
    ),
    "work_mode_trend": Chart(
        "stacked_area", "%2$s postings peaked in %1$s at %3$,.0f."
    ),
    "weekly_postings": Chart(
        "line", "The busiest week began on %1$s, with %3$,.0f postings."
    ),
    "top_skills": Chart("horizontal_bar", "%1$s leads, in %3$.1f%% of postings."),
    "pay_by_seniority": Chart(
        "bar", "%1$s postings pay most, with a median of $%3$,.0f."
    ),
    "pay_by_tier": Chart(
        "grouped_bar", "The best pay is for %1$s in the %2$s tier: $%3$,.0f."
    ),
    "pay_by_work_mode": Chart(
        "grouped_bar", "The best pay is for %2$s work in %1$s: $%3$,.0f."
    ),
    "pay_by_location": Chart(
        "horizontal_bar", "%1$s pays best, with a median of $%3$,.0f."
    ),
}


def build_chart_data(
    postings: DataFrame, skills: DataFrame, filters: DataFrame
) -> DataFrame:
    """Return one row per filter, chart, series and label.

    ``position`` is the label's order on the chart axis, and ``postings`` is the number of postings used to compute
    ``value``. ``callout`` is set only on each chart's highest point. Charts without data produce no rows.
    """
    saved_filters = SavedFilters(filters, postings)
    skill_points = filtered_top_skills(postings, skills, saved_filters).select(
        "filter_id",
        lit("top_skills").alias("chart"),
        lit(SINGLE_SERIES).alias("series"),
        col("skill").alias("label"),
        col("pct_of_jobs").alias("value"),
        col("job_count").alias("postings"),
    )
    points = (
        _count_points(postings, saved_filters)
        .unionByName(_salary_points(postings, saved_filters))
        .unionByName(skill_points)
    )

    chart_window = Window.partitionBy("filter_id", "chart")
    is_highest = (
        row_number().over(chart_window.orderBy(desc("value"), "label", "series")) == 1
    )
    callout_format = map_lookup(
        col("chart"), {name: chart.callout for name, chart in CHARTS.items()}
    )
    return points.select(
        "filter_id",
        "chart",
        map_lookup(
            col("chart"), {name: chart.kind for name, chart in CHARTS.items()}
        ).alias("chart_kind"),
        "series",
        "label",
        dense_rank()
        .over(chart_window.orderBy(_axis_sort_key(), "label"))
        .alias("position"),
        "value",
        "postings",
        when(is_highest, printf(callout_format, "label", "series", "value")).alias(
            "callout"
        ),
    )


def _count_points(postings: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    period_columns = [
        month_label("date_posted").alias("month"),
        week_start("date_posted").cast("string").alias("week"),
    ]
    counts = postings.groupBy(
        *FACETS, *period_columns, salary_band(col("salary_midpoint")).alias("band")
    ).count()
    cell_points = _explode_chart_points(
        counts,
        _chart_point("role_mix", "role_category"),
        _chart_point("salary_bands", "band"),
        _chart_point("work_mode_trend", "month", "remote_type"),
        _chart_point("weekly_postings", "week"),
    )
    points = (
        saved_filters.apply(cell_points)
        .groupBy("filter_id", "chart", "series", "label")
        .agg(F.sum("count").alias("postings"))
    )
    return points.withColumn("value", col("postings").cast("double"))


def _salary_points(postings: DataFrame, saved_filters: SavedFilters) -> DataFrame:
    counts = (
        postings.dropna(subset="salary_midpoint")
        .groupBy(*FACETS, "location", "salary_midpoint")
        .count()
    )
    cell_points = _explode_chart_points(
        counts,
        _chart_point("pay_by_seniority", "seniority"),
        _chart_point("pay_by_tier", "role_category", "company_tier"),
        _chart_point("pay_by_work_mode", "role_category", "remote_type"),
        _chart_point("pay_by_location", "location"),
        keep=["salary_midpoint"],
    )
    group_keys = ["filter_id", "chart", "series", "label"]
    points = saved_filters.apply(checkpoint(cell_points))
    medians = exact_quantiles(
        points,
        group_keys,
        "salary_midpoint",
        {"value": 0.5},
        weight="count",
        narrow_first=True,
    )
    has_enough_postings = (col("chart") != "pay_by_location") | (
        col("count") >= MIN_GROUP_POSTINGS
    )
    return medians.filter(has_enough_postings).withColumnRenamed("count", "postings")


def _chart_point(
    chart: str, label_column: str, series_column: str | None = None
) -> Column:
    series = col(series_column) if series_column else lit(SINGLE_SERIES)
    return struct(
        lit(chart).alias("chart"),
        series.alias("series"),
        col(label_column).alias("label"),
    )


def _explode_chart_points(
    counts: DataFrame, *points: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into the given chart points and sum the counts per facet cell and point."""
    exploded = counts.select(*FACETS, *keep, "count", inline(array(*points))).dropna(
        subset=["series", "label"]
    )
    return exploded.groupBy(*FACETS, *keep, "chart", "series", "label").agg(
        F.sum("count").alias("count")
    )


def _axis_sort_key() -> Column:
    """Return a key that sorts salary bands and seniority levels in natural order and rankings by descending value.

    All other labels, including dates, tie on this key and are then sorted by label.
    """
    natural_order = array_position(
        string_array([*SALARY_BANDS, *SENIORITY_LEVELS]), col("label")
    )
    return (
        when(
            col("chart").isin("role_mix", "top_skills", "pay_by_location"),
            -col("value"),
        )
        .when(
            col("chart").isin("salary_bands", "pay_by_seniority") & (natural_order > 0),
            natural_order,
        )
        .otherwise(float("inf"))
    )
