"""Compute the metrics for the dashboard's KPI cards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    lit,
    sequence,
    try_divide,
    when,
)

from jobloom.dashboard.selections import SavedFilters
from jobloom.operators.quantiles import exact_quantiles
from jobloom.rules import REMOTE
from jobloom.schemas import FACETS
from jobloom.session import get_shuffle_partitions
from jobloom.sources.workspace import checkpoint

_COUNT_COLUMNS = ("postings", "remote", "with_mode")


def filter_kpis(postings: DataFrame, filters: DataFrame) -> DataFrame:
    """Return posting and company counts, median salary and remote share per saved filter, even if it has no matches."""
    saved_filters = SavedFilters(filters, postings)
    kpis = _aggregate_kpis(
        saved_filters.apply(_count_salaries_by_cell(postings)), ["filter_id"]
    )
    # Partition by company so that the distinct count can deduplicate companies per filter without another shuffle.
    company_cells = (
        postings.select(*FACETS, "company").distinct().repartition("company")
    )
    company_counts = (
        saved_filters.apply(company_cells)
        .groupBy("filter_id")
        .agg(count_distinct("company").alias("companies"))
    )
    return (
        saved_filters.ids.join(kpis, "filter_id", "left")
        .join(company_counts, "filter_id", "left")
        .fillna(0, ["postings", "companies"])
        .select("filter_id", "postings", "companies", "median_salary", "remote_share")
    )


def facet_kpis(postings: DataFrame) -> DataFrame:
    """Return posting count, median salary and remote share for each observed combination of set and unset facets.

    An unset facet is null. The ``unset_mask`` bitmask (8, 4, 2 and 1, in facet order) distinguishes it from a null
    value in the data. The 16x cube expansion is applied to pre-aggregated salary counts rather than to postings.
    """
    cube = _count_salaries_by_cell(postings).withColumn(
        "unset_mask", explode(sequence(lit(0), lit(15)))
    )
    masked_facets = {
        facet: when(getbit("unset_mask", lit(bit)) == 0, col(facet))
        for bit, facet in enumerate(reversed(FACETS))
    }
    return _aggregate_kpis(cube.withColumns(masked_facets), ["unset_mask", *FACETS])


def _count_salaries_by_cell(postings: DataFrame) -> DataFrame:
    counts = postings.groupBy(*FACETS, "salary_midpoint").agg(
        count("*").alias("postings"),
        count_if(col("remote_type") == REMOTE).alias("remote"),
        count("remote_type").alias("with_mode"),
    )
    # Repartition explicitly: Spark sizes tasks by their input, but these rows fan out heavily downstream.
    return checkpoint(counts.repartition(get_shuffle_partitions(postings.sparkSession)))


def _aggregate_kpis(counts: DataFrame, keys: list[str]) -> DataFrame:
    quantiles = {"median_salary": 0.5}
    summary = exact_quantiles(
        counts,
        keys,
        "salary_midpoint",
        quantiles,
        weight="postings",
        totals=_COUNT_COLUMNS,
        narrow_first=True,
    )
    return summary.select(
        *keys,
        "postings",
        *quantiles,
        try_divide("remote", "with_mode").alias("remote_share")
    )
