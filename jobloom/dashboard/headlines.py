"""Compute the report's headline metrics for every saved filter."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
)

from jobloom.concurrency import run_concurrently
from jobloom.dashboard.selections import SavedFilters
from jobloom.insights.questions import INSIGHT_SPECS, InsightSpec, SharedAggregates
from jobloom.operators.joins import join_lookup
from jobloom.operators.middles import compute_median_counts
from jobloom.schemas import FACETS
from jobloom.sources.workspace import checkpoint, measure, stage


def filtered_headlines(
    postings: DataFrame, skills: DataFrame, saved_filters: SavedFilters
) -> DataFrame:
    """Return sixteen rows of ``report_key``, ``metric``, ``label`` and ``value`` per filter, even if it has no matches.

    Postings and skill rows are pre-aggregated by facet cell, so only the counts are replicated per matching filter.
    A skill row takes its facets from its posting but keeps its own salary.
    """
    filter_ids_by_cell = saved_filters.cells.rows.groupBy(*FACETS).agg(
        collect_list("filter_id").alias("groups")
    )
    cells = checkpoint(
        filter_ids_by_cell.withColumn("cell", monotonically_increasing_id())
    )
    filter_lookup = measure(cells.select("cell", "groups"))

    def explode_by_filter(counts: DataFrame) -> DataFrame:
        return (
            join_lookup(counts, filter_lookup, ["cell"])
            .withColumn("filter_id", explode("groups"))
            .drop("groups")
        )

    def compute_medians_by_filter(counts: DataFrame, key: str) -> DataFrame:
        return compute_median_counts(
            counts, filter_lookup, "filter_id", key, "salary_midpoint"
        )

    matched_postings = join_lookup(
        postings.drop("cell"), cells.drop("groups"), list(FACETS), nulls_equal=True
    )
    matched_skills = stage(
        skills.select("job_id", "skill", "salary_midpoint").join(
            matched_postings.select("job_id", "cell"), "job_id"
        )
    )
    aggregates = SharedAggregates(
        matched_postings,
        matched_skills,
        ["cell"],
        explode_by_filter,
        compute_medians_by_filter,
    )
    actions = [
        partial(_compute_facts, spec, aggregates, saved_filters.ids)
        for spec in INSIGHT_SPECS
        if spec.facts()
    ]
    return reduce(DataFrame.union, run_concurrently(postings.sparkSession, *actions))


def _compute_facts(
    question: InsightSpec, tallies: SharedAggregates, filter_ids: DataFrame
) -> DataFrame:
    table = question.tables[-1]
    facts = question.facts()
    rows = table.compute(*[tallies[name] for name in table.inputs], by=["filter_id"])
    # Add a null row per filter so that filters without matches still get a group. Nulls don't affect the metrics.
    grouped = rows.unionByName(filter_ids, allowMissingColumns=True).groupBy(
        "filter_id"
    )
    facts_by_filter = grouped.agg(
        map_from_arrays(lit(list(facts)), array(*facts.values())).alias("facts")
    )
    return facts_by_filter.select(
        "filter_id", explode("facts").alias("metric", "fact")
    ).select("filter_id", lit(question.key).alias("report_key"), "metric", "fact.*")
