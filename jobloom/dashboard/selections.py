"""Filter postings by role, seniority, work mode and company tier.

A facet with no non-null values selected is unset and matches every posting. When a facet is set, nulls never match.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from jobloom.operators.joins import join_lookup, join_skewed
from jobloom.schemas import FACETS
from jobloom.sources.workspace import measure

# Facet column -> selected values.
Selection = Mapping[str, Sequence[str | None] | None]


def apply_selection(postings: DataFrame, selection: Selection) -> DataFrame:
    """Return the postings that match one selection. The predicates are pushed down to the scan."""
    unknown_facets = sorted(set(selection) - set(FACETS))
    if unknown_facets:
        raise ValueError(f"not facets: {', '.join(unknown_facets)}")
    for facet, values in selection.items():
        non_null_values = [value for value in values or () if value is not None]
        if non_null_values:
            postings = postings.filter(col(facet).isin(non_null_values))
    return postings


def filter_skills_by_postings(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the skill rows of the given postings, ignoring the skill table's denormalized posting attributes."""
    join_key = (
        "seq" if "seq" in postings.columns and "seq" in skills.columns else "job_id"
    )
    return skills.join(postings.select(join_key), join_key, "left_semi")


class SavedFilters:
    """Applies multiple saved filters in one pass.

    Postings are grouped into cells, one per observed combination of facet values. Each filter is joined to the cells
    on a single facet, the set one with the fewest selected values, and its other facets are checked after the join.
    This avoids both a Cartesian product of the value lists and comparing individual postings with filters.
    """

    def __init__(self, filters: DataFrame, postings: DataFrame):
        self.ids = filters.select("filter_id")
        normalized_filters = filters.withColumns(
            {
                values_col: coalesce(array_distinct(array_compact(values_col)), array())
                for values_col in FACETS.values()
            }
        )
        key_candidates = [
            when(
                size(values_col) > 0,
                struct(
                    size(values_col),
                    _facet_join_keys(facet, col(values_col)).alias("keys"),
                ),
            )
            for facet, values_col in FACETS.items()
        ]
        wildcard_key = lit([""])
        keyed_filters = normalized_filters.withColumn(
            "key", explode(coalesce(least(*key_candidates)["keys"], wildcard_key))
        )
        cell_keys = concat(
            wildcard_key,
            *[_facet_join_keys(facet, array_compact(array(facet))) for facet in FACETS],
        )
        keyed_cells = (
            postings.select(*FACETS).distinct().withColumn("key", explode(cell_keys))
        )
        predicates = [
            (size(values_col) == 0) | array_contains(values_col, col(facet))
            for facet, values_col in FACETS.items()
        ]
        matches = join_skewed(keyed_cells, keyed_filters, ["key"]).filter(
            reduce(and_, predicates)
        )
        self.cells = measure(matches.select(*FACETS, "filter_id"))

    def apply(self, aggregated_df: DataFrame) -> DataFrame:
        """Replicate rows that are already aggregated by the facets, once for each matching ``filter_id``."""
        return join_lookup(aggregated_df, self.cells, list(FACETS), nulls_equal=True)


def _facet_join_keys(facet: str, values: Column) -> Column:
    return transform(values, lambda value: concat(lit(f"{facet}="), value))
