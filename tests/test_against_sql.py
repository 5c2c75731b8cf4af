"""Check each query that has reference SQL in its package's ``sql`` module against DuckDB's result."""

import importlib
import importlib.util

import pytest

from jobloom.catalog import discover_queries
from tests.support import assert_matches_sql, low_size_thresholds

QUERIES = discover_queries()

# Together, these queries cover every code path that normally runs only on large or skewed data.
QUERIES_WITH_LARGE_DATA_PATHS = [
    "engineer_features",
    "salary_range_width",
    "llm_skill_cooccurrence",
    "filter_facets",
    "filtered_top_skills",
    "salary_transparency_trend",
    "skill_pair_network",
    "skills_from_descriptions",
    "match_cards_to_postings",
    "realias_archive_skills",
    "posting_history",
    "stream_dedup_postings",
    "stream_card_matches",
]


def get_reference_sql(name):
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_dir), get_reference_sql(name), medium_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_DATA_PATHS)
def test_matches_sql_on_edge_case_tables_with_low_size_thresholds(spark, odd_dir, name):
    with low_size_thresholds(spark):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir
        )
