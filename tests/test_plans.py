"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from jobloom.catalog import discover_queries
from jobloom.cleaning.skill_lists import explode_skills
from jobloom.cleaning.steps import CleaningOptions, deduplicate_and_clean
from jobloom.dashboard.selections import SavedFilters, apply_selection
from jobloom.insights.demand import hiring_velocity
from jobloom.operators.joins import join_lookup
from jobloom.plans import archive_jobs, cleaning_job, collection_jobs
from jobloom.rules import SNAPSHOT_TIME
from jobloom.schemas import ARCHIVE_POSTINGS, FACETS, RAW_POSTINGS, SAVED_FILTERS
from jobloom.sources.partitions import PartitionedTable
from jobloom.sources.tables import read_table, write_by_month
from jobloom.sources.workspace import stage
from jobloom.streaming.cards import find_nearby_sessions
from tests.support import settings, make_df, low_size_thresholds, values

# Jobs with iteration, models or persisted state, for which empty input is a special case.
MULTI_STEP_JOBS = [
    "collect_job_cards",
    "incremental_clean",
    "dashboard_chart_feeds",
    "export_curated",
    "frequent_skill_sets",
    "skill_centrality",
    "skill_hops_from_llm",
    "skill_communities",
    "duplicate_clusters",
    "reworded_reposts",
    "comparable_postings",
    "stream_card_matches",
    "stream_latest_postings",
    "salary_model",
    "role_classifier",
    "skill_profile_clusters",
    "skill_recommendations",
    "hiring_forecast",
    "build_vacancy_master",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_operators(plan, name):
    """Return the detail section of each operator with the given name in a formatted plan."""
    return re.findall(rf"^\(\d+\) {name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def test_cleaning_uses_two_shuffles_with_partial_limits_and_parses_skills_once_in_jvm(
    spark, small_dir, plan_of
):
    plan = plan_of(
        deduplicate_and_clean(
            read_table(spark, small_dir, "raw_postings"), CleaningOptions(SNAPSHOT_TIME)
        ).filter("is_valid")
    )
    assert len(find_plan_operators(plan, "Exchange")) == 2
    assert (
        sum(
            "Partial" in limit
            for limit in find_plan_operators(plan, "WindowGroupLimit")
        )
        == 2
    )
    assert plan.count("split(") == 1
    assert "EvalPython" not in plan and "description_snippet" not in plan


def test_skill_table_is_complete_without_extra_shuffle(
    spark, tmp_path, plan_of, monkeypatch
):
    written = []
    monkeypatch.setattr(
        cleaning_job,
        "write_by_month",
        lambda *args: written.append(args[0]) or write_by_month(*args),
    )
    defaults = {"company": "Acme", "role_category": "Data", "skills": "py|k8s"}
    rows = [
        defaults
        | {
            "seq": seq,
            "job_id": job_id,
            "title": f"Title {seq}",
            "date_posted": f"{2025 + seq}-03-01",
        }
        for seq, job_id in enumerate([None, "", "a", " a", *map(str, range(30))])
    ]
    cleaning = cleaning_job.Cleaning(
        make_df(spark, RAW_POSTINGS, rows * 2), CleaningOptions(SNAPSHOT_TIME)
    )
    skills = values(cleaning.write(str(tmp_path), "raw").skills)
    assert skills == values(explode_skills(cleaning.postings)) and len(
        skills
    ) == 2 * len(rows)
    assert [len(find_plan_operators(plan_of(df), "Exchange")) for df in written] == [
        1,
        0,
    ]


def test_upsert_shuffles_each_posting_once_with_only_stored_columns(
    spark, small_dir, plan_of, monkeypatch
):
    staged = []
    monkeypatch.setattr(
        archive_jobs, "stage", lambda df: staged.append(df) or stage(df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not find_plan_operators(
            plan_of(discover_queries()["upsert_archive"](spark, small_dir)), "Exchange"
        )
        incoming_plan, retained_plan = map(plan_of, staged)
    for plan in (incoming_plan, retained_plan):
        (full_row_shuffle,) = [
            shuffle
            for shuffle in find_plan_operators(plan, "Exchange")
            if "title" in shuffle
        ]
        assert "skills_clean" not in full_row_shuffle
        assert not any(
            "job_id" in broadcast
            for broadcast in find_plan_operators(plan, "BroadcastExchange")
        )


def test_html_is_not_shuffled_when_too_large_to_broadcast(spark, small_dir, plan_of):
    with low_size_thresholds(spark):
        (shuffle,) = find_plan_operators(
            plan_of(discover_queries()["extract_job_cards"](spark, small_dir)),
            "Exchange",
        )
    assert "html" not in shuffle


def test_read_raw_postings_parses_csv_files_once_without_shuffle(
    spark, small_dir, plan_of, monkeypatch
):
    staged = []
    monkeypatch.setattr(
        collection_jobs, "stage", lambda df: staged.append(df) or stage(df)
    )
    with low_size_thresholds(spark):
        result_plan = plan_of(discover_queries()["read_raw_postings"](spark, small_dir))
        (parse_plan,) = map(plan_of, staged)
    assert (
        "body" in parse_plan
        and "body" not in result_plan
        and not find_plan_operators(parse_plan + result_plan, "Exchange")
    )


def test_each_affected_date_range_pushes_filters_down_to_its_session_scan(
    spark, tmp_path, plan_of
):
    columns = {"first_day": "date", "day": "date"}
    spans = [
        (date(2025, 1, first), date(2025, 1, last))
        for first, last in [(1, 1), (2, 20), (12, 15), (24, 27)]
    ]
    sessions_df = make_df(spark, columns, [dict(zip(columns, span)) for span in spans])
    cards = make_df(
        spark, {"day": "date"}, [{"day": date(2025, 1, day)} for day in (5, 30, 31)]
    )
    sessions = PartitionedTable(spark, str(tmp_path), columns, "day")
    sessions.overwrite(sessions_df)
    nearby_df = find_nearby_sessions(sessions.read(), cards, 3)
    scans = find_plan_operators(plan_of(nearby_df), "Scan parquet")
    assert len(scans) == 2 and sorted(map(tuple, nearby_df.collect())) == [
        spans[1],
        spans[3],
    ]
    assert all(
        re.search(r"PartitionFilters.*>=", scan) and "LessThanOrEqual(first_day" in scan
        for scan in scans
    )


def test_long_filter_lists_expand_only_to_existing_facet_combinations(spark):
    choices = [f"value {number}" for number in range(100)]
    filters = make_df(
        spark,
        SAVED_FILTERS,
        [{"filter_id": 1, **dict.fromkeys(FACETS.values(), choices)}],
    )
    cells = [dict.fromkeys(FACETS, value) for value in choices[:3]] + [
        {"role_category": choices[0]}
    ]
    assert (
        SavedFilters(filters, make_df(spark, ARCHIVE_POSTINGS, cells)).cells.count == 3
    )


def test_selection_gets_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    filtered_df = apply_selection(
        read_table(spark, small_dir, "archive_postings"),
        {"seniority": ["Senior", "Principal"]},
    )
    (scan,) = find_plan_operators(plan_of(hiring_velocity(filtered_df)), "Scan parquet")
    assert "In(seniority, [Principal,Senior])" in scan
    assert (
        "ReadSchema: struct<role_category:string,seniority:string,date_posted:date>"
        in scan
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, plan_of
):
    facts = spark.range(100)
    lookup = spark.range(10).withColumn("name", lit("x"))
    assert "Broadcast" in plan_of(join_lookup(facts, lookup, ["id"]))
    with low_size_thresholds(spark):
        assert "Broadcast" not in plan_of(join_lookup(facts, lookup, ["id"]))


@pytest.mark.parametrize("name", MULTI_STEP_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []
