import json
from datetime import date

import pytest

from jobloom.cleaning.steps import CleaningOptions, load_cleaning_options
from jobloom.insights import demand, pay, sql
from jobloom.insights.report import InsightReport
from jobloom.plans import cleaning_job, insights_job, market_run
from jobloom.plans.sql import MARKET_RUN
from jobloom.rules import SNAPSHOT_TIME
from jobloom.schemas import ARCHIVE_POSTINGS, ARCHIVE_SKILLS, CLEANED_POSTINGS
from jobloom.sources.tables import table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    failing_on_call,
    records,
    make_df,
    low_size_thresholds,
    values,
)

SKILL_QUESTIONS = {
    "skill_salary_premium",
    "top_skills",
    "skills_by_role",
    "llm_cooccurrence",
}


def make_postings_df(spark, rows):
    return make_df(
        spark, ARCHIVE_POSTINGS, [{"role_category": "Data"} | row for row in rows]
    )


def test_new_role_growth_uses_default_baseline_share(spark):
    rows = [
        {"role_category": role, "days_since_posted": age}
        for role, age in [("A", 30), ("B", -1), ("B", None)]
    ]
    assert values(demand.role_growth_ranking(make_postings_df(spark, rows))) == [
        ("A", 0.5, 0.0, 49_900.0, 1, 1),
        ("B", 0.5, 1.0, -50.0, 2, 2),
    ]


def test_weekly_change_skips_empty_weeks(spark):
    rows = [{"date_posted": date(2025, 1, 5)}] * 10 + [
        {"date_posted": date(2025, 1, 13)}
    ] * 15
    assert values(demand.weekly_hiring_total(make_postings_df(spark, rows))) == [
        ("2024-12-30", 10, None),
        ("2025-01-13", 15, 50.0),
    ]


def test_tier_median_is_rounded_in_breakdown_but_not_overall(spark):
    postings = make_postings_df(
        spark,
        [
            {"company_tier": "Startup", "salary_midpoint": salary}
            for salary in (100_000.0, 100_001.0)
        ],
    )
    assert values(pay.salary_by_company_tier(postings), "median_salary") == [
        (100_000.0,)
    ]
    assert values(pay.salary_by_tier_overall(postings), "median_salary") == [
        (100_000.5,)
    ]


def test_skill_premium_requires_at_least_fifteen_salaries(spark):
    rows = [
        {"skill": skill, "salary_midpoint": 150_000.0}
        for skill in ["Rare"] * 14 + ["Common"] * 15
    ]
    premiums = pay.skill_salary_premium(
        make_postings_df(spark, [{"salary_midpoint": 1e5}]),
        make_df(spark, ARCHIVE_SKILLS, rows),
    )
    assert values(premiums) == [("Common", 150_000.0, 15, 50.0, 100_000.0, 1)]


def test_cohort_includes_jobs_with_only_seed_skills(spark):
    pairs = [
        ("a", "Hugging Face"),
        (None, "RAG"),
        (None, "LLMs"),
        (None, "Go"),
        ("c", "Llms"),
        ("c", "Go"),
    ]
    skills = make_df(
        spark,
        ARCHIVE_SKILLS,
        [{"job_id": job_id, "skill": skill} for job_id, skill in pairs],
    )
    assert values(demand.llm_skill_cooccurrence(skills)) == [("Go", 1, 50.0, 1)]


def test_remote_trend_pivot_accepts_explicit_columns(spark):
    rows = [
        {"date_posted": date(2025, 1, 1), "remote_type": mode}
        for mode in ("Remote", "Flexible")
    ]
    wide_df = demand.widen_remote_work_trend(
        demand.remote_work_trend(make_postings_df(spark, rows)), ["Remote", "On-site"]
    )
    assert records(wide_df) == [{"month": "2025-01", "Remote": 50.0, "On-site": 0.0}]


def test_report_contains_every_table(spark, medium_dir, tmp_path):
    paths = table_path(medium_dir, "archive_postings"), table_path(
        medium_dir, "archive_skills"
    )
    report = insights_job.run_insights(
        spark, *paths, str(tmp_path / "new" / "report.json")
    )
    rows = {row["report_key"]: row for row in records(report.table(spark))}
    document = json.loads((tmp_path / "new" / "report.json").read_text())
    assert (
        len(rows) == 12
        and list(document["insights"]) == list(rows)
        and not report.errors
    )
    assert all(
        entry["title"] and entry["insight"] and entry["data"]
        for entry in document["insights"].values()
    )
    assert (
        document["insights"]["hiring_velocity"]["weekly_total"][0]["wow_change_pct"]
        is None
    )

    with connect_duckdb(medium_dir) as connection:
        expected = [
            connection.sql(statement).fetchall()
            for statement in (sql.REMOTE_SALARY_GAP, sql.REMOTE_SALARY_OVERALL)
        ]
    row = rows["remote_salary_gap"]
    assert [row["data_rows"], row["extra_rows"]] == list(map(len, expected)) and rows[
        "top_skills"
    ]["extra_rows"] is None
    for table, expected_rows in zip(json.loads(row["result_json"]).values(), expected):
        assert_same_rows([tuple(entry.values()) for entry in table], expected_rows)

    stored_df = insights_job.read_report(spark, str(tmp_path / "new" / "report.json"))
    assert {
        key: json.loads(data) for key, data in values(stored_df, "report_key", "data")
    } == {key: entry["data"] for key, entry in document["insights"].items()}


def test_large_result_is_counted_and_written_without_truncation(spark, tmp_path):
    num_locations = 200_001
    postings = spark.range(10 * num_locations).selectExpr(
        f"concat('Town ', id % {num_locations}) AS location",
        f"cast(30000 + id % {num_locations} AS double) AS salary_midpoint",
    )
    report = insights_job.write_report(postings, None, str(tmp_path / "report.json"))
    assert report.facts()[-2:] == [
        ("location_salary", "top", "Town 200000", 230_000.0),
        ("location_salary", "top_count", "Town 200000", 10.0),
    ]
    written = json.loads((tmp_path / "report.json").read_text())["insights"][
        "location_salary"
    ]["data"]
    assert [row["rank"] for row in written] == list(range(1, num_locations + 1))
    row = report.table(spark).filter("report_key = 'location_salary'").first()
    assert (row.error, row.data_rows, json.loads(row.result_json)) == (
        None,
        num_locations,
        {"data": written},
    )


def test_large_tables_are_nested_and_written_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    def render_report(name):
        insights_job.write_report(postings, None, str(tmp_path / name), SNAPSHOT_TIME)
        return (tmp_path / name).read_text()

    def spy_collect(df, original=type(spark.range(0)).collect):
        collected.append(original(df))
        return collected[-1]

    postings = (
        spark.range(300)
        .selectExpr(
            "concat('Rôle \"', id % 150, '\"\\n') AS role_category",
            "array(concat('Skill ', id)) AS skills_list",
            "concat('Mode ]', id % 100) AS remote_type",
            "add_months(DATE '2020-01-01', int(greatest(id - 250, 0))) AS date_posted",
        )
        .unionByName(make_postings_df(spark, []), allowMissingColumns=True)
    )
    expected_json = render_report("short.json")
    collected = []
    monkeypatch.setattr(type(postings), "collect", spy_collect)
    monkeypatch.setattr(
        type(postings),
        "toLocalIterator",
        lambda *_: pytest.fail("the rows were fetched"),
    )
    with low_size_thresholds(spark, group_rows=30):
        assert render_report("long.json") == expected_json
    assert "Mode ]" not in str(collected) and str(collected).count("Rôle") < 5

    insights = json.loads(expected_json)["insights"]
    by_role = insights["skills_by_role"]["data"]
    by_month = insights["remote_trend"]["data"]
    assert len(by_role) == 150 and [row["skill"] for row in by_role['Rôle "7"\n']] == [
        "Skill 157",
        "Skill 7",
    ]
    assert (
        len(by_month) == 50
        and by_month[-1].items() >= {"month": "2024-02", "Mode ]99": 100.0}.items()
    )


def test_summary_sentences_include_compared_values(spark):
    rows = [(1, "Remote", 99_000.0), (1, "On-site", 90_000.0), (2, "Remote", None)]
    postings = [
        {
            "date_posted": date(2025, m, 1),
            "remote_type": mode,
            "salary_midpoint": salary,
        }
        for m, mode, salary in rows
    ]
    sentences = {
        answer.question.key: answer.sentence
        for answer in InsightReport.of(make_postings_df(spark, postings)).answers
    }
    assert sentences["remote_trend"].endswith("It went from 50.0% to 100.0%.")
    assert sentences["remote_salary_gap"].endswith(
        "(+10.0%). The medians are $99,000 remote and $90,000 on site."
    )


def test_work_mode_named_month_does_not_overwrite_month_column(spark, tmp_path):
    rows = [
        {"date_posted": date(2025, 1, 1), "remote_type": mode}
        for mode in ("month", "Remote")
    ]
    insights_job.write_report(
        make_postings_df(spark, rows), None, str(tmp_path / "report.json")
    )
    trend = json.loads((tmp_path / "report.json").read_text())["insights"][
        "remote_trend"
    ]
    assert (
        trend["data"] == [{"month": "2025-01", "Remote": 50.0, "month_": 50.0}]
        and len(trend["counts"]) == 2
    )


def test_insight_failures_are_isolated(spark):
    postings = make_postings_df(
        spark, [{"remote_type": "On-site", "salary_midpoint": 90_000.0}]
    )
    report = InsightReport.of(postings.drop("location"))
    assert set(report.errors) == SKILL_QUESTIONS | {"location_salary"}
    facts = {
        (key, metric): (label, value) for key, metric, label, value in report.facts()
    }
    assert len(facts) == 16
    assert facts["remote_salary_gap", "gap"] == ("penalty", -100.0)
    assert facts["remote_trend", "change"] == ("decreased", 0.0)
    assert (
        facts["salary_seniority", "multiplier"]
        == facts["hiring_velocity", "trend"]
        == (None, None)
    )


def test_skills_fall_back_to_postings_without_skills_table(spark):
    report = InsightReport.of(
        make_df(spark, CLEANED_POSTINGS, [{"skills_list": ["Go"]}])
    )
    assert not report.errors and ("top_skills", "top", "Go", 1.0) in report.facts()


def test_run_ignores_stale_output_from_previous_and_interrupted_runs(
    spark, small_dir, odd_dir, tmp_path
):
    def run(data_dir):
        source = table_path(data_dir, "raw_postings")
        return market_run.run_market(
            spark, source, str(tmp_path), load_cleaning_options(spark, data_dir)
        )

    def read_state():
        return json.loads((tmp_path / market_run.STATUS_FILE).read_text())["state"]

    run(small_dir)
    with failing_on_call(cleaning_job, "write_by_month", 1):
        run(odd_dir)
    assert read_state() == "running"
    assert_matches_sql(run(odd_dir).facts(spark), MARKET_RUN, odd_dir)
    assert read_state() == "finished"


def test_run_aborts_if_cleaning_fails(spark, small_dir, tmp_path):
    with pytest.raises(ValueError, match="role_category"):
        market_run.run_market(
            spark,
            table_path(small_dir, "scraped_cards"),
            str(tmp_path),
            CleaningOptions(SNAPSHOT_TIME),
        )
    assert not (tmp_path / insights_job.REPORT_FILE).exists()
