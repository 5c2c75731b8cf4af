import random
from collections import Counter
from datetime import timedelta
from statistics import fmean, median

import pytest

from jobloom.dashboard import queries
from jobloom.dashboard.charts import CHARTS
from jobloom.dashboard.headlines import filtered_headlines
from jobloom.dashboard.sampling import stratified_sample
from jobloom.dashboard.selections import (
    SavedFilters,
    apply_selection,
    filter_skills_by_postings,
)
from jobloom.insights import pay
from jobloom.insights.demand import top_skills_overall
from jobloom.insights.sql import INSIGHT_HEADLINES
from jobloom.operators.counts import WEIGHT_COLUMN
from jobloom.operators.middles import compute_median_counts
from jobloom.rules import SALARY_BANDS
from jobloom.schemas import ARCHIVE_POSTINGS, ARCHIVE_SKILLS, FACETS, SAVED_FILTERS
from jobloom.sources.tables import read_table, create_local_df
from jobloom.sources.workspace import measure
from tests.brute_force import group_by
from tests.odd_tables import read_rows
from tests.support import assert_same_rows, connect_duckdb, records, make_df, values


def matches(posting, saved_filter):
    selection = {
        facet: set(saved_filter[column] or ()) - {None}
        for facet, column in FACETS.items()
    }
    return all(
        not allowed or posting[facet] in allowed for facet, allowed in selection.items()
    )


def expected_chart_points(posting):
    day = posting["date_posted"]
    salary = posting["salary_midpoint"]
    yield "role_mix", "All", posting["role_category"]
    yield "work_mode_trend", posting["remote_type"], f"{day:%Y-%m}"
    yield "weekly_postings", "All", str(day - timedelta(day.weekday()))
    if salary is not None:
        yield "salary_bands", "All", next(
            band for band, upper_bound in SALARY_BANDS.items() if salary <= upper_bound
        )
        yield "pay_by_seniority", "All", posting["seniority"]
        yield "pay_by_tier", posting["company_tier"], posting["role_category"]
        yield "pay_by_work_mode", posting["remote_type"], posting["role_category"]
        yield "pay_by_location", "All", posting["location"]


def test_prefiltered_insight_matches_saved_filter_result(spark, odd, odd_dir):
    postings, skills = (
        read_table(spark, odd_dir, name)
        for name in ("archive_postings", "archive_skills")
    )
    rows_by_filter = group_by(
        values(queries.filtered_top_skills(spark, odd_dir)), lambda row: row[0]
    )
    for saved_filter in odd["saved_filters"][:6]:
        filtered_df = apply_selection(
            postings, {facet: saved_filter[column] for facet, column in FACETS.items()}
        )
        expected = [row[1:] for row in rows_by_filter[saved_filter["filter_id"]]]
        assert (
            values(
                top_skills_overall(
                    filtered_df, filter_skills_by_postings(filtered_df, skills)
                )
            )
            == expected
        )


def test_selection_rejects_non_facet_columns(spark):
    with pytest.raises(ValueError, match="industry"):
        apply_selection(spark.range(1), {"industry": ["Retail"]})


def test_chart_feeds_match_brute_force(spark, odd, odd_dir):
    expected = [
        (filter_id, "top_skills", "All", skill, percent, count)
        for filter_id, skill, count, percent, _ in values(
            queries.filtered_top_skills(spark, odd_dir)
        )
    ]
    for saved_filter in odd["saved_filters"]:
        filtered = [
            posting
            for posting in odd["archive_postings"]
            if matches(posting, saved_filter)
        ]
        pairs = [
            (point, posting["salary_midpoint"])
            for posting in filtered
            for point in expected_chart_points(posting)
        ]
        for point, rows in group_by(pairs, lambda row: row[0]).items():
            if None not in point and (point[0] != "pay_by_location" or len(rows) >= 10):
                value = (
                    median(salary for _, salary in rows)
                    if point[0].startswith("pay")
                    else float(len(rows))
                )
                expected.append((saved_filter["filter_id"], *point, value, len(rows)))

    feeds = records(queries.dashboard_chart_feeds(spark, odd_dir))
    columns = ("filter_id", "chart", "series", "label", "value", "postings")
    assert_same_rows([[row[name] for name in columns] for row in feeds], expected)
    assert {row["chart"] for row in feeds} == set(CHARTS)
    for (_, chart), points in group_by(
        feeds, lambda row: (row["filter_id"], row["chart"])
    ).items():
        (callout_point,) = [point for point in points if point["callout"]]
        assert callout_point["value"] == max(point["value"] for point in points)
        assert callout_point["label"] in callout_point["callout"]
        if chart == "salary_bands":
            axis = [
                point["label"]
                for point in sorted(points, key=lambda point: point["position"])
            ]
            assert axis == [band for band in SALARY_BANDS if band in axis]


def test_sample_covers_every_stratum_and_preserves_mean_salary(spark, large_dir):
    def get_stratum(row):
        return tuple(row[facet] for facet in FACETS)

    postings = read_rows(large_dir, "archive_postings")
    sample = records(queries.dashboard_sample(spark, large_dir))
    sizes = Counter(map(get_stratum, postings))
    sampled = group_by(sample, get_stratum)
    for key, size in sizes.items():
        assert (
            len({row["job_id"] for row in sampled[key]})
            == len(sampled[key])
            == min(size, 20)
        )
        assert sum(row["weight"] for row in sampled[key]) == pytest.approx(size)
    salaries, weights = zip(
        *[
            (row["salary_midpoint"], row["weight"])
            for row in sample
            if row["salary_midpoint"]
        ]
    )
    true_mean = fmean(
        row["salary_midpoint"] for row in postings if row["salary_midpoint"]
    )
    assert fmean(salaries, weights) == pytest.approx(true_mean, rel=0.03)


def test_sample_is_independent_of_row_order(spark, odd_dir):
    postings = read_table(spark, odd_dir, "archive_postings")
    shuffled = postings.repartition(5).sortWithinPartitions("salary_midpoint")
    assert values(stratified_sample(postings, 2), "job_id") == values(
        stratified_sample(shuffled, 2), "job_id"
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_filtered_headlines_match_sql_for_each_filter(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = group_by(
        values(queries.filtered_insight_headlines(spark, data_dir)), lambda row: row[0]
    )
    postings, filters = (
        read_rows(data_dir, name) for name in ("archive_postings", "saved_filters")
    )
    assert {saved_filter["filter_id"]: 16 for saved_filter in filters} == {
        key: len(rows) for key, rows in actual.items()
    }
    filtered_sql = f"""
        WITH archive_postings AS MATERIALIZED (FROM main.archive_postings WHERE job_id IN (SELECT unnest($jobs))),
             archive_skills AS MATERIALIZED (FROM main.archive_skills SEMI JOIN archive_postings USING (job_id))
        FROM ({INSIGHT_HEADLINES})
    """
    with connect_duckdb(data_dir) as connection:
        for saved_filter in filters:
            job_ids = [
                posting["job_id"]
                for posting in postings
                if matches(posting, saved_filter)
            ]
            expected = connection.execute(filtered_sql, {"jobs": job_ids}).fetchall()
            assert_same_rows(
                [row[1:] for row in actual[saved_filter["filter_id"]]], expected
            )


def test_skill_and_location_medians_use_only_middle_salaries_per_filter(
    spark, monkeypatch
):
    job = {"role_category": "Data", "location": "Oakby", "skill": "Go"}
    rows = [
        job | {"job_id": f"job-{n}", "salary_midpoint": 5e4 + 2 * n} for n in range(200)
    ]
    postings, skills = (
        make_df(spark, columns, rows) for columns in (ARCHIVE_POSTINGS, ARCHIVE_SKILLS)
    )
    saved_filters = SavedFilters(
        make_df(spark, SAVED_FILTERS, [{"filter_id": n} for n in range(5)]), postings
    )
    original, row_counts = pay.salary_medians, {}

    def spy(counts, *keys, **kwargs):
        row_counts[keys[-1]] = counts.count()
        return original(counts, *keys, **kwargs)

    monkeypatch.setattr(pay, "salary_medians", spy)
    facts = filtered_headlines(postings, skills, saved_filters).filter(
        "report_key = 'location_salary'"
    )
    assert (
        values(facts, "metric", "value")
        == [("top", 50199.0)] * 5 + [("top_count", 200.0)] * 5
    )
    assert row_counts["skill"] == row_counts["location"] == 2 * 5


def test_median_counts_preserve_group_median_and_size(spark, any_limits):
    rng = random.Random(0)
    groups = {cell: [-7, 10**12 + cell % 3, cell][: cell % 3 + 1] for cell in range(6)}
    keys = (
        ["common"] * 150
        + [f"rare {n}" for n in range(12) for _ in range(n + 1)]
        + [None]
    )
    rows = [
        (
            rng.randrange(7),
            key,
            rng.choice([None, *map(float, range(30))]),
            rng.randrange(1, 4),
        )
        for key in keys
    ]
    counts = create_local_df(
        spark,
        rows,
        f"cell bigint, skill string, salary_midpoint double, {WEIGHT_COLUMN} bigint",
    )
    memberships = measure(
        create_local_df(spark, groups.items(), "cell bigint, groups array<bigint>")
    )
    exploded_rows = [
        ((group, key), salary)
        for cell, key, salary, weight in rows
        for group in groups.get(cell, []) * weight
        if None not in (key, salary)
    ]
    samples = group_by(exploded_rows, lambda row: row[0])
    expected = [
        (*group_key, median(row[1] for row in sample), len(sample))
        for group_key, sample in samples.items()
    ]
    median_counts = compute_median_counts(
        counts, memberships, "filter_id", "skill", "salary_midpoint"
    )
    assert_same_rows(
        values(pay.salary_medians(median_counts, "filter_id", "skill")), expected
    )
