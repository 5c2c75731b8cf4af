"""Boundary-case tests for the named queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from jobloom.catalog import discover_queries
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, values

BASE_DATE = date(2025, 1, 6)
BASE_TIMESTAMP = datetime(2025, 3, 3, 12)
BASE_LISTING = {"title": "Data Engineer", "company": "Acme", "location": "Oakby"}
BASE_POSTING = BASE_LISTING | {"role_category": "Data", "date_posted": BASE_DATE}
BASE_OBSERVATION = BASE_LISTING | {
    "role_category": "Data",
    "date_posted": "2025-03-01",
    "skills": "go",
    "scraped_at": BASE_TIMESTAMP,
}


@pytest.fixture
def ask(spark, tmp_path):
    """Run a named query on rows given as overrides of the defaults. IDs and ``seq`` are assigned in input order."""

    def run_query(
        query_name, *columns, postings=(), skills=(), raw=(), cards=(), filters=()
    ):
        tables = {
            "archive_postings": [
                BASE_POSTING | {"job_id": f"job-{n:02}"} | row
                for n, row in enumerate(postings)
            ],
            "archive_skills": [
                BASE_POSTING | {"job_id": f"job-{n:02}", "skill": skill}
                for n, skill in skills
            ],
            "raw_postings": [
                BASE_OBSERVATION | {"seq": n, "job_id": f"raw-{n}"} | row
                for n, row in enumerate(raw)
            ],
            "scraped_cards": [
                BASE_LISTING
                | {"job_id": "card", "source": "B", "scraped_at": BASE_TIMESTAMP}
                | row
                for row in cards
            ],
            "saved_filters": [{"filter_id": n} | row for n, row in enumerate(filters)],
        }
        return values(
            discover_queries()[query_name](spark, write_tables(tmp_path, tables)),
            *columns,
        )

    return run_query


def make_salary_rows(*salaries_in_thousands, **overrides):
    return [
        overrides | {"salary_midpoint": None if pay is None else 1000.0 * pay}
        for pay in salaries_in_thousands
    ]


def day(offset):
    return BASE_DATE + timedelta(offset)


def hour(offset, seconds=0):
    return BASE_TIMESTAMP + timedelta(hours=offset, seconds=seconds)


def test_top_eight_skills_break_ties_alphabetically(ask):
    skills = [(0, skill) for skill in "abcdefghi"] + [(1, "i")]
    assert ask("skills_by_role", "rank", "skill", skills=skills) == list(
        enumerate("iabcdefg", 1)
    )


def test_salary_by_seniority_interpolates_quartiles_and_drops_unknown_levels(ask):
    postings = make_salary_rows(
        100, 110, 120, 150, None, seniority="Senior"
    ) + make_salary_rows(90, seniority="senior")
    assert ask("salary_by_seniority", postings=postings) == [
        ("Senior", 3, 115_000, 107_500, 127_500, 4)
    ]


def test_salary_range_spans_p10_to_p90(ask):
    assert ask(
        "salary_range_width",
        postings=make_salary_rows(100, 200) + make_salary_rows(50, role_category="Ops"),
    ) == [
        ("Data", 110_000, 190_000, 150_000, 2, 80_000, 1),
        ("Ops", 50_000, 50_000, 50_000, 1, 0, 2),
    ]


def test_location_heatmaps_require_ten_non_null_salaries(ask):
    postings = make_salary_rows(*range(100, 110)) + make_salary_rows(
        *[200] * 9, None, location="Elmby"
    )
    assert ask("location_salary_heat", postings=postings) == [("Oakby", 104_500, 10, 1)]
    assert ask("location_role_salary_heat", postings=postings) == [
        ("Oakby", "Data", 10, 104_500, 104.5 / 109, 1)
    ]


def test_facet_filter_matches_nulls_only_when_unset(ask):
    postings = (
        make_salary_rows(100, 120, remote_type="Remote")
        + make_salary_rows(200, remote_type="Hybrid")
        + make_salary_rows(None, company="Zed")
    )
    filters = [
        {"remote_types": [None]},
        {"remote_types": ["Remote", "Remote", None]},
        {"seniorities": ["Senior"]},
    ]
    assert ask("filter_facets", postings=postings, filters=filters) == [
        (0, 4, 2, 120_000, 2 / 3),
        (1, 2, 1, 110_000, 1),
        (2, 0, 0, None, None),
    ]


def test_cube_distinguishes_unset_facet_from_null_value(ask):
    postings = make_salary_rows(100, remote_type="Remote") + make_salary_rows(200)
    cube = ask(
        "facet_kpis",
        "unset_mask",
        "remote_type",
        "postings",
        "median_salary",
        postings=postings,
    )
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (13, 15)] == [
        (13, None, 1, 200_000),
        (13, "Remote", 1, 100_000),
        (15, None, 2, 150_000),
    ]


def test_heatmaps_zero_fill_cells_and_compute_lift_over_selected_postings(ask):
    tables = {
        "postings": [{}, {"role_category": "Ops"}] * 2,
        "skills": [(0, "Go"), (9, "Go")],
    }
    assert ask("skill_role_heatmap", **tables) == [
        ("Go", "Data", 1, 0.5, 2),
        ("Go", "Ops", 0, 0, 0),
    ]
    filters = [{"role_categories": ["Data"]}, {"role_categories": ["Ops"]}]
    assert ask("filtered_skill_role_heatmap", **tables, filters=filters) == [
        (0, "Go", "Data", 1, 1, 0.5, 1)
    ]


def test_salary_band_upper_bound_is_inclusive(ask):
    postings = make_salary_rows(80, 80.001, 280, 281, None)
    bands = ask(
        "salary_band_distribution", "band_order", "cumulative_share", postings=postings
    )
    assert bands == list(enumerate([0.25, 0.5, 0.5, 0.5, 0.5, 0.75, 1], 1))


def test_company_profile_compares_salaries_to_role_medians(ask):
    postings = (
        make_salary_rows(100)
        + make_salary_rows(None, role_category="Art", date_posted=day(3))
        + make_salary_rows(300, company="Zed")
    )
    skills = [(0, "d"), (1, "d"), (0, "c"), (0, "b"), (0, "a")]
    assert ask("company_hiring_profile", postings=postings, skills=skills) == [
        ("Acme", 2, 1, day(0), day(3), "Art", ["d", "a", "b"], 0.5),
        ("Zed", 1, 1, day(0), day(0), "Data", [], 1.5),
    ]


def test_surge_requires_three_postings_twice_the_baseline_and_four_weeks_of_history(
    ask,
):
    volumes = [
        ("Acme", 0, 6),
        ("Acme", 28, 3),
        ("Busy", 21, 7),
        ("Busy", 28, 3),
        ("New", 34, 3),
        ("Small", 28, 2),
    ]
    postings = [
        {"company": company, "date_posted": day(n)}
        for company, n, count in volumes
        for _ in range(count)
    ]
    assert ask("company_hiring_surges", postings=postings) == [
        ("Acme", day(28), 3, 1.5, 2),
        ("New", day(28), 3, 0, None),
    ]


def test_remote_gap_compares_only_groups_with_remote_and_onsite_postings(ask):
    senior, junior = (
        {"seniority": level, "company_tier": "Startup"}
        for level in ("Senior", "Entry Level")
    )
    postings = make_salary_rows(
        170, 190, remote_type="Remote", **senior
    ) + make_salary_rows(200, remote_type="On-site", **senior)
    postings += make_salary_rows(50, 60, remote_type="On-site", **junior)
    assert ask("like_for_like_remote_gap", postings=postings) == [
        ("Data", 1, 2, 1, 0.9, 3)
    ]


def test_inverted_range_counts_as_undisclosed_and_missing_month_has_null_share(ask):
    ranges = [(0, 10.0, 10.0), (0, 20.0, 10.0), (31, 10.0, 40.0), (90, 0.0, 10.0)]
    postings = [
        {"date_posted": day(n), "salary_min": low, "salary_max": high}
        for n, low, high in ranges
    ]
    assert ask("salary_transparency_trend", postings=postings) == [
        ("Oakby", "2025-01", 2, 1, 0.5, 0, None),
        ("Oakby", "2025-02", 1, 1, 1, 30, 0.5),
        ("Oakby", "2025-04", 1, 0, 0, None, None),
    ]


def test_repost_chain_allows_gaps_of_at_most_thirty_days(ask):
    postings = (
        make_salary_rows(100)
        + make_salary_rows(90, date_posted=day(30), title="DATA ENGINEER")
        + make_salary_rows(80, date_posted=day(61))
    )
    assert ask("repost_chains", postings=postings) == [
        ("job-00", *BASE_LISTING.values(), 2, day(0), day(30), -10_000)
    ]


def test_posting_is_open_from_first_to_last_observation(ask):
    raw = [
        {"job_id": "a"},
        {"job_id": "a ", "scraped_at": hour(48), "role_category": "Ops"},
        {"scraped_at": hour(24)},
    ]
    assert [row[2:] for row in ask("open_postings_daily", raw=raw)] == [
        (1, 1, 0),
        (2, 1, 1),
        (1, 0, 1),
    ]


def test_skill_growth_requires_fifteen_postings_and_counts_day_thirty_as_recent(ask):
    postings = [{"days_since_posted": 30}] * 10 + [{"days_since_posted": 31}] * 10
    skills = [(n, "Go") for n in range(15)] + [(n, "Rare") for n in range(14)]
    assert ask("skill_growth_ranking", postings=postings, skills=skills) == [
        ("Go", 10, 5, 1, 0.5, 100, 1)
    ]


def test_salary_text_is_parsed_and_annualized(ask):
    salary_texts = ["$120K–$95k", "Up to $50 an hour", "From $299", "$300", "€90,000"]
    cards = [
        {"job_id": str(n), "salary_raw": text} for n, text in enumerate(salary_texts)
    ]
    assert [row[-3:] for row in ask("cards_to_raw_postings", cards=cards * 2)] == [
        (95_000, 120_000, 107_500),
        (None, 104_000, 104_000),
        (621_920, None, 621_920),
        (300,) * 3,
        (None,) * 3,
    ]


def test_quality_counters_and_scorecard_track_cleaning_outcome_of_each_row(ask):
    raw = [
        {"source": "A", "salary_midpoint": "299"},
        {"source": "B", "job_id": "raw-0", "salary_midpoint": "50"},
        {"source": "B "},
        {"source": "B", "title": "Other", "skills": None, "salary_midpoint": "30000"},
    ]
    assert ask("quality_counters", raw=raw) == [(2, 1, 1, 1)]
    assert ask("source_quality_scorecard", raw=raw) == [
        ("A", 1, 0, 0, 0, 1, 1, 1),
        ("B", 3, 1, 1, 1, 0, 0, 0),
    ]


def test_card_matches_latest_posting_as_of_scrape_time(ask):
    raw = [
        {"scraped_at": hour(-1)},
        {"title": "dataengineer", "scraped_at": hour(-1)},
        {"scraped_at": hour(0, 1)},
    ]
    cards = [{}, {"job_id": "early", "scraped_at": hour(-2)}]
    assert ask(
        "match_cards_to_postings",
        "job_id",
        "posting_seq",
        "age_seconds",
        raw=raw,
        cards=cards,
    ) == [("card", 1, 3600), ("early", None, None)]


def test_source_counts_as_first_only_if_strictly_earlier(ask):
    observations = [
        ("A", "x", 0),
        ("B", "X", 1),
        ("A", "y", 0),
        ("B", "y", 0),
        ("A", "z", 0),
        ("A", "z", 5),
    ]
    raw = [
        {"source": source, "title": title, "scraped_at": hour(n)}
        for source, title, n in observations
    ]
    assert ask("cross_source_overlap", raw=raw) == [
        ("A", "B", 2, 2 / 3, 1),
        ("B", "A", 2, 1, 0),
    ]


def test_late_row_is_versioned_by_event_time_and_does_not_overwrite_latest(ask):
    observations = [("Old", 0), ("Old", 1), ("Old", 3), ("New", 2)]
    raw = [
        {"job_id": "a", "title": title, "scraped_at": hour(n)}
        for title, n in observations
    ]
    assert ask(
        "posting_history",
        "version",
        "title",
        "valid_from",
        "valid_to",
        "sightings",
        raw=raw,
    ) == [
        (1, "Old", hour(0), hour(2), 2),
        (2, "New", hour(2), hour(3), 1),
        (3, "Old", hour(3), None, 1),
    ]
    assert ask(
        "stream_latest_postings", "seq", "first_scraped_at", "sightings", raw=raw
    ) == [(2, hour(0), 4)]


def test_row_dropped_for_duplicate_id_does_not_suppress_listing_in_later_batches(ask):
    raw = [{"job_id": None}, {"job_id": None, "title": "Other"}, {"title": "Other"}]
    raw += [{"job_id": "late"}, {"job_id": "late", "title": "Third"}]
    assert ask("stream_dedup_postings", "seq", raw=raw) == [(0,), (2,)]


def test_stream_join_matches_within_one_day_inclusive(ask):
    raw = [
        {"scraped_at": ts} for ts in (hour(-24, -1), hour(-24), hour(24), hour(24, 1))
    ]
    assert ask("stream_card_matches", "posting_seq", raw=raw, cards=[{}, {}]) == [
        (1,),
        (2,),
    ]


def test_observation_is_counted_in_seven_sliding_windows(ask):
    raw = [{}, {"scraped_at": hour(6 * 24)}]
    expected = [
        (BASE_TIMESTAMP.date() + timedelta(start), "Go", 2 if start == 0 else 1)
        for start in range(-6, 7)
    ]
    assert_same_rows(ask("stream_skill_demand", raw=raw), expected)


def test_salary_alert_fires_only_strictly_outside_thresholds(ask):
    raw = [
        {"seniority": "Senior", "salary_midpoint": str(pay)}
        for pay in (49_999, 50_000, 150_000, 150_001)
    ]
    postings = make_salary_rows(*[100] * 10, seniority="Senior")
    assert ask(
        "stream_salary_alerts", "seq", "direction", raw=raw, postings=postings
    ) == [(0, "low"), (3, "high")]


def test_hiring_velocity_weekly_window_ends_on_sunday(ask):
    postings = (
        make_salary_rows(100, remote_type="Remote")
        + make_salary_rows(200, None, date_posted=day(6))
        + [{"date_posted": day(7)}]
    )
    assert ask("stream_hiring_velocity", postings=postings) == [
        (day(0), "Data", 3, 1, 150_000),
        (day(7), "Data", 1, 0, None),
    ]
