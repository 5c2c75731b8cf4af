"""End-to-end tests for the live pipeline, from stored listing pages to the insight report."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from jobloom.cleaning.steps import CleaningOptions
from jobloom.collection.enrichment import enrich_cards
from jobloom.collection.sql import CARDS_TO_RAW_POSTINGS
from jobloom.plans import cleaning_job, market_run, queries
from jobloom.plans.collection_jobs import RAW_TABLE
from jobloom.plans.sql import MARKET_RUN
from jobloom.rules import SNAPSHOT_TIME
from jobloom.schemas import (
    ARCHIVE_POSTINGS,
    ARCHIVE_SKILLS,
    LISTING_PAGES,
    RAW_POSTINGS,
    SCRAPED_CARDS,
)
from jobloom.sources.tables import ArchiveTables
from tests import brute_force
from tests.odd_tables import read_rows, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    values,
)

CARD_COLUMNS = (
    "title",
    "company",
    "location",
    "salary_raw",
    "description_snippet",
    "remote_type",
)
COLLECTED_CARDS = {
    "page_id": "bigint",
    "card_no": "int",
    **SCRAPED_CARDS,
    "description_snippet": "string",
}


def build_mode_lookup(archive, column, key):
    """Return a function that looks up the most frequent archived `column` value for a card's title or company."""

    def normalize(text):
        return "".join(text.lower().split())

    counts = Counter(
        (normalize(row[key]), row[column]) for row in archive if row[column] is not None
    )
    mode_by_key = dict(
        sorted(counts, key=lambda pair: (-counts[pair], pair[1]), reverse=True)
    )
    return lambda card: mode_by_key.get(normalize(card[key]))


def expected_enriched_cards(pages, data_dir):
    """Return the cards enriched into raw postings, excluding the parsed salary columns."""
    cards = [
        {
            "job_id": f"card-{page['page_id']}-{n}",
            "source": page["source"],
            "scraped_at": page["fetched_at"],
        }
        | dict(zip(CARD_COLUMNS, card))
        for page in sorted(
            brute_force.collect_crawl_pages(pages),
            key=lambda page: (page["fetched_at"], page["page_id"]),
        )
        for n, card in enumerate(
            brute_force.parse_page_cards(page["html"], "job-snippet", "workMode"), 1
        )
        if card[0] is not None
    ]
    archive = read_rows(data_dir, "archive_postings")
    first_seen = {}
    lookup_keys = {
        "role_category": "title",
        "seniority": "title",
        "company_tier": "company",
    }
    mode_lookups = {
        column: build_mode_lookup(archive, column, key)
        for column, key in lookup_keys.items()
    }
    names = {row["spelling"].lower() for row in read_rows(data_dir, "skill_rules")}
    names |= {row["skill"].lower() for row in read_rows(data_dir, "archive_skills")}
    patterns = {
        name: re.compile(rf"(?<![^\W_]){re.escape(name)}(?![^\W_])")
        for name in sorted(names)
        if name
    }
    for seq, card in enumerate(cards):
        posted = first_seen.setdefault(
            (card["title"], card["company"], card["location"]),
            card["scraped_at"].date(),
        )
        text = (card["description_snippet"] or "").lower()
        card["skills"] = (
            "|".join(
                name
                for name in patterns
                if name in text and patterns[name].search(text)
            )
            or None
        )
        card |= {column: lookup(card) for column, lookup in mode_lookups.items()}
        card |= {
            "seq": seq,
            "date_posted": str(posted),
            "days_since_posted": (SNAPSHOT_TIME.date() - posted).days,
        }
    return cards


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_live_run_matches_run_over_brute_force_enriched_cards(
    spark, tmp_path, monkeypatch, request, folder
):
    data_dir = request.getfixturevalue(folder)
    cards = expected_enriched_cards(read_rows(data_dir, "described_pages"), data_dir)
    with connect_duckdb(write_tables(tmp_path, {"scraped_cards": cards})) as connection:
        salaries = {
            job_id: rest[-3:]
            for job_id, *rest in connection.sql(CARDS_TO_RAW_POSTINGS).fetchall()
        }
    for card in cards:
        card["salary_min"], card["salary_max"], midpoint = salaries[card["job_id"]]
        card["salary_midpoint"] = None if midpoint is None else str(midpoint)
    write_tables(
        tmp_path,
        {"raw_postings": cards, "skill_rules": read_rows(data_dir, "skill_rules")},
    )

    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "out"))
    assert_matches_sql(
        queries.live_market_run(spark, data_dir), MARKET_RUN, str(tmp_path)
    )
    columns = [name for name in RAW_POSTINGS if name != "salary_midpoint"]
    stored_rows = values(
        spark.read.parquet(str(tmp_path / "out" / RAW_TABLE)), *columns
    )
    assert stored_rows
    assert_same_rows(stored_rows, [tuple(map(card.get, columns)) for card in cards])


def test_date_posted_is_derived_without_joining_on_listing_key(
    spark, any_limits, capsys
):
    scrapes = [
        ("Acme", 9),
        ("Acme", None),
        *[("Acme", 5)] * 30,
        ("Acme", 2),
        (None, 3),
        ("", 4),
        ("Undated", None),
    ]
    rows = [
        {
            "page_id": page_id,
            "card_no": 1,
            "title": "Poet",
            "location": "Oslo",
            "company": company,
        }
        | {"scraped_at": day and datetime(2025, 3, day)}
        for page_id, (company, day) in enumerate(scrapes)
    ]
    archive = ArchiveTables(
        make_df(spark, ARCHIVE_POSTINGS, []), make_df(spark, ARCHIVE_SKILLS, [])
    )
    postings = enrich_cards(
        make_df(spark, COLLECTED_CARDS, [*rows, rows[-2]]), archive, {}, SNAPSHOT_TIME
    )

    # Each copy of the duplicated card joins to both copies' sequence numbers, producing four rows.
    assert Counter(values(postings, "company", "date_posted")) == {
        ("Acme", "2025-03-02"): 33,
        (None, None): 1,
        ("", "2025-03-04"): 4,
        ("Undated", None): 1,
    }
    postings.explain("formatted")
    join_keys = re.findall("Left keys .*", capsys.readouterr().out)
    assert join_keys and not any("location" in keys for keys in join_keys)


def test_role_and_seniority_are_inferred_from_title_independently(spark):
    archive_rows = [
        ("Poet", "Arts", None),
        ("Chief", None, "Lead"),
        ("Cook", None, None),
        (None, "Any", "Mid"),
    ]
    columns = ("title", "role_category", "seniority")
    postings = make_df(
        spark, ARCHIVE_POSTINGS, [dict(zip(columns, row)) for row in archive_rows]
    )
    archive = ArchiveTables(postings, make_df(spark, ARCHIVE_SKILLS, []))
    rows = [
        {"page_id": page_id, "card_no": 1, "title": row[0]}
        for page_id, row in enumerate(archive_rows)
    ]
    enriched_df = enrich_cards(
        make_df(spark, COLLECTED_CARDS, rows), archive, {}, SNAPSHOT_TIME
    )
    assert_same_rows(
        values(enriched_df, *columns), [*archive_rows[:3], (None, None, None)]
    )


def test_card_requires_known_title_and_skill_in_description(spark, tmp_path):
    # Synthetic listing page.
    cards = [
        ("PIPE<b>fitter</b>", "Use<br>py, <b>Pipe</b><i>Bending</i>."),
        ("Pipe Fitter", "Happy!"),
        ("Poet", "py"),
    ]
    html = "".join(
        f'<div class="jobCard"><h2 class="title">{title}</h2><span class="company">ac me</span>'
        f'<div class="job-snippet">{text}</div><span class="workMode">fully<br>remote</span></div>'
        for title, text in cards
    )
    page = {
        "page_id": 1,
        "crawl_id": 1,
        "page_no": 0,
        "fetched_at": datetime(2025, 3, 1),
        "html": html,
    }
    archive_rows = [
        {
            "title": "Pipe Fitter",
            "company": "Acme",
            "role_category": role,
            "company_tier": tier,
        }
        for role, tier in [
            ("Trades", None),
            ("Crafts", None),
            ("Trades", "Startup"),
            ("Crafts", None),
        ]
    ]
    skills = make_df(spark, ARCHIVE_SKILLS, [{"skill": "Pipe Bending"}])
    archive = ArchiveTables(make_df(spark, ARCHIVE_POSTINGS, archive_rows), skills)
    pages = make_df(spark, LISTING_PAGES, [page])
    run = market_run.run_live_market(
        pages, archive, str(tmp_path), CleaningOptions(SNAPSHOT_TIME)
    )

    postings = spark.read.parquet(str(tmp_path / cleaning_job.POSTINGS_TABLE))
    assert run.counts == {"raw_rows": 3, "cleaned_rows": 1, "skill_rows": 2}
    assert values(
        postings,
        "role_category",
        "company_tier",
        "remote_type",
        "skills_clean",
        "date_posted",
    ) == [("Crafts", "Startup", "Remote", "Pipe Bending|Python", date(2025, 3, 1))]
