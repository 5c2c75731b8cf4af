"""Impute the fields missing from job cards so that they can be cleaned like full postings."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    datediff,
    desc,
    expr,
    lower,
    sort_array,
    when,
)

from jobloom.cleaning.skill_lists import SkillRules, build_rules_table
from jobloom.collection.cards import as_raw_postings, with_annual_pay
from jobloom.concurrency import run_concurrently
from jobloom.functions.dates import date_literal
from jobloom.functions.text import squash
from jobloom.matching.listings import CARD_LISTING_COLUMNS
from jobloom.operators.joins import join_lookup
from jobloom.operators.ranking import first_per_key
from jobloom.operators.timeline import Timeline, numbered
from jobloom.skills.spellings import find_phrase_mentions
from jobloom.sources.tables import ArchiveTables
from jobloom.sources.workspace import measure, stage

# Card column used as the lookup key -> columns imputed from the archive by that key.
_IMPUTED_COLUMNS_BY_KEY = {
    "title": ("role_category", "seniority"),
    "company": ("company_tier",),
}
_CARD_KEY = ["page_id", "card_no"]


def enrich_cards(
    cards: DataFrame, archive: ArchiveTables, rules: SkillRules, as_of: datetime
) -> DataFrame:
    """Convert cards that include a description and work mode to raw postings, numbered in scrape order.

    Role and seniority are imputed from the archive's most frequent values for the title, and company tier from its
    most frequent value for the company. Matching ignores case and whitespace because job boards change case and run
    words together. Skills are the known skill names found in the description. Values with no match stay null.
    ``date_posted`` is the date the listing was first seen, so that later scrapes of it are detected as duplicates.
    """
    cards = stage(with_annual_pay(cards))
    lookups = [
        _build_imputation_lookup(archive.postings, key)
        for key in _IMPUTED_COLUMNS_BY_KEY
    ]
    seq_and_first_seen, skills, *lookups = run_concurrently(
        cards.sparkSession,
        lambda: _get_seq_and_first_seen(cards),
        lambda: _extract_description_skills(cards, archive.skills, rules),
        *(partial(measure, lookup) for lookup in lookups),
    )
    postings = cards.join(seq_and_first_seen, _CARD_KEY).join(skills, _CARD_KEY, "left")
    for lookup, key in zip(lookups, _IMPUTED_COLUMNS_BY_KEY):
        postings = join_lookup(
            postings.withColumn("loose", squash(key)), lookup, ["loose"], "left"
        )
    with_age = postings.withColumn(
        "days_since_posted", datediff(date_literal(as_of.date()), "date_posted")
    )
    return as_raw_postings(with_age, "seq")


def _get_seq_and_first_seen(cards: DataFrame) -> DataFrame:
    """Return each card's ``seq`` and the date its listing was first seen.

    There are almost as many listings as cards, so the date is computed on the key columns only, rather than joined
    to full card rows from a per-listing lookup.
    """
    has_listing_key = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in CARD_LISTING_COLUMNS)
    )
    timeline = Timeline.of(
        cards.select(*_CARD_KEY, "scraped_at", *CARD_LISTING_COLUMNS),
        CARD_LISTING_COLUMNS,
        _CARD_KEY,
    )
    first_seen = timeline.with_lowest(
        "date_posted", when(has_listing_key, col("scraped_at").cast("date"))
    ).rows
    return numbered(
        first_seen.drop(*CARD_LISTING_COLUMNS), ["scraped_at", *_CARD_KEY], "seq"
    ).drop("scraped_at")


def _build_imputation_lookup(postings: DataFrame, key: str) -> DataFrame:
    """Build a single lookup of all columns imputed from ``key``, so that the cards need only one join per key."""
    modes = [
        _get_mode_per_key(postings, column, key)
        for column in _IMPUTED_COLUMNS_BY_KEY[key]
    ]
    return reduce(lambda left, right: left.join(right, "loose", "full"), modes)


def _get_mode_per_key(postings: DataFrame, column: str, key: str) -> DataFrame:
    counts = postings.groupBy(squash(key).alias("loose"), column).count().dropna()
    return first_per_key(counts, ["loose"], desc("count"), column).drop("count")


def _extract_description_skills(
    cards: DataFrame, archived_skills: DataFrame, rules: SkillRules
) -> DataFrame:
    """Return the rule spellings and archived skill names found in each card's description, pipe-delimited."""
    skill_names = (
        build_rules_table(cards.sparkSession, rules)
        .select("spelling")
        .union(archived_skills.select("skill").distinct())
    )
    descriptions = cards.select(*_CARD_KEY, "description_snippet").dropna(
        subset="description_snippet"
    )
    mentions = find_phrase_mentions(
        descriptions,
        "description_snippet",
        skill_names.select(lower("spelling").alias("phrase")),
    )
    return mentions.groupBy(*_CARD_KEY).agg(
        array_join(sort_array(collect_list("phrase")), "|").alias("skills")
    )
