"""Match listings across feeds and sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_overlap,
    arrays_zip,
    col,
    collect_list,
    count,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from jobloom.cleaning.standardize import standardize
from jobloom.functions.dates import seconds_between
from jobloom.functions.text import squash
from jobloom.operators.cooccurrence import count_cooccurrences
from jobloom.operators.projection import with_computed
from jobloom.operators.timeline import Timeline
from jobloom.rules import UNKNOWN
from jobloom.schemas import LISTING_COLUMNS
from jobloom.sources.workspace import checkpoint

CARD_LISTING_COLUMNS = ("title", "company", "location")

_PAIR_DIRECTIONS = (("first", "second"), ("second", "first"))


def with_listing_key(df: DataFrame) -> DataFrame:
    """Add ``listing``, the join key between cards and full postings. It is null if any of its parts is unknown.

    Job boards change case and drop spaces between words, so the key ignores case and whitespace.
    """
    with_key_parts = with_computed(
        df, listing=array([squash(name) for name in CARD_LISTING_COLUMNS])
    )
    is_known = ~arrays_overlap("listing", array(lit(""), lit(UNKNOWN.lower())))
    return with_key_parts.withColumn(
        "listing", when(is_known, array_join("listing", " "))
    )


def standardize_listings(raw: DataFrame, *columns: str) -> DataFrame:
    """Select and standardize ``columns`` and the listing columns, lowercasing title, company and location."""
    standardized = standardize(raw.select(*columns, *LISTING_COLUMNS)).select(
        *columns, *LISTING_COLUMNS
    )
    return with_computed(
        standardized, **{name: lower(name) for name in CARD_LISTING_COLUMNS}
    )


def match_cards_to_postings(cards: DataFrame, raw: DataFrame) -> DataFrame:
    """Enrich each distinct card with the role and skills of its listing's latest posting as of the scrape time.

    This as-of join unions cards and postings, orders them by time and gives each card the preceding posting. Unlike
    an equi-join on the listing, it never produces the cross product of a listing's cards and postings.
    """
    card_events = with_listing_key(cards.distinct()).select(
        "listing", "scraped_at", "job_id"
    )
    posting_events = (
        with_listing_key(raw)
        .dropna(subset=["listing", "scraped_at"])
        .select("listing", "scraped_at", "seq", "role_category", "skills")
    )
    # Only cards have a job_id here and nulls sort first, so postings sort before cards with the same timestamp.
    events = card_events.unionByName(posting_events, allowMissingColumns=True)
    posting = when(
        isnotnull("seq"), struct("seq", "role_category", "skills", "scraped_at")
    )
    timeline = Timeline.of(
        events, ["listing"], ["scraped_at", "job_id", "seq"]
    ).with_previous("posting", posting)
    age_seconds = seconds_between(col("posting.scraped_at"), col("scraped_at"))
    return timeline.rows.filter(isnull("seq")).select(
        "job_id",
        "scraped_at",
        col("posting.seq").alias("posting_seq"),
        "posting.role_category",
        "posting.skills",
        floor(age_seconds).cast("bigint").alias("age_seconds"),
    )


def cross_source_overlap(raw: DataFrame) -> DataFrame:
    """For each ordered pair of sources, count the shared listings and how many appeared on ``source`` first.

    Each listing is reduced to a ranking of its sources by first-seen time. Identical rankings are aggregated, so
    source pairs are generated once per distinct ranking instead of once per listing.
    """

    def rank_sources(first_seen: Column) -> Column:
        ranks = transform(
            first_seen["seen"],
            lambda seen_at: array_position(first_seen["seen"], seen_at),
        )
        return arrays_zip(ranks.alias("place"), first_seen["source"].alias("source"))

    rankings = checkpoint(
        standardize_listings(raw, "source", "scraped_at")
        .dropna()
        .groupBy(*LISTING_COLUMNS, "source")
        .agg(F.min("scraped_at").alias("seen"))
        .groupBy(*LISTING_COLUMNS)
        .agg(sort_array(collect_list(struct("seen", "source"))).alias("times"))
        .select(rank_sources(col("times")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    source_totals = (
        rankings.select(inline("items"), "weight")
        .groupBy("source")
        .agg(F.sum("weight").alias("listings"))
    )
    directed_pairs = [
        struct(col(left).alias("own"), col(right).alias("other"))
        for left, right in _PAIR_DIRECTIONS
    ]
    return (
        count_cooccurrences(rankings)
        .select(inline(array(directed_pairs)), "weight")
        .groupBy("own.source", col("other.source").alias("other_source"))
        .agg(
            F.sum("weight").alias("shared_listings"),
            F.sum(
                when(col("own.place") < col("other.place"), col("weight")).otherwise(0)
            ).alias("seen_first"),
        )
        .join(source_totals, "source")
        .withColumn("overlap_share", col("shared_listings") / col("listings"))
        .select(
            "source", "other_source", "shared_listings", "overlap_share", "seen_first"
        )
    )
