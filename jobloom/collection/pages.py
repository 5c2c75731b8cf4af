"""Parse stored listing pages into job cards."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from jobloom.collection.markup import CARD_FIELDS, replace_html_with_cards
from jobloom.operators.joins import join_lookup
from jobloom.rules import UNKNOWN
from jobloom.session import set_default_arrow_batch_size
from jobloom.sources.workspace import checkpoint

BLOCKED_STATUS = 403


def parse_pages(pages: DataFrame, detail_fields: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct page, with its ``cards`` array and ``blocked`` and ``failed`` flags.

    Pages are parsed before deduplication so that only cards are shuffled, never HTML.
    On a streaming DataFrame, the deduplication state is kept indefinitely.
    """
    set_default_arrow_batch_size(pages.sparkSession)
    fetches = pages.select(
        "page_id",
        "crawl_id",
        "page_no",
        "source",
        "fetched_at",
        col("http_status").eqNullSafe(BLOCKED_STATUS).alias("blocked"),
        isnull("html").alias("failed"),
        "html",
    )
    card_schema = StructType(
        [StructField(name, StringType()) for name in (*CARD_FIELDS, *detail_fields)]
    )
    schema = StructType(
        [*fetches.drop("html").schema, StructField("cards", ArrayType(card_schema))]
    )
    return fetches.mapInArrow(
        partial(replace_html_with_cards, fields=card_schema.names), schema
    ).dropDuplicates(["page_id"])


def extract_job_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card that has a title, from all pages regardless of crawl outcome."""
    return _explode_titled_cards(parse_pages(pages)).drop("crawl_id")


def collect_job_cards(pages: DataFrame, detail_fields: Sequence[str] = ()) -> DataFrame:
    """Return each crawl's cards after applying the collector's stop rules, including any ``detail_fields``.

    A crawl stops at its first blocked, failed or empty page, and only earlier pages are kept. A crawl that stopped
    on a blocked page is dropped entirely, because content served just before a ban is not trusted.
    """
    parsed = checkpoint(parse_pages(pages, detail_fields))
    page_order = struct("page_no", "page_id", "blocked")
    stop_pages = (
        parsed.filter(col("blocked") | (size("cards") == 0))
        .groupBy("crawl_id")
        .agg(F.min(page_order).alias("stop"))
    )
    precedes_unblocked_stop = (page_order < col("stop")) & ~col("stop.blocked")
    valid_pages = join_lookup(parsed, stop_pages, ["crawl_id"], "left").filter(
        isnull("stop") | precedes_unblocked_stop
    )
    return _explode_titled_cards(valid_pages, detail_fields)


def crawl_health(pages: DataFrame) -> DataFrame:
    """Count fetch outcomes per job board and day.

    Many blocked pages indicate a ban; many pages without cards indicate a layout change.
    """
    titled_cards = F.filter("cards", lambda card: card["title"].isNotNull())
    outcome = (
        when(col("blocked"), "blocked")
        .when(col("failed"), "failed")
        .when(size(titled_cards) == 0, "without_cards")
        .otherwise("with_cards")
    )
    fetches = parse_pages(pages).select(
        "source",
        col("fetched_at").cast("date").alias("fetch_date"),
        "crawl_id",
        outcome.alias("outcome"),
        size(titled_cards).alias("cards"),
        size(array_compact(titled_cards["salary_raw"])).alias("cards_with_salary"),
    )
    outcomes = ("blocked", "failed", "without_cards", "with_cards")
    has_cards = col("outcome") == "with_cards"
    return fetches.groupBy("source", "fetch_date").agg(
        count_distinct("crawl_id").alias("crawls"),
        count("*").alias("pages"),
        *[count_if(col("outcome") == name).alias(name) for name in outcomes],
        *[
            F.sum(when(has_cards, col(name)).otherwise(0)).alias(name)
            for name in ("cards", "cards_with_salary")
        ],
    )


def _explode_titled_cards(
    parsed_pages: DataFrame, detail_fields: Sequence[str] = ()
) -> DataFrame:
    cards = parsed_pages.select("*", posexplode("cards").alias("position", "card"))
    card_no = col("position") + 1
    return cards.filter(isnotnull("card.title")).select(
        "crawl_id",
        "page_id",
        card_no.alias("card_no"),
        concat_ws("-", lit("card"), "page_id", card_no).alias("job_id"),
        "card.title",
        coalesce("card.company", lit(UNKNOWN)).alias("company"),
        coalesce("card.location", lit(UNKNOWN)).alias("location"),
        "card.salary_raw",
        "source",
        col("fetched_at").alias("scraped_at"),
        *(f"card.{name}" for name in detail_fields),
    )
