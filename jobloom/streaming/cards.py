"""Streaming jobs over the live job card feed."""

import math
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    unix_date,
)

from jobloom.functions.dates import SECONDS_PER_DAY, seconds_between
from jobloom.matching.listings import CARD_LISTING_COLUMNS, with_listing_key
from jobloom.operators.joins import join_lookup, join_on, join_skewed
from jobloom.sources.batches import AppendTable
from jobloom.sources.partitions import PartitionedTable
from jobloom.sources.workspace import checkpoint
from jobloom.streaming.firsts import deduplicate_stream
from jobloom.streaming.job import StatefulStreamJob

_JOIN_KEY_SCHEMA = {"listing": "string", "day": "date"}
_OBSERVATION_SCHEMA = _JOIN_KEY_SCHEMA | {
    "seq": "bigint",
    "job_id": "string",
    "scraped_at": "timestamp_ntz",
}
_CARD_SIDE_SCHEMA = {"card_job_id": "string", "card_scraped_at": "timestamp_ntz"}
_POSTING_SIDE_SCHEMA = {
    "posting_seq": "bigint",
    "posting_job_id": "string",
    "posting_scraped_at": "timestamp_ntz",
}
_SESSION_DAY_COLUMNS = {"first_day": "first_seen", "day": "last_seen"}


class CardMatchingJob(StatefulStreamJob):
    """Match cards to full postings of the same listing scraped within 24 hours, regardless of arrival order.

    A stream-stream join would send all rows of a listing to one task, however skewed the key. Instead, the join keys
    of both feeds are stored in a table partitioned by day, each batch reads only the partitions it can match, and hot
    keys are split across tasks. Cards are deduplicated in the state store.
    """

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.sightings = PartitionedTable(
            spark,
            f"{folder}/sightings",
            _OBSERVATION_SCHEMA | {"batch": "bigint"},
            "day",
            "batch",
        )
        self.links = AppendTable(
            spark, f"{folder}/links", _CARD_SIDE_SCHEMA | _POSTING_SIDE_SCHEMA
        )

    def changes(self) -> DataFrame:
        """Return the deduplicated union of both feeds. Only postings have a non-null ``seq``."""
        combined_df = self.arrivals("scraped_cards").unionByName(
            self.arrivals("raw_postings"), allowMissingColumns=True
        )
        keyed_df = with_listing_key(combined_df).withColumn(
            "day", col("scraped_at").cast("date")
        )
        return deduplicate_stream(
            keyed_df.dropna(subset=list(_JOIN_KEY_SCHEMA)).select(*_OBSERVATION_SCHEMA)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sightings.overwrite(batch_df.withColumn("batch", lit(batch_id)))
        exploded_df = batch_df.withColumn(
            "day", explode(array([date_add("day", offset) for offset in (-1, 0, 1)]))
        )
        stored_df = self.sightings.beside(exploded_df)
        previous_df = stored_df.filter(col("batch") < batch_id)
        new_card_matches_df = _join_new_with_stored(
            _postings(stored_df), _select_cards(exploded_df)
        )
        self.links.write(
            new_card_matches_df.unionByName(
                _join_new_with_stored(
                    _select_cards(previous_df), _postings(exploded_df)
                )
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.links.read()


class ListingSessionsJob(StatefulStreamJob):
    """Sessionize each listing's cards into periods of visibility. An absence longer than ``gap`` starts a new session.

    New cards are aggregated per listing and day, then merged with the listing's stored sessions near those days, so a
    late card can extend a session or merge two. Sessions are partitioned by their last day, so partitions of sessions
    that ended long ago are not touched. Cards are deduplicated in the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        gap: timedelta = timedelta(hours=72),
    ):
        if gap < timedelta(days=1):
            raise ValueError("the gap between sessions must be at least a day")
        super().__init__(spark, inbox, folder)
        self.gap = gap
        schema = {
            **dict.fromkeys(CARD_LISTING_COLUMNS, "string"),
            "first_seen": "timestamp_ntz",
            "last_seen": "timestamp_ntz",
            "sightings": "bigint",
            "boards": "array<string>",
            **dict.fromkeys(_SESSION_DAY_COLUMNS, "date"),
        }
        self.sessions = PartitionedTable(spark, f"{folder}/sessions", schema, "day")

    def changes(self) -> DataFrame:
        return deduplicate_stream(self.arrivals("scraped_cards")).withColumn(
            "day", col("scraped_at").cast("date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.update(lambda: self._rewritten_days(batch_df), batch_id)

    def read(self) -> DataFrame:
        sessions_df = self.sessions.read().filter("sightings > 0")
        return sessions_df.withColumn("sources", size("boards").cast("bigint")).drop(
            "boards", *_SESSION_DAY_COLUMNS
        )

    def _rewritten_days(self, cards_df: DataFrame) -> DataFrame:
        """Return the full new contents of each day partition in which the cards add, update or remove a session."""
        daily_df = cards_df.groupBy(*CARD_LISTING_COLUMNS, "day").agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            count("*").alias("sightings"),
            collect_set("source").alias("boards"),
        )
        nearby_df = find_nearby_sessions(
            self.sessions.read(), cards_df, math.ceil(self.gap / timedelta(days=1))
        )
        stale_df = checkpoint(
            join_lookup(
                nearby_df,
                cards_df.select(*CARD_LISTING_COLUMNS).distinct(),
                CARD_LISTING_COLUMNS,
                "left_semi",
            )
        )
        merged_df = self._merged(
            daily_df.unionByName(stale_df, allowMissingColumns=True)
        )
        # Only partitions with rows are overwritten, so add a placeholder row to any that may lose its last session.
        changed_df = checkpoint(
            merged_df.unionByName(
                stale_df.select("day").distinct(), allowMissingColumns=True
            )
        )
        stored_df = self.sessions.beside(changed_df).filter("sightings > 0")
        join_keys = [*CARD_LISTING_COLUMNS, "first_seen"]
        return join_on(
            stored_df, stale_df.select(*join_keys), join_keys, "left_anti"
        ).unionByName(changed_df.drop("session"))

    def _merged(self, periods_df: DataFrame) -> DataFrame:
        listing_window = Window.partitionBy(*CARD_LISTING_COLUMNS).orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            listing_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            periods_df.withColumn(
                "absence", seconds_between(previous_end, col("first_seen"))
            )
            .withColumn(
                "session",
                count_if(col("absence") > int(self.gap.total_seconds())).over(
                    listing_window
                ),
            )
            .groupBy(*CARD_LISTING_COLUMNS, "session")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("sightings").alias("sightings"),
                array_distinct(flatten(collect_set("boards"))).alias("boards"),
            )
            .withColumns(
                {
                    date_col: col(timestamp_col).cast("date")
                    for date_col, timestamp_col in _SESSION_DAY_COLUMNS.items()
                }
            )
        )


def find_nearby_sessions(
    sessions_df: DataFrame, cards_df: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the sessions whose range from ``first_day`` to ``day`` is within ``max_gap_days`` of any card's ``day``.

    Partition pruning skips sessions that ended earlier, and Parquet statistics skip those that started later.
    """
    days = sorted(
        day for day, in cards_df.select(unix_date("day")).dropna().distinct().collect()
    )
    starts = [
        day - max_gap_days
        for prev_day, day in pairwise([-math.inf, *days])
        if day - prev_day > 2 * max_gap_days
    ]
    ends = [
        day + max_gap_days
        for day, next_day in pairwise([*days, math.inf])
        if next_day - day > 2 * max_gap_days
    ]
    nearby_df = sessions_df.limit(0)
    remaining_df = sessions_df
    for day_range in zip(reversed(starts), reversed(ends)):
        start, end = (date_from_unix_date(lit(day)) for day in day_range)
        nearby_df = nearby_df.union(
            remaining_df.filter((col("day") >= start) & (col("first_day") <= end))
        )
        remaining_df = sessions_df.filter(col("day") < start)
    return nearby_df


def _select_cards(observations_df: DataFrame) -> DataFrame:
    return (
        observations_df.filter(isnull("seq"))
        .drop("seq", "batch")
        .toDF(*_JOIN_KEY_SCHEMA, *_CARD_SIDE_SCHEMA)
    )


def _postings(observations_df: DataFrame) -> DataFrame:
    return (
        observations_df.filter(isnotnull("seq"))
        .drop("batch")
        .toDF(*_JOIN_KEY_SCHEMA, *_POSTING_SIDE_SCHEMA)
    )


def _join_new_with_stored(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Match stored rows of one feed to new rows of the other. ``new_df`` must be exploded over adjacent days."""
    seconds_apart = F.abs(
        seconds_between(col("card_scraped_at"), col("posting_scraped_at"))
    )
    return join_skewed(stored_df, new_df, list(_JOIN_KEY_SCHEMA)).filter(
        seconds_apart <= SECONDS_PER_DAY
    )
