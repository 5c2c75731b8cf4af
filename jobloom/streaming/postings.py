"""Streaming jobs that deduplicate, clean and track raw postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, max_by, pmod, struct

from jobloom.cleaning.duplicates import hash_key_columns
from jobloom.cleaning.steps import CleaningOptions, clean_rows
from jobloom.concurrency import run_concurrently
from jobloom.schemas import CLEANED_ROWS, LISTING_COLUMNS, RAW_POSTINGS
from jobloom.sources.batches import AppendTable
from jobloom.sources.files import Location, read_json, write_json
from jobloom.sources.partitions import PartitionedTable
from jobloom.streaming.firsts import (
    CHAINED_AGGREGATION_SETTINGS,
    filter_first_seen,
    with_first_seen_markers,
)
from jobloom.streaming.job import StatefulStreamJob, StreamJob

_LATEST_COLUMNS = (
    "seq",
    "scraped_at",
    "title",
    "company",
    "remote_type",
    "salary_midpoint",
    "date_posted",
)
_INITIAL_BUCKETS = 8


class DeduplicationJob(StatefulStreamJob):
    """Deduplicate postings by job ID, then by listing, keeping the lowest ``seq`` from the earliest batch.

    If batches arrive in ``seq`` order, the result matches a batch deduplication of the full input.
    """

    settings = CHAINED_AGGREGATION_SETTINGS

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.survivors = AppendTable(spark, f"{folder}/postings", RAW_POSTINGS)

    def changes(self) -> DataFrame:
        return with_first_seen_markers(
            self.arrivals("raw_postings"),
            "seq",
            col("job_id"),
            hash_key_columns(LISTING_COLUMNS),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.survivors.write(filter_first_seen(batch_df, "seq"), batch_id)

    def read(self) -> DataFrame:
        return self.survivors.read()


class RowCleaningJob(StreamJob):
    """Clean each row independently and append it to the accepted table, or to quarantine with its rejection reasons."""

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, options: CleaningOptions
    ):
        super().__init__(spark, inbox, folder)
        self.options = options
        self.accepted = AppendTable(spark, f"{folder}/accepted", CLEANED_ROWS)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", {**CLEANED_ROWS, "reasons": "array<string>"}
        )

    def changes(self) -> DataFrame:
        return self.arrivals("raw_postings").drop(
            "benefits", "description_snippet", "scraped_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = clean_rows(batch_df, self.options).persist()
        try:
            run_concurrently(
                self.spark,
                lambda: self.accepted.write(validated_df.filter("is_valid"), batch_id),
                lambda: self.quarantine.write(
                    validated_df.filter("NOT is_valid"), batch_id
                ),
            )
        finally:
            validated_df.unpersist()

    def read(self) -> DataFrame:
        """Return the union of accepted and quarantined rows, labeled by ``destination``."""
        accepted_df = self.accepted.read().withColumns(
            {"reasons": array(), "destination": lit("accepted")}
        )
        return (
            self.quarantine.read()
            .withColumn("destination", lit("quarantine"))
            .unionByName(accepted_df)
        )


class LatestPostingsJob(StatefulStreamJob):
    """Maintain each job's latest record, first scrape time and observation count, regardless of arrival order.

    The table is hash-partitioned by job ID, and a batch rewrites only the buckets that contain its IDs. When the
    buckets exceed ``bucket_bytes``, the next batch repartitions the table into four times as many.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        bucket_bytes: int = 128 << 20,
    ):
        super().__init__(spark, inbox, folder)
        self.bucket_bytes = bucket_bytes
        schema = {name: RAW_POSTINGS[name] for name in ("job_id", *_LATEST_COLUMNS)}
        schema |= {
            "first_scraped_at": "timestamp_ntz",
            "sightings": "bigint",
            "bucket": "int",
        }
        self.latest = PartitionedTable(spark, f"{folder}/latest", schema, "bucket")

    def changes(self) -> DataFrame:
        return (
            self.arrivals("raw_postings")
            .dropna(subset=["job_id", "scraped_at"])
            .groupBy("job_id")
            .agg(
                max_by(struct(*_LATEST_COLUMNS), struct("scraped_at", "seq")).alias(
                    "latest"
                ),
                F.min("scraped_at").alias("first_scraped_at"),
                count("*").alias("sightings"),
            )
            .select("job_id", "latest.*", "first_scraped_at", "sightings")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        num_buckets, rebucket_batch_id = self._layout(batch_id)
        bucket = pmod(F.hash("job_id"), lit(num_buckets))
        if rebucket_batch_id != batch_id:
            self.latest.upsert(
                batch_df.withColumn("bucket", bucket), ["job_id"], batch_id
            )
            return

        def rebucket_table() -> DataFrame:
            merged_df = (
                self.read()
                .join(batch_df, "job_id", "left_anti")
                .unionByName(batch_df)
                .withColumn("bucket", bucket)
            )
            # Only buckets with rows are overwritten, so add a placeholder row to each.
            placeholders_df = self.spark.range(num_buckets).select(
                col("id").cast("int").alias("bucket")
            )
            return merged_df.unionByName(placeholders_df, allowMissingColumns=True)

        self.latest.update(rebucket_table, batch_id)

    def read(self) -> DataFrame:
        return self.latest.read().dropna(subset="job_id").drop("bucket")

    def _layout(self, batch_id: int) -> tuple[int, int | None]:
        """Return the bucket count for a batch and the ID of the batch that set it. Idempotent on batch replay."""
        path = f"{self.folder}/layout.json"
        layout = read_json(self.spark, path) or {
            "buckets": _INITIAL_BUCKETS,
            "since": None,
        }
        if (
            layout["since"] != batch_id
            and Location(self.spark, self.latest.folder("0")).size() > self.bucket_bytes
        ):
            layout = {"buckets": 4 * layout["buckets"], "since": batch_id}
            write_json(self.spark, path, layout)
        return layout["buckets"], layout["since"]
