"""Streaming jobs that ingest job cards and raw postings."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.collection import drops
from jobloom.collection.pages import extract_job_cards
from jobloom.concurrency import run_concurrently
from jobloom.schemas import SCRAPED_CARDS
from jobloom.sources.batches import AppendTable
from jobloom.sources.workspace import staging
from jobloom.streaming.firsts import filter_first_seen, with_first_seen_markers
from jobloom.streaming.job import StatefulStreamJob


class CardExtractionJob(StatefulStreamJob):
    """Extract and append the job cards of each fetched page. Pages are deduplicated by ID in the state store."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.cards = AppendTable(
            spark,
            f"{folder}/cards",
            {"page_id": "bigint", "card_no": "int", **SCRAPED_CARDS},
        )

    def changes(self) -> DataFrame:
        return extract_job_cards(self.arrivals("listing_pages"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cards.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.cards.read()


class CsvIngestionJob(StatefulStreamJob):
    """Ingest CSV files delivered in ``file_id`` order, skipping any whose content duplicates an earlier file."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        self.records = AppendTable(
            spark, f"{folder}/raw_postings", drops.LOADED_RECORD_COLUMNS
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", drops.MALFORMED_RECORD_COLUMNS
        )

    def changes(self) -> DataFrame:
        return with_first_seen_markers(
            self.arrivals("csv_drops").select("file_id", "body"),
            "file_id",
            drops.body_digest(),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging(
            drops.split_records(filter_first_seen(batch_df, "file_id"))
        ) as records_df:
            run_concurrently(
                self.spark,
                lambda: self.records.write(
                    drops.select_valid_records(records_df), batch_id
                ),
                lambda: self.quarantine.write(
                    drops.malformed_records(records_df), batch_id
                ),
            )

    def read(self) -> DataFrame:
        return self.records.read()
