"""Entry points that run the collection jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.collection import drops, pages
from jobloom.plans import collection_jobs
from jobloom.sources.tables import read_table
from jobloom.sources.workspace import scratch_folder


def extract_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every job card that has a title from the stored listing pages."""
    return pages.extract_job_cards(_read_listing_pages(spark, data_dir))


def collect_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cards that remain after applying the stop rules for blocked, failed and empty pages."""
    return collection_jobs.collect_cards(
        _read_listing_pages(spark, data_dir), scratch_folder(spark, "collection")
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked, failed, empty and successful pages per job board and day."""
    return pages.crawl_health(_read_listing_pages(spark, data_dir))


def cards_to_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scraped cards as raw postings and return them with salary text parsed into annual amounts."""
    cards = read_table(spark, data_dir, "scraped_cards")
    return collection_jobs.convert_cards(
        cards, f"{scratch_folder(spark, 'collection')}/raw_postings"
    )


def read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from all delivered CSV files, writing malformed records to a quarantine table."""
    return collection_jobs.load_delivery(
        _read_csv_drops(spark, data_dir),
        f"{scratch_folder(spark, 'collection')}/quarantine",
    )


def check_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the delivered CSV files for header drift, malformed records and duplicate deliveries."""
    return drops.validate_csv_files(_read_csv_drops(spark, data_dir))


def write_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw postings as CSV with a header and return the written records."""
    raw_postings = read_table(spark, data_dir, "raw_postings", spread=True)
    return collection_jobs.save_raw_csv(
        raw_postings, f"{scratch_folder(spark, 'collection')}/raw_postings"
    )


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages", spread=True)


def _read_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_drops", spread=True)
