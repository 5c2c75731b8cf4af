"""Ingestion jobs that load postings and prepare them for cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.collection import drops
from jobloom.collection.cards import as_raw_postings, with_annual_pay
from jobloom.collection.pages import collect_job_cards
from jobloom.schemas import RAW_POSTINGS, SCRAPED_CARDS
from jobloom.sources.csv_datasets import read_csv, write_csv_if_nonempty
from jobloom.sources.folders import validate_output_outside_input
from jobloom.sources.tables import create_local_df, write_table
from jobloom.sources.workspace import checkpoint, stage

CARDS_DATASET = "job_cards"
RAW_TABLE = "raw_postings.parquet"
QUARANTINE_TABLE = "quarantine"


def collect_cards(
    pages: DataFrame, output_dir: str, details: Sequence[str] = ()
) -> DataFrame:
    """Extract job cards from crawled pages, write them as a CSV dataset if there are any, and return them."""
    cards = collect_job_cards(pages, details)
    write_csv_if_nonempty(cards.select(*SCRAPED_CARDS), f"{output_dir}/{CARDS_DATASET}")
    return cards


def convert_cards(cards: DataFrame, raw_path: str) -> DataFrame:
    """Deduplicate the cards, write them as raw postings, and return them with their annual pay."""
    cards_with_pay_df = checkpoint(with_annual_pay(cards.distinct()))
    write_table(as_raw_postings(cards_with_pay_df), raw_path)
    return cards_with_pay_df


def load_delivery(files_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the malformed records of delivered CSV files and return the rest in the raw schema."""
    return _quarantine_malformed(drops.split_records(files_df), quarantine_path)


def write_delivery(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write delivered CSV files to a single raw table for the cleaning job, with ``seq`` in delivery order."""
    records = load_delivery(files_df, f"{output_dir}/{QUARANTINE_TABLE}")
    raw = drops.with_ingestion_seq(records, files_df).select(*RAW_POSTINGS)
    return write_table(raw, f"{output_dir}/{RAW_TABLE}")


def write_delivery_folder(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Like ``write_delivery``, for CSV files of any size under a folder."""
    validate_output_outside_input(spark, path, output_dir)
    raw = _quarantine_malformed(
        drops.read_folder_records(spark, path), f"{output_dir}/{QUARANTINE_TABLE}"
    )
    return write_table(raw.select(*RAW_POSTINGS), f"{output_dir}/{RAW_TABLE}")


def save_raw_csv(raw: DataFrame, path: str) -> DataFrame:
    """Write raw postings as a CSV dataset if there are any, and return them as read back."""
    if not write_csv_if_nonempty(raw, path):
        return create_local_df(raw.sparkSession, [], raw.schema)
    return read_csv(raw.sparkSession, path, dict(raw.dtypes))


def _quarantine_malformed(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed records and return the valid ones with typed columns."""
    staged_df = stage(records)
    write_table(drops.malformed_records(staged_df), quarantine_path)
    return drops.select_valid_records(staged_df)
