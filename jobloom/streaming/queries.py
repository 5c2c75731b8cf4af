"""Entry points that backfill each streaming job from a directory of tables and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.cleaning.steps import load_cleaning_options
from jobloom.schemas import LISTING_COLUMNS
from jobloom.sources.tables import read_table
from jobloom.sources.workspace import scratch_folder
from jobloom.streaming.backfill import backfill
from jobloom.streaming.cards import CardMatchingJob, ListingSessionsJob
from jobloom.streaming.collection import CardExtractionJob, CsvIngestionJob
from jobloom.streaming.job import StreamJob
from jobloom.streaming.market import HiringVelocityJob, SalaryAlertsJob, SkillDemandJob
from jobloom.streaming.postings import (
    DeduplicationJob,
    LatestPostingsJob,
    RowCleaningJob,
)


def stream_extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job cards from incoming listing pages, storing each card once."""
    return _backfill_from_tables(
        CardExtractionJob(spark, *_create_job_folders(spark)), data_dir, "listing_pages"
    )


def stream_load_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed records from incoming CSV files, skipping duplicate files."""
    return _backfill_from_tables(
        CsvIngestionJob(spark, *_create_job_folders(spark)), data_dir, "csv_drops"
    )


def stream_dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming raw postings by job ID and listing, keeping the first occurrence."""
    deduplicated_df = _backfill_from_tables(
        DeduplicationJob(spark, *_create_job_folders(spark)), data_dir, "raw_postings"
    )
    return deduplicated_df.select(
        "seq", "job_id", *LISTING_COLUMNS, "source", "scraped_at"
    )


def stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming raw postings and route each to the accepted table or to quarantine."""
    routed_df = _backfill_from_tables(
        RowCleaningJob(
            spark, *_create_job_folders(spark), load_cleaning_options(spark, data_dir)
        ),
        data_dir,
        "raw_postings",
    )
    return routed_df.select(
        "seq",
        "destination",
        "reasons",
        "job_id",
        "title",
        "company",
        "role_category",
        "remote_type",
        "date_posted",
        "salary_midpoint",
        "salary_band",
        "skills_clean",
    )


def stream_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each job, even with late or duplicate rows."""
    return _backfill_from_tables(
        LatestPostingsJob(spark, *_create_job_folders(spark)), data_dir, "raw_postings"
    )


def stream_hiring_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly total and remote posting counts and mean salary per role as curated postings arrive."""
    return _backfill_from_tables(
        HiringVelocityJob(spark, *_create_job_folders(spark)),
        data_dir,
        "archive_postings",
    )


def stream_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day counts per skill as raw postings arrive."""
    rules_df = read_table(spark, data_dir, "skill_rules")
    return _backfill_from_tables(
        SkillDemandJob(spark, *_create_job_folders(spark), rules_df),
        data_dir,
        "raw_postings",
    )


def stream_salary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming postings whose salary is far from the archive median for their role and seniority."""
    archive_df = read_table(spark, data_dir, "archive_postings")
    return _backfill_from_tables(
        SalaryAlertsJob(spark, *_create_job_folders(spark), archive_df),
        data_dir,
        "raw_postings",
    )


def stream_card_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cards to postings of the same listing scraped within 24 hours."""
    return _backfill_from_tables(
        CardMatchingJob(spark, *_create_job_folders(spark)),
        data_dir,
        "scraped_cards",
        "raw_postings",
    )


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the card feed into periods during which each listing stayed visible."""
    return _backfill_from_tables(
        ListingSessionsJob(spark, *_create_job_folders(spark)),
        data_dir,
        "scraped_cards",
    )


def _create_job_folders(spark: SparkSession) -> tuple[str, str]:
    root = scratch_folder(spark, "stream")
    return f"{root}/inbox", f"{root}/job"


def _backfill_from_tables(
    job: StreamJob, data_dir: str, *table_names: str
) -> DataFrame:
    return backfill(
        job,
        {
            name: read_table(job.spark, data_dir, name, spread=True)
            for name in table_names
        },
    )
