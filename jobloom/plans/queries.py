"""End-to-end pipeline runs over a data directory. Outputs are written to scratch storage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.cleaning.steps import load_cleaning_options
from jobloom.operators.ranges import build_range_predicates
from jobloom.plans.archive_jobs import Archive
from jobloom.plans.delivery_run import run_delivery
from jobloom.plans.gated_run import run_gated_publication
from jobloom.plans.incremental_cleaning import IncrementalCleaning
from jobloom.plans.market_run import run_live_market, run_market
from jobloom.plans.refresh_run import run_refresh
from jobloom.plans.vacancy_job import run_vacancy_master
from jobloom.rules import DELIVERED_DATE_FORMATS
from jobloom.sources.tables import read_archive, read_table, table_path
from jobloom.sources.workspace import scratch_folder

_DELIVERIES = 3


def market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and analyse the raw postings; return the headline metrics and the run's row counts."""
    raw_path = table_path(data_dir, "raw_postings")
    output_dir = scratch_folder(spark, "market-run")
    return run_market(
        spark, raw_path, output_dir, load_cleaning_options(spark, data_dir)
    ).facts(spark)


def live_market_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, clean and analyse job cards from pages with descriptions; return the same metrics as ``market_run``."""
    pages = read_table(spark, data_dir, "described_pages", spread=True)
    archive = read_archive(spark, data_dir)
    output_dir = scratch_folder(spark, "live-run")
    return run_live_market(
        pages, archive, output_dir, load_cleaning_options(spark, data_dir)
    ).facts(spark)


def csv_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the delivered CSV files into the dashboard datasets and both reports; return each record's outcome."""
    options = replace(
        load_cleaning_options(spark, data_dir),
        further_date_formats=DELIVERED_DATE_FORMATS,
    )
    csv_files = read_table(spark, data_dir, "csv_drops", spread=True)
    return run_delivery(csv_files, scratch_folder(spark, "delivery-run"), options)


def gated_publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw postings and publish them if the rejection rate and drift checks pass; return the check results."""
    raw_path = table_path(data_dir, "raw_postings")
    output_dir = scratch_folder(spark, "gated-run")
    run = run_gated_publication(
        raw_path,
        read_archive(spark, data_dir),
        output_dir,
        load_cleaning_options(spark, data_dir),
    )
    return run.table(spark)


def archive_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw postings into the archive and expire old ones; return each headline metric before and after."""
    archive = Archive(spark, scratch_folder(spark, "archive"), seed_dir=data_dir)
    raw_path = table_path(data_dir, "raw_postings")
    output_dir = scratch_folder(spark, "refresh-run")
    return run_refresh(
        spark, raw_path, archive, output_dir, load_cleaning_options(spark, data_dir)
    ).movements(spark)


def build_vacancy_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings across IDs, sources and employer name variants, and write one master record per vacancy."""
    raw_path = table_path(data_dir, "raw_postings")
    output_dir = scratch_folder(spark, "vacancies")
    return run_vacancy_master(
        spark, raw_path, output_dir, read_table(spark, data_dir, "skill_rules")
    )


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw postings in consecutive batches; return the main columns of the resulting table."""
    raw_df = read_table(spark, data_dir, "raw_postings")
    table = IncrementalCleaning(
        spark,
        scratch_folder(spark, "incremental"),
        load_cleaning_options(spark, data_dir),
    )
    for batch_id, predicate in enumerate(
        build_range_predicates(raw_df, col("seq"), _DELIVERIES)
    ):
        table.add(batch_id, raw_df.filter(predicate))
    return table.read().select(
        "seq",
        "job_id",
        "title",
        "company",
        "role_category",
        "date_posted",
        "salary_midpoint",
        "skills_clean",
        "salary_vs_median_pct",
    )
