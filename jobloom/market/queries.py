"""Entry points that run the employer, pay and vacancy analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.market import employers, pay, summaries, vacancies
from jobloom.sources.tables import read_table, write_table
from jobloom.sources.workspace import scratch_folder


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer's posting and location counts, top role, top skills and pay relative to the market."""
    return employers.company_hiring_profile(
        _postings(spark, data_dir), read_table(spark, data_dir, "archive_skills")
    )


def return_to_office_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag employers whose share of remote postings has at least halved."""
    return employers.return_to_office_shifts(_postings(spark, data_dir))


def company_hiring_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which an employer posted at least twice its trailing weekly mean."""
    return employers.company_hiring_surges(_postings(spark, data_dir))


def like_for_like_remote_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each role's remote pay gap among comparable postings."""
    return pay.like_for_like_remote_gap(_postings(spark, data_dir))


def salary_transparency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of postings that disclose a salary range, by location and month."""
    return pay.salary_transparency_trend(_postings(spark, data_dir))


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that are reposted under new ids."""
    return vacancies.repost_chains(_postings(spark, data_dir))


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open postings per role and day."""
    return vacancies.open_postings_daily(read_table(spark, data_dir, "raw_postings"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly salary sketches, then estimate percentiles per role and location from the sketches alone."""
    path = f"{scratch_folder(spark, 'summaries')}/salaries"
    return summaries.estimate_salary_percentiles(
        write_table(summaries.summarize_salaries(_postings(spark, data_dir)), path)
    )


def approx_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly employer sketches, then estimate distinct hiring companies per role from the sketches alone."""
    path = f"{scratch_folder(spark, 'summaries')}/employers"
    return summaries.estimate_hiring_companies(
        write_table(summaries.summarize_employers(_postings(spark, data_dir)), path)
    )


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_postings")
