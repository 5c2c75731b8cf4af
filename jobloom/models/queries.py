"""Entry points that train and evaluate the models on the archive tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.models import salary
from jobloom.models.profiles import SkillProfiles
from jobloom.plans import model_jobs
from jobloom.sources.tables import read_archive, read_table, write_table
from jobloom.sources.workspace import scratch_folder

# Train/test split dates: postings on or after these dates are held out from training.
PAY_AND_SKILLS_SPLIT_DATE = date(2024, 12, 22)
FORECAST_SPLIT_DATE = date(2025, 1, 6)
ROLES_SPLIT_DATE = date(2025, 1, 8)


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the salary of each recent posting, including those with no stated salary."""
    output_dir = scratch_folder(spark, "salary-model")
    return model_jobs.run_salary_model(
        *read_archive(spark, data_dir), PAY_AND_SKILLS_SPLIT_DATE, output_dir
    ).predictions


def adjusted_skill_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each skill's salary premium, controlling for the other features."""
    return salary.adjusted_skill_premium(*read_archive(spark, data_dir))


def role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the role for each title in the scraped cards and the most recent postings."""
    postings = read_table(spark, data_dir, "archive_postings")
    cards = read_table(spark, data_dir, "scraped_cards")
    return model_jobs.run_role_classifier(
        postings, cards, ROLES_SPLIT_DATE, scratch_folder(spark, "roles")
    ).predictions


def skill_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job to one of eight skill clusters, and write a summary of cluster sizes and top skills."""
    profiles = SkillProfiles(read_table(spark, data_dir, "archive_skills"))
    write_table(profiles.summary(), f"{scratch_folder(spark, 'profiles')}/summary")
    return profiles.assignments()


def skill_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five skills that each employer is most likely to require next."""
    output_dir = scratch_folder(spark, "adoption")
    return model_jobs.run_skill_recommendations(
        *read_archive(spark, data_dir), PAY_AND_SKILLS_SPLIT_DATE, output_dir
    ).predictions


def hiring_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily posting counts per role over a two-week horizon."""
    postings = read_table(spark, data_dir, "archive_postings")
    output_dir = scratch_folder(spark, "forecast")
    return model_jobs.run_hiring_forecast(
        postings, FORECAST_SPLIT_DATE, output_dir
    ).predictions.drop("baseline_postings")
