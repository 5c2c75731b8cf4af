"""Archive queries over a data directory. The directory is never modified; results are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.archive import history, upkeep
from jobloom.cleaning.steps import load_cleaning_options
from jobloom.plans.archive_jobs import Archive
from jobloom.plans.cleaning_job import Cleaning
from jobloom.rules import SNAPSHOT_TIME
from jobloom.sources.tables import read_archive, read_table, write_table
from jobloom.sources.workspace import scratch_folder


def upsert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw postings, upsert them into the archive and return every posting with its merge action."""
    archive = Archive(spark, scratch_folder(spark, "archive"), seed_dir=data_dir)
    cleaning = Cleaning(
        read_table(spark, data_dir, "raw_postings"),
        load_cleaning_options(spark, data_dir),
    )
    return archive.upsert(cleaning.postings, in_full=True)


def expire_old_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete archive rows older than the retention period and return the remaining postings with updated ages."""
    archive = Archive(spark, scratch_folder(spark, "archive"), seed_dir=data_dir)
    archive.expire(SNAPSHOT_TIME)
    postings, skills = archive.tables()
    return upkeep.with_skill_row_count(
        postings.select("job_id", "date_posted", "days_since_posted"), skills
    )


def realias_archive_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the skills table with each skill's aliases merged under its canonical name."""
    skills = read_table(spark, data_dir, "archive_skills")
    rules = read_table(spark, data_dir, "skill_rules")
    return write_table(
        upkeep.realias_skills(skills, rules),
        f"{scratch_folder(spark, 'archive')}/skills",
    )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inconsistencies between the archive's postings and skills tables."""
    return upkeep.find_inconsistencies(read_archive(spark, data_dir))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each posting's history of title, remote type and salary, with validity intervals."""
    versions = history.posting_history(read_table(spark, data_dir, "raw_postings"))
    return write_table(versions, f"{scratch_folder(spark, 'archive')}/posting_history")
