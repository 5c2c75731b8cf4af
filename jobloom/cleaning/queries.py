"""Queries that run the cleaning job, or its individual steps, over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.cleaning import (
    audit,
    duplicates,
    features,
    salaries,
    skill_lists,
    standardize,
    validation,
)
from jobloom.cleaning.steps import load_cleaning_options
from jobloom.plans import cleaning_job
from jobloom.rules import SKILL_FLAGS, SNAPSHOT_TIME
from jobloom.schemas import LISTING_COLUMNS, RAW_COLUMNS
from jobloom.sources.tables import read_table, create_local_df, table_path, write_table
from jobloom.sources.workspace import scratch_folder

_TEXT_COLUMNS = [name for name, dtype in RAW_COLUMNS.items() if dtype == "string"]


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw row per job id."""
    return duplicates.dedup_by_id(_raw(spark, data_dir)).select("seq", "job_id")


def dedup_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw row per listing, regardless of job id."""
    return duplicates.dedup_by_listing(_raw(spark, data_dir)).select(
        "seq", *LISTING_COLUMNS
    )


def deduplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows by job id, then by listing."""
    return duplicates.deduplicate_wide(_raw(spark, data_dir))


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the raw text columns and replace placeholder values with null."""
    return _read_normalized_raw(spark, data_dir, *_TEXT_COLUMNS)


def normalize_remote_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row's remote type to its canonical value."""
    return standardize.normalize_remote_type(
        _read_normalized_raw(spark, data_dir, "remote_type")
    )


def derive_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's posting date, month and ISO week."""
    return standardize.derive_calendar(
        _read_normalized_raw(spark, data_dir, "date_posted")
    )


def standardize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the raw text columns and add calendar fields."""
    return standardize.standardize(_raw(spark, data_dir).select("seq", *_TEXT_COLUMNS))


def annualize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's annualised salary, including outliers."""
    return salaries.annualize_salary(
        _raw(spark, data_dir).select("seq", "salary_midpoint")
    )


def null_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's annualised salary, with outliers set to null."""
    return salaries.null_salary_outliers(annualize_salary(spark, data_dir)).drop(
        "was_hourly"
    )


def band_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived posting's salary band."""
    return salaries.band_salary(
        _read_archive_postings(spark, data_dir, "salary_midpoint")
    )


def clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's cleaned salary and band, with flags for the corrections applied."""
    cleaned_df = salaries.clean_salaries(_raw(spark, data_dir))
    return cleaned_df.select(
        "seq", "salary_midpoint", "salary_band", *salaries.SALARY_FLAGS
    )


def parse_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's canonical skills, with their count, delimited string and flags."""
    raw_skills = read_table(spark, data_dir, "raw_postings", spread=True).select(
        "seq", "skills"
    )
    return skill_lists.clean_skills(
        raw_skills, read_table(spark, data_dir, "skill_rules")
    ).drop("skills")


def summarize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's skill count and pipe-delimited skill names."""
    return parse_skills(spark, data_dir).select("seq", "num_skills", "skills_clean")


def flag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row requires Python, SQL, cloud or LLM skills."""
    return parse_skills(spark, data_dir).select("seq", *SKILL_FLAGS)


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw row and skill, before deduplication and validation."""
    return skill_lists.explode_skills(parse_skills(spark, data_dir)).select(
        "seq", "skill"
    )


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a title, a company and a role."""
    return validation.require_fields(
        _read_normalized_raw(spark, data_dir, "title", "company", "role_category")
    )


def keep_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a valid posting date within the retention period."""
    return validation.keep_recent(
        derive_calendar(spark, data_dir), SNAPSHOT_TIME
    ).select("seq", "date_posted")


def require_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with at least one valid skill."""
    return validation.require_skills(summarize_skills(spark, data_dir))


def validate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every raw row and write rejected rows to a quarantine table."""
    raw_df = read_table(spark, data_dir, "raw_postings", spread=True)
    quarantine_path = f"{scratch_folder(spark, 'validation')}/quarantine"
    return cleaning_job.quarantine_invalid(
        raw_df, quarantine_path, load_cleaning_options(spark, data_dir)
    )


def rank_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived posting's seniority rank."""
    return features.rank_seniority(_read_archive_postings(spark, data_dir, "seniority"))


def salary_vs_role_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage difference between each archived posting's salary and its role's median."""
    return features.salary_vs_role_median(
        _read_archive_postings(spark, data_dir, "role_category", "salary_midpoint")
    )


def flag_high_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each archived posting is for a high-growth role."""
    return features.flag_high_growth(
        _read_archive_postings(spark, data_dir, "growth_trend")
    )


def flag_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each archived posting is at most a week old."""
    return features.flag_fresh(
        _read_archive_postings(spark, data_dir, "days_since_posted")
    )


def label_hiring_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived posting's hiring tier."""
    return features.label_hiring_tier(
        _read_archive_postings(spark, data_dir, "company_tier")
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five derived features for each archived posting."""
    postings = read_table(spark, data_dir, "archive_postings")
    return features.engineer_features(postings).drop(*postings.drop("job_id").columns)


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning job and return the analysis table it writes."""
    input_path = table_path(data_dir, "raw_postings")
    output_dir = scratch_folder(spark, "cleaning")
    return cleaning_job.run_cleaning(
        spark, input_path, output_dir, load_cleaning_options(spark, data_dir)
    ).postings


def build_skills_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw postings, then write and return one row per valid posting and skill."""
    skills = skill_lists.explode_skills(_build_cleaning_job(spark, data_dir).postings)
    return write_table(
        skills, f"{scratch_folder(spark, 'cleaning')}/{cleaning_job.SKILLS_TABLE}"
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON audit report for a cleaning run and return one row per metric."""
    path = f"{scratch_folder(spark, 'cleaning')}/{cleaning_job.REPORT_FILE}"
    return (
        _build_cleaning_job(spark, data_dir)
        .write_report(path, table_path(data_dir, "raw_postings"))
        .table(spark)
    )


def write_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON audit report for a cleaning run and read it back as a single nested row."""
    path = f"{scratch_folder(spark, 'cleaning')}/{cleaning_job.REPORT_FILE}"
    _build_cleaning_job(spark, data_dir).write_report(
        path, table_path(data_dir, "raw_postings")
    )
    return cleaning_job.read_report(spark, path)


def step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts before and after deduplication and validation."""
    steps = _build_cleaning_job(spark, data_dir).audit().steps
    schema = "step string, rows_before bigint, rows_after bigint, rows_removed bigint, pct_removed double"
    return create_local_df(
        spark, [(step, *metrics.values()) for step, metrics in steps.items()], schema
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw and final tables."""
    shapes = _build_cleaning_job(spark, data_dir).audit().shapes
    rows = [(name, shape["rows"], shape["cols"]) for name, shape in shapes.items()]
    return create_local_df(spark, rows, "name string, rows bigint, cols int")


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count for each analysis table column that contains nulls."""
    return create_local_df(
        spark,
        _build_cleaning_job(spark, data_dir).audit().nulls.items(),
        "name string, nulls bigint",
    )


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated postings with an hourly rate, an outlier salary or no skills."""
    return audit.quality_counters(
        _raw(spark, data_dir), read_table(spark, data_dir, "skill_rules")
    )


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source, the rows dropped at each cleaning step and the rows kept."""
    return audit.source_quality_scorecard(
        _raw(spark, data_dir), load_cleaning_options(spark, data_dir)
    )


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings")


def _read_normalized_raw(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return standardize.normalize_strings(_raw(spark, data_dir).select("seq", *columns))


def _read_archive_postings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "archive_postings").select("job_id", *columns)


def _build_cleaning_job(spark: SparkSession, data_dir: str) -> cleaning_job.Cleaning:
    return cleaning_job.Cleaning(
        _raw(spark, data_dir), load_cleaning_options(spark, data_dir)
    )
