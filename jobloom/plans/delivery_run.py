"""Pipeline from delivered CSV files to the dashboard datasets and both reports, tracking every record's outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from jobloom.cleaning.salaries import SALARY_FLAGS
from jobloom.cleaning.skill_lists import explode_skills
from jobloom.cleaning.steps import CleaningOptions
from jobloom.collection import drops
from jobloom.concurrency import run_concurrently
from jobloom.plans import cleaning_job, insights_job
from jobloom.plans.market_run import write_run_status
from jobloom.schemas import RAW_POSTINGS
from jobloom.sources.folders import validate_output_outside_input
from jobloom.sources.postings import publish_curated
from jobloom.sources.tables import write_table
from jobloom.sources.workspace import stage

MALFORMED_TABLE = "malformed_records"
INVALID_TABLE = "invalid_records"

_RETAINED_COLUMNS = (
    "job_id",
    "title",
    "company",
    "role_category",
    "remote_type",
    "date_posted",
    "salary_midpoint",
    "skills_clean",
    "salary_vs_median_pct",
)


def run_delivery(
    files_df: DataFrame, output_dir: str, options: CleaningOptions
) -> DataFrame:
    """Load and clean the records of all files as one batch, export them as CSV, and analyse the exported data.

    Returns each record's ``outcome``: ``malformed``, ``duplicate``, ``invalid`` with its reasons, or ``kept`` with its
    cleaned values. Malformed and invalid records are quarantined, so a bad file does not block the others. Every
    output is overwritten before it is read, so a run interrupted at any point can be safely rerun.
    """
    write_run_status(files_df.sparkSession, output_dir, options, "running")
    return _run_delivery_pipeline(
        drops.with_ingestion_seq(stage(drops.split_records(files_df)), files_df),
        output_dir,
        options,
    )


def run_folder_delivery(
    spark: SparkSession, path: str, output_dir: str, options: CleaningOptions
) -> DataFrame:
    """Like ``run_delivery``, for CSV files of any size under a folder."""
    validate_output_outside_input(spark, path, output_dir)
    write_run_status(spark, output_dir, options, "running")
    return _run_delivery_pipeline(
        stage(drops.read_folder_records(spark, path)), output_dir, options
    )


def _run_delivery_pipeline(
    records: DataFrame, output_dir: str, options: CleaningOptions
) -> DataFrame:
    spark = records.sparkSession
    malformed_count = write_table(
        drops.malformed_records(records), f"{output_dir}/{MALFORMED_TABLE}"
    ).count()
    cleaning = cleaning_job.Cleaning(
        drops.select_valid_records(records).select(*RAW_POSTINGS), options
    )
    rejected_df = cleaning.screened.filter("NOT is_valid").select("seq", "reasons")
    audit_path = f"{output_dir}/{cleaning_job.REPORT_FILE}"
    _, datasets, audit = run_concurrently(
        spark,
        lambda: write_table(
            drops.select_valid_records(records).join(rejected_df, "seq"),
            f"{output_dir}/{INVALID_TABLE}",
        ),
        lambda: publish_curated(
            cleaning.postings, explode_skills(cleaning.postings), output_dir
        ),
        lambda: cleaning.write_report(
            audit_path, "delivered CSV files", malformed_records=malformed_count
        ),
    )
    report = insights_job.run_insights(
        spark, *datasets, f"{output_dir}/{insights_job.REPORT_FILE}", options.as_of
    )
    write_run_status(
        spark,
        output_dir,
        options,
        "finished",
        failed_questions=list(report.errors),
        warnings=audit.warnings,
    )
    return _build_record_outcomes(records, cleaning)


def _build_record_outcomes(
    records: DataFrame, cleaning: cleaning_job.Cleaning
) -> DataFrame:
    outcome = (
        when(isnotnull("problem"), "malformed")
        .when(isnull("is_valid"), "duplicate")
        .when(col("is_valid"), "kept")
        .otherwise("invalid")
    )
    return (
        records.select("seq", "file_id", "record_no", "problem")
        .join(
            cleaning.screened.select("seq", "is_valid", "reasons", *SALARY_FLAGS),
            "seq",
            "left",
        )
        .join(cleaning.postings.select("seq", *_RETAINED_COLUMNS), "seq", "left")
        .select(
            "file_id",
            "record_no",
            outcome.alias("outcome"),
            "reasons",
            *SALARY_FLAGS,
            *_RETAINED_COLUMNS,
        )
    )
