"""End-to-end pipelines from raw postings or stored listing pages to curated tables, cleaning and insight reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from jobloom.cleaning.steps import CleaningOptions
from jobloom.collection.enrichment import enrich_cards
from jobloom.collection.markup import DETAIL_FIELDS
from jobloom.concurrency import run_concurrently
from jobloom.insights.report import FACT_SCHEMA, InsightReport
from jobloom.plans import insights_job
from jobloom.plans.cleaning_job import (
    POSTINGS_TABLE,
    SKILLS_TABLE,
    CleaningOutputs,
    validate_row_count,
    run_cleaning,
)
from jobloom.plans.collection_jobs import RAW_TABLE, collect_cards
from jobloom.sources.files import write_json
from jobloom.sources.folders import validate_output_outside_input
from jobloom.sources.postings import publish_curated
from jobloom.sources.tables import ArchiveTables, create_local_df, write_table

STATUS_FILE = "run_status.json"


@dataclass(frozen=True)
class MarketRun:
    """The row counts and the insight report of a finished run."""

    counts: dict[str, int]
    report: InsightReport

    def facts(self, spark: SparkSession) -> DataFrame:
        """Return the report's headline metrics, plus the row counts under the report key ``run``."""
        count_rows = [
            ("run", metric, None, float(count)) for metric, count in self.counts.items()
        ]
        return create_local_df(spark, self.report.facts() + count_rows, FACT_SCHEMA)


def run_market(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    options: CleaningOptions,
    *,
    csv: bool = False,
) -> MarketRun:
    """Clean the raw postings into ``output_dir``, then analyse the resulting tables.

    The run is idempotent and safe to retry: every output is overwritten, and none is read before this run writes it.
    A cleaning failure aborts the run; a failed insight query is only recorded in the report. The status file tells
    consumers whether the directory holds a finished run, which requires that every input record is accounted for and
    both output tables pass row count validation. With ``csv``, the tables are then published for the dashboard.
    """
    validate_output_outside_input(spark, raw_path, output_dir)
    write_run_status(spark, output_dir, options, "running")
    cleaned = run_cleaning(spark, raw_path, output_dir, options)
    skills = cleaned.skills if "skills_list" in cleaned.postings.columns else None
    report_path = f"{output_dir}/{insights_job.REPORT_FILE}"
    report, counts = run_concurrently(
        spark,
        lambda: insights_job.write_report(
            cleaned.postings, skills, report_path, options.as_of
        ),
        lambda: _verify_row_counts(cleaned, output_dir),
    )
    if csv:
        publish_curated(cleaned.postings, cleaned.skills, output_dir)
    diagnostics = {
        "failed_questions": list(report.errors),
        "warnings": cleaned.audit.warnings,
    }
    write_run_status(spark, output_dir, options, "finished", **counts, **diagnostics)
    return MarketRun(counts, report)


def run_live_market(
    pages: DataFrame, archive: ArchiveTables, output_dir: str, options: CleaningOptions
) -> MarketRun:
    """Extract job cards from stored crawls, enrich them from the archive, and run the market pipeline on them.

    A card is rejected if its title is not in the archive, or if its description contains no known skill.
    """
    spark = pages.sparkSession
    raw_path = f"{output_dir}/{RAW_TABLE}"
    write_run_status(spark, output_dir, options, "running")
    cards = collect_cards(pages, output_dir, DETAIL_FIELDS)
    write_table(
        enrich_cards(cards, archive, options.skill_rules, options.as_of), raw_path
    )
    return run_market(spark, raw_path, output_dir, options)


def write_run_status(
    spark: SparkSession,
    output_dir: str,
    options: CleaningOptions,
    state: str,
    **details,
) -> None:
    """Write the status file that tells consumers whether the run is ``running`` or ``finished``."""
    write_json(
        spark,
        f"{output_dir}/{STATUS_FILE}",
        {"state": state, "as_of": options.as_of.isoformat(), **details},
    )


def _verify_row_counts(cleaned: CleaningOutputs, output_dir: str) -> dict[str, int]:
    """Check that the output tables have the expected row counts, and return the run's counts."""
    skill_total = (
        F.sum("num_skills") if "skills_list" in cleaned.postings.columns else lit(0)
    )
    posting_count, skill_count = cleaned.postings.agg(
        F.count("*"), zeroifnull(skill_total)
    ).first()
    validate_row_count(
        f"{output_dir}/{POSTINGS_TABLE}",
        expected=cleaned.audit.final_rows,
        found=posting_count,
    )
    validate_row_count(
        f"{output_dir}/{SKILLS_TABLE}",
        expected=skill_count,
        found=cleaned.skills.count(),
    )
    return {
        "raw_rows": cleaned.audit.raw_rows,
        "cleaned_rows": posting_count,
        "skill_rows": skill_count,
    }
