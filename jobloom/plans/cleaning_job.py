"""Job that cleans raw postings into the analysis table, the skill table and an audit report."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobloom.cleaning.audit import CleaningAudit
from jobloom.cleaning.skill_lists import explode_skills
from jobloom.cleaning.steps import (
    CleaningOptions,
    build_analysis_table,
    deduplicate_and_clean,
    validate_raw_rows,
)
from jobloom.concurrency import run_concurrently
from jobloom.sources.files import write_json
from jobloom.sources.folders import validate_output_outside_input
from jobloom.sources.postings import scan_raw
from jobloom.sources.tables import concurrent_month_writers, write_by_month, write_table
from jobloom.sources.workspace import stage

POSTINGS_TABLE = "cleaned_postings"
SKILLS_TABLE = "posting_skills"
REPORT_FILE = "cleaning_report.json"

_REPORT_SCHEMA = """
    run_at timestamp_ntz, input_file string,
    steps array<struct<
        step: string, rows_before: bigint, rows_after: bigint, rows_removed: bigint, pct_removed: double,
        detail: string>>,
    raw_shape struct<rows: bigint, cols: int>, final_shape struct<rows: bigint, cols: int>,
    null_summary map<string, bigint>, quality_counters map<string, bigint>, rejections map<string, bigint>,
    warnings array<string>
"""

_log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """Raised when row counts of the same data, taken at different stages of a run, do not match."""


@dataclass(frozen=True)
class CleaningOutputs:
    """The tables and audit written by a cleaning run."""

    postings: DataFrame
    skills: DataFrame
    audit: CleaningAudit


class Cleaning:
    """A single cleaning run over raw postings.

    The two deduplication shuffles and all parsing run once, into a staging table. The role medians, the analysis
    table and the audit each read only the columns they need from it. If ``scanned_count``, the number of records in
    the input files, is given, the report is written only if it matches the number of rows that reached the cleaner.
    """

    def __init__(
        self, raw: DataFrame, options: CleaningOptions, scanned_count: int | None = None
    ):
        self._raw = raw
        self._scanned = scanned_count
        self._as_of = options.as_of
        self.screened = stage(deduplicate_and_clean(raw, options))
        self.postings = build_analysis_table(self.screened)

    @classmethod
    def of_files(
        cls, spark: SparkSession, path: str, options: CleaningOptions
    ) -> "Cleaning":
        """Clean the postings at ``path``, stored as Parquet or as CSV with a header."""
        raw = scan_raw(spark, path)
        return cls(raw.rows, options, raw.scanned)

    def audit(self) -> CleaningAudit:
        return CleaningAudit.of(self._raw, self.screened, self.postings)

    def write_report(
        self, path: str, input_name: str, **extra_metrics: int
    ) -> CleaningAudit:
        """Write the audit and any extra metrics as a single JSON document."""
        audit = self.audit()
        if self._scanned is not None:
            validate_row_count(input_name, expected=self._scanned, found=audit.raw_rows)
            extra_metrics["records_scanned"] = self._scanned
        for warning in audit.warnings:
            _log.warning("%s: %s", input_name, warning)
        write_json(
            self._raw.sparkSession,
            path,
            audit.document(input_name, self._as_of) | extra_metrics,
        )
        return audit

    def write(self, output_dir: str, input_name: str) -> CleaningOutputs:
        """Create or replace both tables and the report in ``output_dir``."""
        tables, audit = run_concurrently(
            self._raw.sparkSession,
            lambda: self._write_tables(output_dir),
            lambda: self.write_report(f"{output_dir}/{REPORT_FILE}", input_name),
        )
        return CleaningOutputs(*tables, audit)

    def _write_tables(self, output_dir: str) -> tuple[DataFrame, DataFrame]:
        """Write both tables, deriving skills from the written postings, which are already partitioned by month."""
        postings_df = self.postings
        if "date_posted" in postings_df.columns:
            # Rebalance to avoid small files: otherwise every task would write a file to every month partition.
            postings_df = postings_df.hint("rebalance", "year_month")
        written_df = write_by_month(postings_df, f"{output_dir}/{POSTINGS_TABLE}")
        with concurrent_month_writers(written_df.sparkSession):
            return written_df, write_by_month(
                explode_skills(written_df), f"{output_dir}/{SKILLS_TABLE}"
            )


def validate_row_count(path: str, *, expected: int, found: int) -> None:
    """Raise ``RowCountMismatchError`` if the number of rows read differs from the expected count."""
    if found != expected:
        raise RowCountMismatchError(
            f"{path} should have {expected} rows, but {found} were read from it"
        )


def run_cleaning(
    spark: SparkSession, input_path: str, output_dir: str, options: CleaningOptions
) -> CleaningOutputs:
    """Clean the postings at ``input_path`` (Parquet, or CSV with a header) and write the outputs to ``output_dir``."""
    validate_output_outside_input(spark, input_path, output_dir)
    return Cleaning.of_files(spark, input_path, options).write(output_dir, input_path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaning reports, one row per report. Pass a glob to read the reports of multiple runs."""
    return spark.read.schema(_REPORT_SCHEMA).json(path, multiLine=True)


def quarantine_invalid(
    raw: DataFrame, quarantine_path: str, options: CleaningOptions
) -> DataFrame:
    """Quarantine invalid rows unmodified, with their rejection reasons, and return every row's validation result."""
    validated_df = validate_raw_rows(raw, options)
    write_table(validated_df.filter("NOT is_valid").drop("is_valid"), quarantine_path)
    return validated_df.select("seq", "is_valid", "reasons")
