"""Cleaning with a data quality gate: the dashboard datasets are replaced only if all checks pass."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobloom.cleaning.gates import CHECK_SCHEMA, QualityCheck, run_quality_checks
from jobloom.cleaning.skill_lists import explode_skills
from jobloom.cleaning.steps import CleaningOptions
from jobloom.plans import cleaning_job
from jobloom.plans.market_run import write_run_status
from jobloom.sources.files import write_json
from jobloom.sources.folders import validate_output_outside_input
from jobloom.sources.postings import publish_curated
from jobloom.sources.tables import ArchiveTables, create_local_df

CHECKS_FILE = "publication_checks.json"
DEFAULT_CHECK_THRESHOLD = 0.25

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GatedRun:
    """The quality check results of a run. The run was published if ``failed`` is empty."""

    checks: list[QualityCheck]

    @property
    def failed(self) -> list[str]:
        return [
            f"{check.check_name}:{check.subject}"
            for check in self.checks
            if not check.passed
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with a ``published`` flag for the run."""
        rows = [(*check, not self.failed) for check in self.checks]
        return create_local_df(spark, rows, f"{CHECK_SCHEMA}, published boolean")


def run_gated_publication(
    raw_path: str,
    archive: ArchiveTables,
    output_dir: str,
    options: CleaningOptions,
    threshold: float = DEFAULT_CHECK_THRESHOLD,
) -> GatedRun:
    """Clean the raw postings, check them against ``threshold``, and publish both CSV datasets together if they pass.

    The cleaning report and check results are always written. A run that fails a check ends as ``held_back`` and
    leaves the previous release in place. No output of earlier runs is read, so an interrupted run can be safely rerun.
    """
    spark = archive.postings.sparkSession
    validate_output_outside_input(spark, raw_path, output_dir)
    write_run_status(spark, output_dir, options, "running")
    cleaning = cleaning_job.Cleaning.of_files(spark, raw_path, options)
    audit = cleaning.write_report(f"{output_dir}/{cleaning_job.REPORT_FILE}", raw_path)
    new_tables = ArchiveTables(cleaning.postings, explode_skills(cleaning.postings))
    run = GatedRun(run_quality_checks(audit, new_tables, archive, threshold))
    write_json(
        spark,
        f"{output_dir}/{CHECKS_FILE}",
        {"limit": threshold, "checks": map(QualityCheck._asdict, run.checks)},
    )
    if run.failed:
        _log.warning("%s is held back by: %s", raw_path, ", ".join(run.failed))
    else:
        publish_curated(*new_tables, output_dir)
    write_run_status(
        spark,
        output_dir,
        options,
        "held_back" if run.failed else "finished",
        failed_checks=run.failed,
    )
    return run
