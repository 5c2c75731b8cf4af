"""Scheduled refresh that upserts new postings into the archive, expires old ones and rebuilds the insight report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobloom.archive import upkeep
from jobloom.cleaning.steps import CleaningOptions
from jobloom.concurrency import run_concurrently
from jobloom.insights.report import InsightReport
from jobloom.plans import cleaning_job, insights_job
from jobloom.plans.archive_jobs import Archive
from jobloom.plans.market_run import STATUS_FILE, write_run_status
from jobloom.sources.files import read_json
from jobloom.sources.folders import validate_output_outside_input
from jobloom.sources.tables import ArchiveTables, create_local_df

_METRIC_CHANGE_SCHEMA = """
    report_key string, metric string, previous_label string, previous_value double, label string, value double
"""


@dataclass(frozen=True)
class RefreshResult:
    """Counts of inserted, updated and expired postings, and the metrics before and after the refresh."""

    changes: dict[str, int]
    before: list[tuple]
    after: list[tuple]

    def movements(self, spark: SparkSession) -> DataFrame:
        """Return the previous and current headline metrics, plus table row counts under the report key ``run``."""
        return create_local_df(
            spark,
            [(*old, *new[2:]) for old, new in zip(self.before, self.after)],
            _METRIC_CHANGE_SCHEMA,
        )


def run_refresh(
    spark: SparkSession,
    raw_path: str,
    archive: Archive,
    output_dir: str,
    options: CleaningOptions,
) -> RefreshResult:
    """Clean the raw postings, apply the upsert and expiry as one new archive version, and write both reports.

    If cleaning fails, the archive is unchanged. The status file records the starting archive version, so an
    interrupted run can be retried and produces the same comparison, even if it had already modified the archive.
    """
    validate_output_outside_input(spark, raw_path, output_dir)
    cleaning = cleaning_job.Cleaning.of_files(spark, raw_path, options)
    run_info = {"input": raw_path, "archive": archive.folder}
    status = read_json(spark, f"{output_dir}/{STATUS_FILE}")
    is_retry = (
        status.items()
        >= {**run_info, "state": "running", "as_of": options.as_of.isoformat()}.items()
    )
    start_version = status["start_version"] if is_retry else archive.version()
    write_run_status(
        spark, output_dir, options, "running", **run_info, start_version=start_version
    )

    cleaning.write_report(f"{output_dir}/{cleaning_job.REPORT_FILE}", raw_path)
    archive.upsert(cleaning.postings, expire_as_of=options.as_of)
    old_tables = archive.tables(start_version)
    new_tables = archive.tables()
    old_report, new_report, action_counts = run_concurrently(
        spark,
        lambda: InsightReport.of(*old_tables),
        lambda: insights_job.write_report(
            *new_tables, f"{output_dir}/{insights_job.REPORT_FILE}", options.as_of
        ),
        upkeep.get_merge_actions(
            old_tables.postings, upkeep.get_archivable_postings(cleaning.postings)
        )
        .groupBy("action")
        .count()
        .collect,
    )
    changes = {"inserted": 0, "updated": 0, **dict(action_counts)}
    changes["expired"] = (
        old_report.total_jobs + changes["inserted"] - new_report.total_jobs
    )
    result = RefreshResult(
        changes,
        _collect_report_metrics(old_report, old_tables),
        _collect_report_metrics(new_report, new_tables),
    )
    write_run_status(
        spark,
        output_dir,
        options,
        "finished",
        **run_info,
        **changes,
        failed_questions=list(new_report.errors),
    )
    return result


def _collect_report_metrics(
    report: InsightReport, tables: ArchiveTables
) -> list[tuple]:
    row_counts = {"postings": report.total_jobs, "skill_rows": tables.skills.count()}
    return report.facts() + [
        ("run", metric, None, float(count)) for metric, count in row_counts.items()
    ]
