"""Analytics job that builds a JSON insight report from the curated tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from jobloom.insights.report import InsightReport
from jobloom.sources.files import write_json
from jobloom.sources.postings import read_curated

REPORT_FILE = "insights.json"

_REPORT_SCHEMA = """
    generated_at timestamp_ntz, total_jobs_analyzed bigint,
    insights map<string, struct<title: string, insight: string, data: string, error: string>>
"""


def run_insights(
    spark: SparkSession,
    postings_path: str,
    skills_path: str | None,
    report_path: str,
    generated_at: datetime | None = None,
) -> InsightReport:
    """Compute market insights from Parquet or CSV (with header) tables, and create or overwrite the report."""
    return write_report(
        *read_curated(spark, postings_path, skills_path), report_path, generated_at
    )


def write_report(
    postings: DataFrame,
    skills: DataFrame | None,
    path: str,
    generated_at: datetime | None = None,
) -> InsightReport:
    """Compute market insights for any set of postings, such as a dashboard selection, and write the report."""
    report = InsightReport.of(postings, skills)
    write_json(
        postings.sparkSession, path, report.document(generated_at or datetime.now())
    )
    return report


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report as one row per entry, with ``data`` as a JSON string."""
    document = spark.read.schema(_REPORT_SCHEMA).json(path, multiLine=True)
    entries = document.select(
        "total_jobs_analyzed", explode("insights").alias("report_key", "entry")
    )
    return entries.select("report_key", "total_jobs_analyzed", "entry.*")
