"""Entry points that run the insight queries and the report on the archive tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.insights import demand, pay
from jobloom.insights.report import FACT_SCHEMA, InsightReport
from jobloom.plans import insights_job
from jobloom.sources.tables import read_table, create_local_df, table_path
from jobloom.sources.workspace import scratch_folder


def role_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roles by the growth in their share of postings."""
    return demand.role_growth_ranking(_postings(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills with the highest salary premium over the market median."""
    return pay.skill_salary_premium(
        _postings(spark, data_dir), _skills(spark, data_dir)
    )


def remote_work_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work mode's share of monthly postings."""
    return demand.remote_work_trend(_postings(spark, data_dir))


def remote_work_trend_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly work mode shares pivoted to one column per mode, for charting."""
    return demand.widen_remote_work_trend(remote_work_trend(spark, data_dir))


def salary_by_company_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median salary per company tier and role."""
    return pay.salary_by_company_tier(_postings(spark, data_dir))


def salary_by_tier_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank company tiers by median salary."""
    return pay.salary_by_tier_overall(_postings(spark, data_dir))


def top_skills_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top skills by job count."""
    return demand.top_skills_overall(
        _postings(spark, data_dir), _skills(spark, data_dir)
    )


def skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top skills by job count for each role."""
    return demand.skills_by_role(_skills(spark, data_dir))


def salary_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary quartiles per seniority level."""
    return pay.salary_by_seniority(_postings(spark, data_dir))


def remote_salary_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median salary per work mode and role."""
    return pay.remote_salary_gap(_postings(spark, data_dir))


def remote_salary_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median salary per work mode across all roles."""
    return pay.remote_salary_overall(_postings(spark, data_dir))


def salary_range_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roles by the spread between their 10th and 90th salary percentiles."""
    return pay.salary_range_width(_postings(spark, data_dir))


def llm_skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills that most often co-occur with AI and LLM skills."""
    return demand.llm_skill_cooccurrence(_skills(spark, data_dir))


def hiring_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per week and role."""
    return demand.hiring_velocity(_postings(spark, data_dir))


def weekly_hiring_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly posting totals with their week-over-week change."""
    return demand.weekly_hiring_total(_postings(spark, data_dir))


def location_salary_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by median salary."""
    return pay.location_salary_heat(_postings(spark, data_dir))


def insight_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixteen headline facts used in the report's summary sentences."""
    report = InsightReport.of(_postings(spark, data_dir), _skills(spark, data_dir))
    if report.errors:
        raise RuntimeError(f"some questions could not be answered: {report.errors}")
    return create_local_df(spark, report.facts(), FACT_SCHEMA)


def run_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report and return one row per insight query."""
    return _write_report(spark, data_dir, _report_path(spark)).table(spark)


def write_insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON report, then read it back and return its entries."""
    path = _report_path(spark)
    _write_report(spark, data_dir, path)
    return insights_job.read_report(spark, path)


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_postings")


def _skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_skills")


def _report_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'insights')}/{insights_job.REPORT_FILE}"


def _write_report(spark: SparkSession, data_dir: str, path: str) -> InsightReport:
    postings_path = table_path(data_dir, "archive_postings")
    skills_path = table_path(data_dir, "archive_skills")
    return insights_job.run_insights(spark, postings_path, skills_path, path)
