"""Entry points that build the dashboard feeds and exports from the archive tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.archive.upkeep import with_skill_row_count
from jobloom.dashboard import charts, kpis, panels
from jobloom.dashboard.headlines import filtered_headlines
from jobloom.dashboard.sampling import stratified_sample
from jobloom.dashboard.selections import SavedFilters
from jobloom.schemas import FACETS
from jobloom.sources import postings as curated
from jobloom.sources.csv_datasets import write_csv
from jobloom.sources.tables import read_table, table_path
from jobloom.sources.workspace import checkpoint, scratch_folder


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved filter."""
    return kpis.filter_kpis(
        _postings(spark, data_dir), _read_saved_filters(spark, data_dir)
    )


def facet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for every combination of set and unset facets."""
    return kpis.facet_kpis(_postings(spark, data_dir))


def filtered_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 skills for each saved filter."""
    postings = _postings(spark, data_dir)
    saved_filters = SavedFilters(_read_saved_filters(spark, data_dir), postings)
    return panels.filtered_top_skills(postings, _skills(spark, data_dir), saved_filters)


def skill_role_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each of the top 25 skills per role."""
    return panels.skill_role_heatmap(
        _postings(spark, data_dir), _skills(spark, data_dir)
    )


def filtered_skill_role_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each of the top 25 skills per role, for each saved filter."""
    postings = _postings(spark, data_dir)
    saved_filters = SavedFilters(_read_saved_filters(spark, data_dir), postings)
    return panels.filtered_skill_role_heatmap(
        postings, _skills(spark, data_dir), saved_filters
    )


def filtered_insight_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixteen headline metrics for each saved filter."""
    postings = _postings(spark, data_dir)
    return filtered_headlines(
        postings,
        _skills(spark, data_dir),
        SavedFilters(_read_saved_filters(spark, data_dir), postings),
    )


def salary_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each role's postings across salary bands."""
    return panels.salary_band_distribution(_postings(spark, data_dir))


def location_role_salary_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each role's locations by median salary."""
    return panels.location_role_salary_heat(_postings(spark, data_dir))


def dashboard_chart_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points and callouts of all nine charts for each saved filter."""
    return charts.build_chart_data(
        _postings(spark, data_dir),
        _skills(spark, data_dir),
        _read_saved_filters(spark, data_dir),
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted sample of the postings as CSV with a header and return it."""
    postings = _postings(spark, data_dir).select(
        "job_id", *FACETS, "salary_midpoint", "date_posted"
    )
    sample = checkpoint(stratified_sample(postings))
    write_csv(sample, f"{scratch_folder(spark, 'dashboard')}/sample")
    return sample


def export_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both curated tables as CSV, then read back and return the postings with their skill row counts."""
    return with_skill_row_count(*_export_and_read_curated(spark, data_dir))


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both curated tables as CSV, then read back and return the skill rows, including orphaned ones."""
    return _export_and_read_curated(spark, data_dir)[1]


def read_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated postings as the analytics job loads them, with their skill row counts."""
    paths = table_path(data_dir, "archive_postings"), table_path(
        data_dir, "archive_skills"
    )
    return with_skill_row_count(*curated.read_curated(spark, *paths))


def _export_and_read_curated(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    export_dir = scratch_folder(spark, "export")
    curated.publish_curated(
        _postings(spark, data_dir), _skills(spark, data_dir), export_dir
    )
    # Empty CSV fields are read as null. An archived job_id is never null, so a null here was an empty string.
    return [
        table.fillna("", ["job_id"])
        for table in curated.read_curated(spark, export_dir)
    ]


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_postings")


def _skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_skills")


def _read_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_filters")
