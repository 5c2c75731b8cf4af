"""Version history of each posting, as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from jobloom.cleaning.salaries import clean_salaries
from jobloom.cleaning.standardize import standardize
from jobloom.operators.timeline import Timeline

TRACKED_COLUMNS = ("title", "remote_type", "salary_midpoint")


def posting_history(raw_df: DataFrame) -> DataFrame:
    """Collapse a job's consecutive scrapes with the same cleaned title, remote type and salary into one version row.

    Each version is valid until the next one starts; ``valid_to`` is null for the current version.
    """
    columns = ["job_id", "scraped_at", "seq", *TRACKED_COLUMNS]
    scrapes = clean_salaries(standardize(raw_df.select(columns))).dropna(
        subset=["job_id", "scraped_at"]
    )
    state = struct(*TRACKED_COLUMNS)
    is_version_end = isnotnull("next") & (col("next.state") != state)
    timeline = (
        Timeline.of(scrapes.select(columns), ["job_id"], ["scraped_at", "seq"])
        .with_next("next", struct(state.alias("state"), "scraped_at"))
        .with_total_before("changes", is_version_end.cast("int"))
    )
    return timeline.rows.groupBy(
        "job_id", (col("changes") + 1).cast("int").alias("version"), *TRACKED_COLUMNS
    ).agg(
        F.min("scraped_at").alias("valid_from"),
        F.max(when(is_version_end, col("next.scraped_at"))).alias("valid_to"),
        count("*").alias("sightings"),
    )
