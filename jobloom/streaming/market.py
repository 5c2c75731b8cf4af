"""Streaming jobs that incrementally update job market metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    sequence,
    when,
)

from jobloom.cleaning.salaries import clean_salaries
from jobloom.cleaning.skill_lists import SkillRules, parse_skills
from jobloom.cleaning.standardize import normalize_strings
from jobloom.functions.dates import week_start
from jobloom.operators.joins import join_lookup
from jobloom.operators.quantiles import salary_medians
from jobloom.rules import MIN_GROUP_POSTINGS, REMOTE, SKILL_RULES
from jobloom.schemas import CLEANED_ROWS
from jobloom.sources.batches import AppendTable
from jobloom.sources.partitions import PartitionedTable
from jobloom.sources.workspace import measure, staging
from jobloom.streaming.job import StatefulStreamJob, StreamJob

_ALERT_COLUMNS = ("seq", "job_id", "role_category", "seniority", "salary_midpoint")
_SALARY_GROUP_KEYS = ["role_category", "seniority"]


class HiringVelocityJob(StatefulStreamJob):
    """Maintain total and remote posting counts and mean salary per week and role as curated postings arrive."""

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        super().__init__(spark, inbox, folder)
        key_schema = {"week_start": "date", "role_category": "string"}
        metric_schema = {
            "postings": "bigint",
            "remote_postings": "bigint",
            "mean_salary": "double",
        }
        self.weeks = PartitionedTable(
            spark, f"{folder}/weeks", key_schema | metric_schema, "week_start"
        )

    def changes(self) -> DataFrame:
        return (
            self.arrivals("archive_postings")
            .groupBy(week_start("date_posted").alias("week_start"), "role_category")
            .agg(
                count("*").alias("postings"),
                count_if(col("remote_type") == REMOTE).alias("remote_postings"),
                avg("salary_midpoint").alias("mean_salary"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.weeks.upsert(batch_df, ["week_start", "role_category"], batch_id)

    def read(self) -> DataFrame:
        return self.weeks.read()


class SkillDemandJob(StreamJob):
    """Maintain mention counts per skill over sliding windows of ``window_days`` days, starting at each midnight.

    Each batch is pre-aggregated by day, so only the daily counts, not the raw rows, are exploded across windows. The
    table is partitioned by window, so a batch reads and rewrites only the windows that contain its days.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        rules: SkillRules = SKILL_RULES,
        window_days: int = 7,
    ):
        super().__init__(spark, inbox, folder)
        self.rules = rules
        self.window_days = window_days
        schema = {"window_start": "date", "skill": "string", "sightings": "bigint"}
        self.windows = PartitionedTable(
            spark, f"{folder}/windows", schema, "window_start"
        )

    def changes(self) -> DataFrame:
        postings_df = self.arrivals("raw_postings").dropna(subset="scraped_at")
        return postings_df.select(col("scraped_at").cast("date").alias("day"), "skills")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions_df = parse_skills(batch_df, self.rules).select(
            "day", explode("skills_list").alias("skill")
        )
        increments_df = (
            mentions_df.groupBy("day", "skill")
            .agg(count("*").alias("sightings"))
            .withColumn(
                "days_back", explode(sequence(lit(0), lit(self.window_days - 1)))
            )
            .select(
                date_sub("day", "days_back").alias("window_start"), "skill", "sightings"
            )
        )
        with staging(increments_df) as staged_df:
            self.windows.update(lambda: self._totals(staged_df), batch_id)

    def read(self) -> DataFrame:
        return self.windows.read()

    def _totals(self, increments_df: DataFrame) -> DataFrame:
        counts_df = self.windows.beside(increments_df).unionByName(increments_df)
        return counts_df.groupBy("window_start", "skill").agg(
            F.sum("sightings").alias("sightings")
        )


class SalaryAlertsJob(StreamJob):
    """Append an alert for each posting with a salary far above or below the archive median for its role and seniority."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        archive: DataFrame,
        low: float = 0.5,
        high: float = 1.5,
    ):
        super().__init__(spark, inbox, folder)
        self.low, self.high = low, high
        medians_df = salary_medians(archive, *_SALARY_GROUP_KEYS, name="benchmark")
        self.benchmarks = measure(
            medians_df.filter(col("count") >= MIN_GROUP_POSTINGS).drop("count")
        )
        schema = {name: CLEANED_ROWS[name] for name in _ALERT_COLUMNS}
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            schema | {"benchmark": "double", "direction": "string"},
        )

    def changes(self) -> DataFrame:
        return clean_salaries(
            normalize_strings(self.arrivals("raw_postings").select(*_ALERT_COLUMNS))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        salary = col("salary_midpoint")
        benchmark = col("benchmark")
        direction = when(salary > self.high * benchmark, "high").when(
            salary < self.low * benchmark, "low"
        )
        flagged_df = join_lookup(
            batch_df, self.benchmarks, _SALARY_GROUP_KEYS
        ).withColumn("direction", direction)
        self.alerts.write(flagged_df.dropna(subset="direction"), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()
