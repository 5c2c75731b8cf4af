"""Audit metrics for a cleaning run: removed rows, corrected values and remaining nulls.

Counts come from materialised rows rather than accumulators, which double-count when a stage is retried.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count_if,
    isnull,
    lit,
    size,
    struct,
)

from jobloom.cleaning.duplicates import dedup_by_id, dedup_by_listing, deduplicate
from jobloom.cleaning.salaries import SALARY_FLAGS, clean_salaries
from jobloom.cleaning.skill_lists import SkillRules, parse_skills
from jobloom.cleaning.steps import CleaningOptions, clean_rows
from jobloom.cleaning.validation import REJECTION_REASONS
from jobloom.concurrency import run_concurrently
from jobloom.functions.text import column, tidy
from jobloom.rules import SKILL_RULES
from jobloom.schemas import LISTING_COLUMNS
from jobloom.sources.tables import create_local_df
from jobloom.sources.workspace import stage

_STEP_DETAILS = {
    "deduplication": "Kept the first sighting of each job id, then of each title, company, location and date.",
    "remove_invalid": "Dropped postings that lack a title, company, role or skills, or a recent enough date.",
}
_REJECTION_HINTS = {
    "bad_date": "; if dates are written another way, name it with --further-date-formats",
    "too_old": "; if this is an earlier collection, give its time with --as-of",
}


@dataclass(frozen=True)
class CleaningAudit:
    """Metrics for one cleaning run. Column counts exclude ``seq``."""

    raw_rows: int
    raw_cols: int
    final_rows: int
    final_cols: int
    nulls: dict[str, int]
    counters: dict[str, int]
    rejections: dict[str, int]

    @classmethod
    def of(
        cls, raw_df: DataFrame, validated_df: DataFrame, cleaned_df: DataFrame
    ) -> "CleaningAudit":
        """Compute the audit from the raw input, the deduplicated rows with validation results, and the final table."""
        columns = _data_columns(cleaned_df)
        profile_df = cleaned_df.select(
            F.count("*"), *[F.count(column(name)) for name in columns]
        )
        reason_aggs = [
            count_if(array_contains("reasons", reason)).alias(reason)
            for reason in REJECTION_REASONS
        ]
        counters_df = _compute_quality_counters(
            validated_df, struct(*reason_aggs).alias("rejections")
        )
        raw_rows, counters_row, profile_row = run_concurrently(
            raw_df.sparkSession, raw_df.count, counters_df.first, profile_df.first
        )
        final_rows, *non_null_counts = profile_row
        nulls = {
            name: final_rows - count
            for name, count in zip(columns, non_null_counts)
            if count < final_rows
        }
        counters = counters_row.asDict(recursive=True)
        rejections = counters.pop("rejections")
        return cls(
            raw_rows,
            len(_data_columns(raw_df)),
            final_rows,
            len(columns),
            nulls,
            counters,
            rejections,
        )

    @property
    def warnings(self) -> list[str]:
        """One warning per rule that rejects over half of the deduplicated rows, usually a sign of misconfiguration."""
        rows_checked = self.counters["rows_checked"]
        return [
            f"{count} of {rows_checked} postings were rejected as {reason}{_REJECTION_HINTS.get(reason, '')}"
            for reason, count in self.rejections.items()
            if 2 * count > rows_checked
        ]

    @property
    def steps(self) -> dict[str, dict[str, float]]:
        return {
            "deduplication": _row_removal_stats(
                self.raw_rows, self.counters["rows_checked"]
            ),
            "remove_invalid": _row_removal_stats(
                self.counters["rows_checked"], self.final_rows
            ),
        }

    @property
    def shapes(self) -> dict[str, dict[str, int]]:
        return {
            "raw": {"rows": self.raw_rows, "cols": self.raw_cols},
            "final": {"rows": self.final_rows, "cols": self.final_cols},
        }

    def document(self, input_name: str, run_at: datetime) -> dict[str, Any]:
        """Return the audit as a dict in the JSON cleaning report format."""
        return {
            "run_at": run_at.isoformat(),
            "input_file": input_name,
            "steps": [
                {"step": step, **metrics, "detail": _STEP_DETAILS[step]}
                for step, metrics in self.steps.items()
            ],
            **{f"{table}_shape": shape for table, shape in self.shapes.items()},
            "null_summary": self.nulls,
            "quality_counters": self.counters,
            "rejections": self.rejections,
            "warnings": self.warnings,
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the audit in long format, one row per metric, which is easier to store and compare across runs."""
        nulls = {name: {"nulls": count} for name, count in self.nulls.items()}
        rows = [
            (section, name, metric, float(value))
            for section, entries in {
                "steps": self.steps,
                "shape": self.shapes,
                "null_summary": nulls,
            }.items()
            for name, metrics in entries.items()
            for metric, value in metrics.items()
        ]
        return create_local_df(
            spark, rows, "section string, name string, metric string, value double"
        )


def quality_counters(raw_df: DataFrame, rules: SkillRules = SKILL_RULES) -> DataFrame:
    """Count the deduplicated postings with an hourly rate, an outlier salary or no skills."""
    return _compute_quality_counters(
        parse_skills(clean_salaries(deduplicate(raw_df)), rules)
    )


def source_quality_scorecard(raw_df: DataFrame, options: CleaningOptions) -> DataFrame:
    """Count, per source, the rows dropped at each cleaning step and the rows kept.

    Drop counts are differences between per-source counts after each step, which avoids a row-level join. Deduplication
    by id runs once and is staged as a narrow table of validation results and raw listing columns.
    """
    listing = struct(
        "seq", *(name for name in LISTING_COLUMNS if name in raw_df.columns)
    )
    validated_df = clean_rows(
        dedup_by_id(raw_df).withColumn("listing", listing), options
    )
    staged_df = stage(
        validated_df.select("listing.*", "source", "is_valid", "salary_midpoint")
    )
    before_dedup = raw_df.select(tidy("source").alias("source"), lit(0).alias("passes"))
    after_id_dedup = staged_df.select("source", lit(1).alias("passes"))
    after_listing_dedup = dedup_by_listing(staged_df).withColumn("passes", lit(2))

    raw_rows, unique_ids, unique_listings = (
        count_if(col("passes") == passes) for passes in range(3)
    )
    valid_rows = count_if("is_valid")
    return (
        after_listing_dedup.unionByName(
            before_dedup.union(after_id_dedup), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(
            raw_rows.alias("raw_rows"),
            (raw_rows - unique_ids).alias("id_duplicates"),
            (unique_ids - unique_listings).alias("listing_duplicates"),
            (unique_listings - valid_rows).alias("invalid_rows"),
            valid_rows.alias("kept_rows"),
            count_if(col("is_valid") & isnull("salary_midpoint")).alias(
                "kept_without_salary"
            ),
            (valid_rows / raw_rows).alias("kept_share"),
        )
    )


def _compute_quality_counters(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the quality counters into one row. A step skipped because of a missing column counts as zero."""
    was_hourly, was_outlier = (
        col(flag) if flag in df.columns else lit(False) for flag in SALARY_FLAGS
    )
    has_no_skills = (
        size("skills_list") == 0 if "skills_list" in df.columns else lit(False)
    )
    return df.agg(
        F.count("*").alias("rows_checked"),
        count_if(was_hourly).alias("hourly_converted"),
        count_if(was_outlier).alias("outliers_nulled"),
        count_if(has_no_skills).alias("without_skills"),
        *extra_aggs,
    )


def _data_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != "seq"]


def _row_removal_stats(before: int, after: int) -> dict[str, float]:
    removed = before - after
    basis_points = round(removed / max(before, 1) * 100 * 100)
    return {
        "rows_before": before,
        "rows_after": after,
        "rows_removed": removed,
        "pct_removed": basis_points / 100,
    }
