"""Compose the cleaning steps into a pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from jobloom.cleaning.duplicates import deduplicate
from jobloom.cleaning.features import engineer_features
from jobloom.cleaning.salaries import SALARY_FLAGS, clean_salaries
from jobloom.cleaning.skill_lists import SkillRules, clean_skills
from jobloom.cleaning.standardize import standardize
from jobloom.cleaning.validation import judge
from jobloom.rules import MAX_AGE_DAYS, SKILL_RULES, SNAPSHOT_TIME
from jobloom.schemas import (
    CLEANED_POSTINGS,
    COLLECTION_ONLY_COLUMNS,
    RAW_POSTINGS,
    REQUIRED_COLUMNS,
)
from jobloom.sources.tables import read_table

# Unknown input columns are prefixed during cleaning to avoid name collisions with intermediate columns.
_PASSTHROUGH_PREFIX = "given_"
_VALIDATION_COLUMNS = ("is_valid", "reasons")


@dataclass(frozen=True)
class CleaningOptions:
    """Settings for a cleaning run. ``as_of`` replaces the current time so that reruns are deterministic."""

    as_of: datetime
    skill_rules: SkillRules = field(default_factory=lambda: SKILL_RULES)
    date_format: str | None = None
    max_age_days: int = MAX_AGE_DAYS
    min_skills: int = 1
    further_date_formats: Sequence[str] = ()


def load_cleaning_options(spark: SparkSession, data_dir: str) -> CleaningOptions:
    """Build options from the skill rules in ``data_dir``, with the snapshot time as ``as_of``."""
    return CleaningOptions(SNAPSHOT_TIME, read_table(spark, data_dir, "skill_rules"))


def clean_rows(raw: DataFrame, options: CleaningOptions) -> DataFrame:
    """Apply all row-level cleaning steps, then add the validation columns ``is_valid`` and ``reasons``."""
    return (
        raw.transform(standardize, options.date_format, options.further_date_formats)
        .transform(clean_salaries)
        .transform(clean_skills, options.skill_rules)
        .transform(judge, options.as_of, options.max_age_days, options.min_skills)
    )


def deduplicate_and_clean(raw: DataFrame, options: CleaningOptions) -> DataFrame:
    """Keep the first occurrence of each posting and clean it, adding the validation columns and salary flags.

    Deduplication runs first, so rows that differ only in whitespace are both kept, and an invalid first occurrence
    is kept over its valid duplicates.
    """
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in raw.columns]
    if missing_columns:
        raise ValueError(
            f"postings cannot be cleaned without the columns: {', '.join(missing_columns)}"
        )
    return clean_rows(deduplicate(_prefix_unknown_columns(raw)), options).drop(
        *COLLECTION_ONLY_COLUMNS
    )


def build_analysis_table(
    cleaned: DataFrame, medians: DataFrame | None = None
) -> DataFrame:
    """Keep the valid rows from ``deduplicate_and_clean``, add features and restore passthrough column names."""
    valid = engineer_features(
        cleaned.filter("is_valid").drop(*_VALIDATION_COLUMNS, *SALARY_FLAGS), medians
    )
    return valid.toDF(
        *(name.removeprefix(_PASSTHROUGH_PREFIX) for name in valid.columns)
    )


def validate_raw_rows(raw: DataFrame, options: CleaningOptions) -> DataFrame:
    """Return every raw row, after ``prefix_conflicting_columns``, with ``is_valid`` and ``reasons`` added."""
    known_columns = [name for name in raw.columns if name in RAW_POSTINGS]
    validated = clean_rows(
        prefix_conflicting_columns(raw).select(
            *known_columns, struct("*").alias("delivered")
        ),
        options,
    )
    return validated.select("delivered.*", *_VALIDATION_COLUMNS)


def prefix_conflicting_columns(raw: DataFrame) -> DataFrame:
    """Add the prefix ``given_`` to input columns whose names collide with the validation columns."""
    return raw.withColumnsRenamed(
        {name: _PASSTHROUGH_PREFIX + name for name in _VALIDATION_COLUMNS}
    )


def _prefix_unknown_columns(raw: DataFrame) -> DataFrame:
    known_columns = RAW_POSTINGS | CLEANED_POSTINGS
    return raw.toDF(
        *(
            name if name.lower() in known_columns else _PASSTHROUGH_PREFIX + name
            for name in raw.columns
        )
    )
