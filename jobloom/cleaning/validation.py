"""Validation rules that a standardised posting must pass to be included in the analysis table."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, lit, when

from jobloom.functions.dates import is_older_than
from jobloom.operators.projection import with_computed
from jobloom.rules import MAX_AGE_DAYS

_REQUIRED_FIELDS = {
    "missing_title": "title",
    "missing_company": "company",
    "missing_role": "role_category",
}
REJECTION_REASONS = (*_REQUIRED_FIELDS, "bad_date", "too_old", "no_skills")


def judge(
    postings: DataFrame,
    as_of: datetime,
    max_age_days: int = MAX_AGE_DAYS,
    min_skills: int = 1,
) -> DataFrame:
    """Validate each row, adding ``is_valid`` and ``reasons``, the names of all rules that it violates."""
    violations = {
        **_required_field_violations(),
        **_date_violations(postings, as_of, max_age_days),
        **_skill_violations(postings, min_skills),
    }
    reasons = array_compact(
        array([when(is_violated, reason) for reason, is_violated in violations.items()])
    )
    return with_computed(
        postings, is_valid=_has_no_violations(violations.values())
    ).withColumn("reasons", reasons)


def require_fields(postings: DataFrame) -> DataFrame:
    """Keep rows that have a title, a company and a role."""
    return postings.filter(_has_no_violations(_required_field_violations().values()))


def keep_recent(
    postings: DataFrame, as_of: datetime, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Keep rows dated no more than ``max_age_days`` before ``as_of``, future dates included."""
    return postings.filter(
        _has_no_violations(_date_violations(postings, as_of, max_age_days).values())
    )


def require_skills(postings: DataFrame, min_skills: int = 1) -> DataFrame:
    """Keep rows with at least ``min_skills`` skills. An empty skill list usually means that extraction failed."""
    return postings.filter(
        _has_no_violations(_skill_violations(postings, min_skills).values())
    )


def _required_field_violations() -> dict[str, Column]:
    return {reason: isnull(name) for reason, name in _REQUIRED_FIELDS.items()}


def _date_violations(
    postings: DataFrame, as_of: datetime, max_age_days: int
) -> dict[str, Column]:
    if "date_posted" not in postings.columns:
        return {}
    date_posted = col("date_posted")
    return {
        "bad_date": date_posted.isNull(),
        "too_old": is_older_than(date_posted, as_of, max_age_days),
    }


def _skill_violations(postings: DataFrame, min_skills: int) -> dict[str, Column]:
    return (
        {"no_skills": col("num_skills") < min_skills}
        if "num_skills" in postings.columns
        else {}
    )


def _has_no_violations(violations: Iterable[Column]) -> Column:
    return reduce(lambda acc, is_violated: acc & ~is_violated, violations, lit(True))
