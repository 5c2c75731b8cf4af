"""Data quality gates that determine whether a cleaning run is safe to publish.

A broken collector causes either a high rejection rate or distribution drift between the valid rows and the archive.
Each check reports a ``value`` from 0 to 1 for a ``check_name`` and ``subject``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from jobloom.cleaning.audit import CleaningAudit
from jobloom.cleaning.salaries import band_salary
from jobloom.concurrency import run_concurrently
from jobloom.sources.tables import ArchiveTables

DRIFT_COLUMNS = (
    "role_category",
    "seniority",
    "company_tier",
    "location",
    "remote_type",
    "source",
    "salary_band",
)
CHECK_SCHEMA = "check_name string, subject string, value double, passed boolean"


class QualityCheck(NamedTuple):
    check_name: str
    subject: str
    value: float | None
    passed: bool


def run_quality_checks(
    audit: CleaningAudit,
    incoming: ArchiveTables,
    archive: ArchiveTables,
    threshold: float,
) -> list[QualityCheck]:
    """Check the rejection rate of deduplicated rows, per rule and overall, and each column's drift from the archive.

    A check passes if its value is at most ``threshold``. A run with no postings fails; drift checks pass if the archive
    is empty.
    """
    rows_checked = audit.counters["rows_checked"]
    rejection_counts = {**audit.rejections, "any": rows_checked - audit.final_rows}
    rates = {
        reason: count / rows_checked if rows_checked else None
        for reason, count in rejection_counts.items()
    }
    posting_drift, skill_drift = run_concurrently(
        incoming.postings.sparkSession,
        lambda: drift(incoming.postings, band_salary(archive.postings), DRIFT_COLUMNS),
        lambda: drift(incoming.skills, archive.skills, ["skill"]),
    )
    return [
        *(
            QualityCheck("rejected", name, rate, rate is not None and rate <= threshold)
            for name, rate in rates.items()
        ),
        *(
            QualityCheck("drift", name, score, score is None or score <= threshold)
            for name, score in (posting_drift | skill_drift).items()
        ),
    ]


def drift(
    current_df: DataFrame, baseline_df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return each column's total variation distance: the fraction of rows that must change for distributions to match.

    Null is its own category, and a missing column is treated as all null. If either table is empty, every distance is
    ``None``. All columns are counted in one pass, and per-category counts are never collected to the driver, so high
    cardinality is safe.
    """
    current_count, baseline_count = run_concurrently(
        current_df.sparkSession, current_df.count, baseline_df.count
    )
    if not current_count or not baseline_count:
        return dict.fromkeys(columns)

    def unpivot(df: DataFrame, is_new: bool) -> DataFrame:
        str_cols = [
            (col(name) if name in df.columns else lit(None)).cast("string").alias(name)
            for name in columns
        ]
        return df.select(*str_cols, lit(is_new).alias("is_new")).unpivot(
            "is_new", columns, "subject", "category"
        )

    freq_diff = F.abs(
        count_if("is_new") / current_count - count_if(~col("is_new")) / baseline_count
    )
    diffs_df = (
        unpivot(current_df, True)
        .union(unpivot(baseline_df, False))
        .groupBy("subject", "category")
        .agg(freq_diff.alias("gap"))
    )
    distances = dict(diffs_df.groupBy("subject").agg(F.sum("gap") / 2).collect())
    return {name: distances[name] for name in columns}
