"""Parse the raw ``salary_midpoint`` text into an annual salary, null outliers and assign salary bands."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from jobloom.functions.pay import annual_pay, salary_band, parse_salary_amount
from jobloom.operators.projection import with_computed
from jobloom.rules import HOURLY_PAY_THRESHOLD, MAX_SALARY, MIN_SALARY, SALARY_BANDS

# Audit flags set during salary cleaning. They feed the quality counters and are not part of the analysis table.
SALARY_FLAGS = ("was_hourly", "was_outlier")


def annualize_salary(
    postings: DataFrame, hourly_threshold: float = HOURLY_PAY_THRESHOLD
) -> DataFrame:
    """Parse the salary and convert hourly rates to annual pay, flagging converted rows in ``was_hourly``."""
    if "salary_midpoint" not in postings.columns:
        return postings
    salary = col("salary_midpoint")
    return with_computed(
        postings, salary_midpoint=parse_salary_amount(salary)
    ).withColumns(
        {
            "salary_midpoint": annual_pay(salary, hourly_threshold),
            "was_hourly": coalesce(salary < hourly_threshold, lit(False)),
        }
    )


def null_salary_outliers(
    postings: DataFrame, min_salary: float = MIN_SALARY, max_salary: float = MAX_SALARY
) -> DataFrame:
    """Set out-of-range annual salaries to null and flag them in ``was_outlier``. No rows are dropped."""
    if "salary_midpoint" not in postings.columns:
        return postings
    in_range = col("salary_midpoint").between(min_salary, max_salary)
    return postings.withColumns(
        {
            "salary_midpoint": when(in_range, col("salary_midpoint")),
            "was_outlier": coalesce(~in_range, lit(False)),
        }
    )


def band_salary(
    postings: DataFrame, bands: Mapping[str, float] = SALARY_BANDS
) -> DataFrame:
    """Add ``salary_band`` by bucketing ``salary_midpoint``."""
    if "salary_midpoint" not in postings.columns:
        return postings
    return postings.withColumn(
        "salary_band", salary_band(col("salary_midpoint"), bands)
    )


def clean_salaries(postings: DataFrame) -> DataFrame:
    """Annualise salaries, set outliers to null, then assign salary bands."""
    return band_salary(null_salary_outliers(annualize_salary(postings)))
