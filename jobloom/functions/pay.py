"""Salary expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from jobloom.functions.numbers import parse_number
from jobloom.functions.text import strip
from jobloom.rules import HOURLY_PAY_THRESHOLD, PAY_PERIODS_PER_YEAR, SALARY_BANDS


def parse_salary_amount(salary: Column) -> Column:
    """Parse a raw salary field as a plain number, or return null."""
    return parse_number(strip(salary.cast("string")))


def annual_pay(
    amount: Column, hourly_threshold: float = HOURLY_PAY_THRESHOLD
) -> Column:
    """Annualize an amount with no pay period, treating values below ``hourly_threshold`` as hourly rates."""
    return when(
        amount < hourly_threshold, amount * PAY_PERIODS_PER_YEAR["hour"]
    ).otherwise(amount)


def salary_band(salary: Column, bands: Mapping[str, float] = SALARY_BANDS) -> Column:
    """Return the label of the first band whose inclusive upper bound covers a positive salary, otherwise null."""
    band = when(salary <= 0, lit(None))
    for label, upper_bound in bands.items():
        band = band.when(salary <= upper_bound, label)
    return band
