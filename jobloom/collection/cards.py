"""Convert scraped job cards to raw postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from jobloom.functions.pay import annual_pay
from jobloom.functions.text import map_lookup, squash
from jobloom.operators.projection import with_computed
from jobloom.rules import PAY_PERIODS_PER_YEAR
from jobloom.schemas import RAW_COLUMNS

# These patterns match lower-cased salary text with whitespace removed, e.g. "$90,000-$110,000ayear" or "upto$130k".
_AMOUNT = r"\$([0-9][0-9,]*(?:\.[0-9]+)?k?)"
_DASH = "[-\N{EN DASH}]"
_PAY_PATTERN = rf"\A(?:(from|upto)(?!.*{_DASH}))?{_AMOUNT}(?:{_DASH}{_AMOUNT})?(?:(?:a(?!h)|an(?=h))(year|month|week|hour))?\z"
_PAY_PATTERN_GROUPS = ("bound", "first", "second", "period")


def with_annual_pay(cards: DataFrame) -> DataFrame:
    """Parse ``salary_raw`` into annual ``salary_min``, ``salary_max`` and ``salary_midpoint`` columns.

    "From" leaves the maximum null and "up to" leaves the minimum null. Non-dollar amounts and unrecognised text
    yield nulls.
    """
    pay_fields = [
        regexp_extract("_pay", _PAY_PATTERN, group).alias(name)
        for group, name in enumerate(_PAY_PATTERN_GROUPS, 1)
    ]
    parsed = with_computed(
        cards.withColumn("_pay", squash("salary_raw")), _pay=struct(*pay_fields)
    )
    first, second = (
        _annualize_amount(col(f"_pay.{name}"), col("_pay.period"))
        for name in ("first", "second")
    )
    return parsed.withColumns(
        {
            "salary_min": when(col("_pay.bound") != "upto", least(first, second)),
            "salary_max": when(col("_pay.bound") != "from", greatest(first, second)),
            "salary_midpoint": coalesce((first + second) / 2, first),
        }
    ).drop("_pay")


def as_raw_postings(cards: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform cards to the raw posting schema, filling missing columns with null."""
    raw_columns = [
        (col(name) if name in cards.columns else lit(None)).cast(dtype).alias(name)
        for name, dtype in RAW_COLUMNS.items()
    ]
    return cards.select(*extra_columns, *raw_columns)


def _annualize_amount(amount_text: Column, period: Column) -> Column:
    multiplier = when(amount_text.endswith("k"), 1000).otherwise(1)
    amount = translate(amount_text, ",k", "").try_cast("double") * multiplier
    return coalesce(
        amount * map_lookup(period, PAY_PERIODS_PER_YEAR, "int"), annual_pay(amount)
    )
