"""Safe casts for string fields in input files: invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, rint, when

from jobloom.functions.dates import parse_date, parse_time
from jobloom.functions.numbers import is_finite, parse_number
from jobloom.functions.text import strip
from jobloom.rules import MISSING_VALUE_TOKENS


def _parse_finite_double(text: Column) -> Column:
    number = parse_number(text)
    return when(is_finite(number), number)


def _parse_integer(text: Column) -> Column:
    number = parse_number(text)
    return when(number == rint(number), number.try_cast("int"))


def _parse_boolean(text: Column) -> Column:
    lower_text = lower(text)
    return when(lower_text.isin("true", "false"), lower_text == "true")


_PARSERS = {
    "double": _parse_finite_double,
    "int": _parse_integer,
    "bigint": lambda text: text.try_cast("bigint"),
    "boolean": _parse_boolean,
    "date": parse_date,
    "timestamp_ntz": parse_time,
}


def typed_field(text: Column, kind: str) -> Column:
    """Cast a field to the Spark type ``kind``. Strings are unchanged, except that missing-value tokens become null."""
    if kind == "string":
        return when(~text.isin(*MISSING_VALUE_TOKENS), text)
    return _PARSERS[kind](strip(text))
