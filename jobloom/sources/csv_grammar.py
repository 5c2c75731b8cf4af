"""The CSV grammar shared by stored files and files delivered as text.

Records end with LF or CRLF, in any mix, and a lone CR is literal text. A quote is special only at the start of a
field; inside a quoted field, commas and line breaks are literal and quotes are escaped by doubling. Possessive
quantifiers keep all matching linear-time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_PREFIX_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+'
_FIELD_PATTERN = f"{_QUOTED_PREFIX_PATTERN}[^,]*+"
_FILE_FIELD_PATTERN = rf"{_QUOTED_PREFIX_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"


def split_csv_records(content: Column) -> Column:
    """Split a file's content into raw records, skipping empty lines."""
    return regexp_extract_all(
        content,
        lit(rf"(?!\r?\n|\z){_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+"),
        0,
    )


def split_record(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Return a field's unquoted value. Text after the closing quote is kept; only that case needs a regex."""
    escaped_quote, quote = lit('""'), lit('"')
    inner = substring(field, 2, length(field) - 2)
    is_fully_quoted = field.endswith(quote) & ~replace(inner, escaped_quote).contains(
        quote
    )
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return (
        when(~field.startswith(quote), field)
        .when(is_fully_quoted, replace(inner, escaped_quote, quote))
        .otherwise(concat(replace(quoted, escaped_quote, quote), suffix))
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether text that starts at a field boundary ends inside a quoted field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def stays_inside_quotes(line: Column) -> Column:
    """Return whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))


def runs_on(field: Column) -> Column:
    """Return whether a field is multiline with text after its closing quote, which indicates a stray opening quote."""
    return field.contains("\n") & field.rlike(rf'(?s)\A"{_QUOTED_CONTENT_PATTERN}".')
