"""Read and write CSV datasets with a header: a single file, or a directory of part files with the same header."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, get, to_json, when

from jobloom.functions.text import column
from jobloom.sources.csv_records import CsvScan, scan_csv
from jobloom.sources.files import Location

# Use RFC 4180 quoting and preserve whitespace. Spark's defaults escape with backslashes, trim, and drop NUL characters.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Other readers cannot split a file that has quoted line breaks, so cap the size of each part file.
_RECORDS_PER_FILE = 250_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Create or overwrite a CSV dataset. Arrays are written as JSON; nulls and empty strings as empty fields."""
    fields = [
        to_json(column(name)).alias(name) if kind.startswith("array") else column(name)
        for name, kind in rows.dtypes
    ]
    Location(rows.sparkSession, path).require_replaceable()
    rows.select(fields).write.mode("overwrite").options(
        **_CSV_OPTIONS,
        emptyValue="",
        lineSep="\n",
        dateFormat="yyyy-MM-dd",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path)


def write_csv_if_nonempty(rows: DataFrame, path: str) -> bool:
    """Write a CSV dataset if there are any rows, and return whether there were.

    Empty input creates nothing, but it truncates an existing dataset so that stale data isn't mistaken for this
    run's output.
    """
    has_rows = not rows.isEmpty()
    if has_rows or Location(rows.sparkSession, path).names():
        write_csv(rows, path)
    return has_rows


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a dataset in the ``write_csv`` format. Columns are cast by header name; undeclared ones remain strings.

    Raises ``MalformedCsvError`` if a file cannot be parsed completely.
    """
    scan = scan_csv(spark, path)
    return scan.records.select(cast_csv_columns(scan, column_types, _deserialize_field))


def cast_csv_columns(
    scan: CsvScan,
    column_types: Mapping[str, str],
    parse: Callable[[Column, str], Column],
) -> list[Column]:
    """Return one column per header name, converted to its declared type by ``parse``. Missing fields are null."""
    return [
        parse(get("values", position), column_types.get(name, "string")).alias(name)
        for position, name in enumerate(scan.header)
    ]


def _deserialize_field(field: Column, kind: str) -> Column:
    text = when(field != "", field)
    return from_json(text, kind) if kind.startswith("array") else text.try_cast(kind)
