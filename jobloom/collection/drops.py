"""Parse CSV files delivered by other collectors (file drops), each with its own header.

Spark's CSV reader applies one header to all files and cannot number their records. A drops table holds one row per
file, with the content in ``body``, and is parsed with regular expressions in the JVM without a shuffle. Files read
from a folder can be any size: they are scanned in input splits, and each record is joined to its file's column layout.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count,
    element_at,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    sha2,
    size,
    sort_array,
    substr,
    transform,
    unhex,
    when,
)

from jobloom.functions.fields import typed_field
from jobloom.functions.text import string_array
from jobloom.operators.joins import join_lookup
from jobloom.operators.projection import with_computed
from jobloom.operators.timeline import numbered
from jobloom.schemas import RAW_COLUMNS, REQUIRED_COLUMNS
from jobloom.sources.csv_grammar import (
    ends_inside_quotes,
    split_csv_records,
    split_record,
    unquote,
)
from jobloom.sources.csv_records import read_raw_records
from jobloom.sources.folders import list_files_recursive, list_numbered_files
from jobloom.sources.postings import SEQS_PER_FILE
from jobloom.sources.workspace import checkpoint

LOADED_RECORD_COLUMNS = {"file_id": "bigint", "record_no": "int", **RAW_COLUMNS}
MALFORMED_RECORD_COLUMNS = {
    "file_id": "bigint",
    "record_no": "int",
    "problem": "string",
    "record": "string",
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a folder's UTF-8 files into a drops table, numbering ``file_id`` from 1 in path order.

    Each file must fit in a single row; ``read_folder_records`` has no such limit.
    """
    files = list_files_recursive(spark, path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
    numbered_files = join_lookup(files, list_numbered_files(spark, path), ["file_path"])
    return numbered_files.select(
        (col("file_no") + 1).alias("file_id"), "file_name", "delivered_at", "body"
    )


def split_records(csv_files: DataFrame) -> DataFrame:
    """Return one row per data record, with its typed raw columns or, if malformed, its ``problem`` and raw text.

    Columns are matched by header name. Persist the result if both valid and malformed rows are needed, so that each
    file is parsed only once.
    """
    files = _split_header_and_records(csv_files).select(
        "file_id", *_layout(), "records"
    )
    records = files.select(
        "file_id", "width", "places", posexplode("records").alias("position", "record")
    )
    return _parse_records(records.withColumn("record_no", col("position") + 1))


def read_folder_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse the files under a folder like ``split_records`` and add ``seq``. Multiple tasks may read one file.

    ``file_id`` is numbered from 1 in path order. A CR at the very end of a file is treated as a line ending.
    """
    raw_records = read_raw_records(spark, path)
    headers = raw_records.filter("record_no = 0").select(
        "file_path", _parse_header(col("record")).alias("header")
    )
    files = headers.join(list_numbered_files(spark, path), "file_path")
    files = files.select("file_path", (col("file_no") + 1).alias("file_id"), *_layout())
    records = _parse_records(
        join_lookup(raw_records.filter("record_no > 0"), files, ["file_path"])
    )
    return records.withColumn("seq", _record_seq(col("file_id") - 1))


def with_ingestion_seq(records: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Add ``seq``, a sequence number ordered by ``file_id`` and then ``record_no``."""
    file_numbers = numbered(csv_files.select("file_id"), ["file_id"], "file_no")
    return (
        join_lookup(records, file_numbers, ["file_id"])
        .withColumn("seq", _record_seq(col("file_no")))
        .drop("file_no")
    )


def select_valid_records(records: DataFrame) -> DataFrame:
    """Return the well-formed rows from ``split_records`` in the raw schema."""
    return records.filter(isnull("problem")).drop("problem", "record")


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed rows from ``split_records`` with their original text."""
    return records.filter(isnotnull("problem")).select(*MALFORMED_RECORD_COLUMNS)


def body_digest() -> Column:
    """Return the SHA-256 hash of ``body``, used to detect duplicate files without shuffling their content."""
    return unhex(sha2("body", 256)).alias("digest")


def validate_csv_files(csv_files: DataFrame) -> DataFrame:
    """Report each file's missing and unknown columns, malformed and short record counts, and duplicate status."""
    expected_columns = string_array(RAW_COLUMNS)
    header_width = size("header")
    missing_columns = array_except(expected_columns, "header")

    def classify_record(fields: Column) -> Column:
        return when(_record_error(fields, header_width).isNotNull(), "malformed").when(
            size(fields) < header_width, "short"
        )

    def count_records(status: str) -> Column:
        return size(
            F.filter("conditions", lambda record_status: record_status == status)
        ).cast("bigint")

    file_status = (
        when(size("conditions") == 0, "empty")
        .when(
            arrays_overlap(missing_columns, string_array(REQUIRED_COLUMNS)),
            "not_cleanable",
        )
        .otherwise("ok")
    )
    files = _split_header_and_records(csv_files.select("*", body_digest()))
    files = checkpoint(
        with_computed(
            files,
            conditions=transform(transform("records", split_record), classify_record),
        ).select(
            "file_id",
            sort_array(missing_columns).alias("missing_columns"),
            sort_array(array_except("header", expected_columns)).alias(
                "unknown_columns"
            ),
            size("conditions").cast("bigint").alias("records"),
            count_records("malformed").alias("malformed_records"),
            count_records("short").alias("short_records"),
            file_status.alias("verdict"),
            "digest",
        )
    )
    digest_counts = files.groupBy("digest").agg(
        F.min("file_id").alias("copy_of"), count("*").alias("times")
    )
    flagged_files = join_lookup(
        files, digest_counts.filter("times > 1").drop("times"), ["digest"], "left"
    )
    return flagged_files.withColumn("copy_of", nullif("copy_of", "file_id")).drop(
        "digest"
    )


def _split_header_and_records(csv_files: DataFrame) -> DataFrame:
    """Replace ``body`` with ``header`` (the column names) and ``records`` (the raw text of each data record)."""
    body = when(
        col("body").startswith(_BYTE_ORDER_MARK), substr("body", lit(2))
    ).otherwise(col("body"))
    with_lines = with_computed(csv_files, lines=split_csv_records(body)).drop("body")
    header = coalesce(_parse_header(get("lines", 0)), array())
    return with_computed(
        with_lines, header=header, records=F.slice("lines", 2, size("lines"))
    ).drop("lines")


def _parse_header(header: Column) -> Column:
    return transform(split_record(header), unquote)


def _layout() -> tuple[Column, Column]:
    """Return the field count of ``header`` (``width``) and each raw column's index in it (``places``, -1 if missing)."""
    column_indices = transform(
        string_array(RAW_COLUMNS),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    return size("header").alias("width"), column_indices.alias("places")


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into the output schema of ``split_records``, using its file's ``_layout`` columns."""
    with_fields = with_computed(records, fields=split_record(col("record")))
    validated = with_computed(
        with_fields, problem=_record_error(col("fields"), col("width"))
    )
    field_values = transform(
        "places", lambda position: unquote(get("fields", position))
    )
    typed_columns = [
        typed_field(get("texts", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(RAW_COLUMNS.items())
    ]
    return with_computed(validated, texts=when(isnull("problem"), field_values)).select(
        "file_id",
        col("record_no").cast("int"),
        "problem",
        when(isnotnull("problem"), col("record")).alias("record"),
        *typed_columns,
    )


def _record_seq(file_no: Column) -> Column:
    return file_no * SEQS_PER_FILE + col("record_no")


def _record_error(fields: Column, header_width: Column) -> Column:
    has_unclosed_quote = ends_inside_quotes(element_at(fields, -1))
    return when(has_unclosed_quote, "unclosed_quote").when(
        size(fields) > header_width, "surplus_fields"
    )
