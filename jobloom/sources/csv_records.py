"""Parallel reader for CSV files with a header, of any size, including files with multiline fields.

Spark's built-in reader either splits multiline records or reads a whole file in one task, and loses rows when line
endings are mixed. This reader scans the files once as lines and groups each block of lines into records locally. One
summary row per block determines which blocks start inside quotes, and only records that span blocks are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    size,
    some,
    sort_array,
    struct,
    transform,
    when,
)

from jobloom.operators.joins import join_lookup
from jobloom.operators.timeline import Timeline, numbered
from jobloom.sources.csv_blocks import FRAGMENT_SCHEMA, join_lines
from jobloom.sources.csv_grammar import (
    ends_inside_quotes,
    runs_on,
    split_record,
    stays_inside_quotes,
    unquote,
)
from jobloom.sources.folders import STRICT_RECURSIVE_READ_OPTIONS
from jobloom.sources.workspace import SizedTable, checkpoint, measure, stage

_MAX_RECORD_BYTES = 256 << 20
_EMPTY_LINES = ("", "\r")
_RECORD = ("file_path", "place", "values", "width", "stray", "heading")


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be read without losing or corrupting records."""


@dataclass(frozen=True)
class CsvScan:
    """Result of a CSV scan: the ``header``, the data ``records``, and the record count from the line scan.

    Each record has its string ``values``, a ``file_no`` in path order, and a ``place`` that increases within the file.
    """

    header: list[str]
    records: DataFrame
    scanned: int


def scan_csv(
    spark: SparkSession, path: str, *, max_record_bytes: int = _MAX_RECORD_BYTES
) -> CsvScan:
    """Parse the UTF-8 files under ``path``, which must share the same header, into a materialized table.

    Raises ``MalformedCsvError`` with the file path for a stray or unclosed quote, extra fields, a mismatched header,
    CR-only line endings, UTF-16 or UTF-32 text, or a mismatch between scanned and parsed record counts. A quote that
    stays open for more than ``max_record_bytes`` is treated as stray. A CR at the very end of a file is treated as a
    line ending. Duplicate and empty column names are suffixed with their position.
    """
    fragments = stage(
        _parse_fragments(
            _read_lines(spark, path).mapInArrow(join_lines, FRAGMENT_SCHEMA)
        )
    )
    blocks = checkpoint(_resolve_block_states(fragments))
    records = _records(
        fragments,
        measure(blocks.filter("starts_inside").select("block", "carried")),
        max_record_bytes,
    )
    file_stats = measure(_summarize_files(records, blocks))
    header, scanned_count = file_stats.rows.agg(
        min_by("header", "file_no"), F.sum(col("scanned") - 1)
    ).first()
    _raise_if_malformed(file_stats.rows, _file_error(header or []))
    data_rows = join_lookup(records, file_stats, ["file_path"]).filter(
        "place > header_place"
    )
    data_rows = data_rows.selectExpr(
        "file_no", "place - header_place - 1 AS place", "values"
    )
    return CsvScan(
        _deduplicate_column_names(header or []), data_rows, scanned_count or 0
    )


def read_raw_records(
    spark: SparkSession, path: str, *, max_record_bytes: int = _MAX_RECORD_BYTES
) -> DataFrame:
    """Return each ``record`` under ``path`` as unvalidated text, with ``file_path`` and ``record_no`` (header is 0).

    An unclosed quote merges the rest of its file into one record. Only a record larger than ``max_record_bytes``
    raises ``MalformedCsvError``.
    """
    fragments = stage(_read_lines(spark, path).mapInArrow(join_lines, FRAGMENT_SCHEMA))
    blocks = Timeline.of(_resolve_block_states(fragments), ["file_path"], ["place"])
    blocks = blocks.with_total_before("earlier", col("started")).rows.select(
        "block", "starts_inside", "earlier"
    )
    state = _select_parse_state(col("starts_inside"))
    record_columns = {
        "record_no": col("earlier") + state["started"] - 1,
        "whole": _is_complete_record(state),
    }
    resolved = join_lookup(fragments, blocks, ["block"]).withColumns(record_columns)

    partials = stage(
        resolved.filter("NOT whole").select("file_path", "record_no", "place", "text")
    )
    partials = partials.groupBy("file_path", "record_no")
    _raise_if_malformed(
        partials.agg(_record_size_error(max_record_bytes)), col("size_problem")
    )
    complete = resolved.filter(col("whole") & ~col("text").isin(*_EMPTY_LINES)).select(
        "file_path", "record_no", "text"
    )
    records = complete.union(stage(partials.agg(_concat_fragments())))
    return records.select(
        "file_path", "record_no", _strip_trailing_cr(col("text")).alias("record")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = (
        spark.read.options(**STRICT_RECURSIVE_READ_OPTIONS)
        .text(path, lineSep="\n")
        .select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line_id"),
            make_valid_utf8("value").alias("text"),
        )
    )
    text = col("text")
    return lines.withColumns(
        {"opens": ends_inside_quotes(text), "stays_open": stays_inside_quotes(text)}
    )


def _parse_fragments(pieces: DataFrame) -> DataFrame:
    """Parse each fragment as a record, keeping its text only if it may be needed and the values cannot reproduce it.

    ``plain`` marks a fragment that is a complete record if its block starts outside quotes. ``certain`` marks one that
    is complete in either case.
    """
    is_plain = col("plain")
    pieces = pieces.withColumn("plain", _is_complete_record(col("if_outside")))
    parsed = _parse_records(pieces, is_plain & (col("if_outside.started") == 1))
    parsed = parsed.withColumn(
        "certain", is_plain & _is_complete_record(col("if_inside"))
    )
    return parsed.withColumn(
        "text", when(~col("certain"), nullif("text", array_join("values", ",")))
    )


def _parse_records(texts: DataFrame, is_first_in_block: Column) -> DataFrame:
    """Parse ``text`` into ``values``, a field count ``width`` (0 for an empty line), and a ``stray`` quote flag.

    Only a block's first record can be a header; ``heading`` holds its values and is null for all other records.
    """
    text = col("text")
    parsed_columns = {
        "values": transform("fields", unquote),
        "width": when(text.isin(*_EMPTY_LINES), 0).otherwise(size("fields")),
        "stray": text.contains("\n") & exists("fields", runs_on),
    }
    parsed = (
        texts.withColumn("fields", split_record(_strip_trailing_cr(text)))
        .withColumns(parsed_columns)
        .drop("fields")
    )
    return parsed.withColumn("heading", when(is_first_in_block, col("values")))


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _is_complete_record(state: Column) -> Column:
    return state["record"].eqNullSafe(col("place")) & state["closes"]


def _select_parse_state(starts_inside: Column) -> Column:
    return when(starts_inside, col("if_inside")).otherwise(col("if_outside"))


def _resolve_block_states(pieces: DataFrame) -> DataFrame:
    """Resolve the parse state of each block.

    ``starts_inside`` flags a block that starts inside quotes, ``carried`` is the position of the record continued from
    an earlier block, and ``started`` counts the records that start in the block.
    """
    block_ends = pieces.filter("ends_block").select(
        "file_path", "block", "place", "if_outside", "if_inside"
    )
    opens = ~col("if_outside.closes")
    stays_open = ~col("if_inside.closes")
    flipped = col("flips") % 2 == 1
    starts_inside = coalesce("settled", lit(False)) != flipped
    timeline = (
        Timeline.of(block_ends, ["file_path"], ["place"])
        .with_total_before("flips", (opens & ~stays_open).cast("int"))
        .with_previous("settled", when(opens == stays_open, opens != flipped))
        .with_previous("carried", _select_parse_state(starts_inside)["record"])
    )
    started = _select_parse_state(starts_inside)["started"].alias("started")
    return timeline.rows.select(
        "file_path",
        "block",
        "place",
        starts_inside.alias("starts_inside"),
        "carried",
        started,
    )


def _records(
    pieces: DataFrame, carried: SizedTable, max_record_bytes: int
) -> DataFrame:
    """Return all records, reassembling multi-fragment ones after validating their size and closing quotes."""

    def with_parse_state(df: DataFrame) -> DataFrame:
        return join_lookup(df, carried, ["block"], "left").withColumn(
            "trace", _select_parse_state(isnotnull("carried"))
        )

    # If no block starts inside quotes, ``plain`` fragments are resolved too, and fully resolved row groups are skipped.
    is_resolved = col("certain" if carried.count else "plain")
    ambiguous = with_parse_state(pieces.filter(~is_resolved))
    is_complete = _is_complete_record(col("trace"))
    partials = stage(
        ambiguous.filter(~is_complete).select(
            "file_path",
            coalesce("trace.record", "carried").alias("record"),
            "place",
            coalesce("text", array_join("values", ",")).alias("text"),
            "trace.closes",
            "trace.started",
        )
    ).groupBy("file_path", "record")
    _raise_if_malformed(
        partials.agg(
            some("closes").alias("closes"), _record_size_error(max_record_bytes)
        ),
        when(~col("closes"), "a quote that is never closed").otherwise(
            col("size_problem")
        ),
    )
    record_texts = partials.agg(_concat_fragments(), F.max("started").alias("started"))
    reassembled = _parse_records(record_texts, col("started") == 1).withColumnRenamed(
        "record", "place"
    )

    # Resolved fragments do not need the lookup join, so they bypass it when it would shuffle them.
    candidates = with_parse_state(pieces) if carried.fits_broadcast else ambiguous
    records = (
        candidates.filter(is_complete)
        .select(*_RECORD)
        .union(stage(reassembled.select(*_RECORD)))
    )
    if not carried.fits_broadcast:
        records = records.union(pieces.filter(is_resolved).select(*_RECORD))
    return records.filter("width > 0")


def _record_size_error(max_record_bytes: int) -> Column:
    too_long = F.sum(octet_length("text") + 1) > max_record_bytes
    return when(
        too_long, f"a stray quote, or a record of over {max_record_bytes} bytes"
    ).alias("size_problem")


def _concat_fragments() -> Column:
    return array_join(
        sort_array(collect_list(struct("place", "text")))["text"], "\n"
    ).alias("text")


def _summarize_files(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the header, validation metrics, and ``scanned`` and ``parsed`` counts of each file that has records.

    The few header candidates are grouped separately, so a single pass finds them without reading all values.
    """
    heading_stats = records.groupBy("file_path", "heading").agg(
        count("*").alias("parsed"),
        F.min("place").alias("place"),
        F.max("width").alias("width"),
        some("stray").alias("stray"),
    )
    parsed_stats = heading_stats.groupBy("file_path").agg(
        F.sum("parsed").alias("parsed"),
        F.min("place").alias("header_place"),
        F.max("width").alias("widest"),
        some("stray").alias("has_stray"),
        min_by("heading", "place").alias("header"),
    )
    scanned_counts = (
        blocks.groupBy("file_path")
        .agg(F.sum("started").alias("scanned"))
        .filter("scanned > 0")
    )
    file_stats = scanned_counts.join(parsed_stats, "file_path", "full")
    return numbered(
        file_stats.fillna(0, ["scanned", "parsed"]), ["file_path"], "file_no"
    )


def _file_error(header: Sequence[str]) -> Column:
    count_mismatch_message = format_string(
        "%d records, of which %d were parsed", "scanned", "parsed"
    )
    return (
        when(
            exists("header", lambda name: name.contains("\0")),
            "UTF-16 or UTF-32 text, or is not text at all",
        )
        .when(col("has_stray"), "a stray quote that runs on into a later record")
        .when(col("scanned") != col("parsed"), count_mismatch_message)
        .when(
            exists("header", lambda name: name.rlike(r"\r(?!\n)")),
            "lines that end with a carriage return alone",
        )
        .when(
            col("widest") > size("header"), "a record with more fields than the header"
        )
        .when(col("header") != lit(list(header)), "another header than the first file")
    )


def _raise_if_malformed(rows: DataFrame, problem: Column) -> None:
    error = (
        rows.select("file_path", problem.alias("problem"))
        .dropna()
        .orderBy("file_path", "problem")
        .first()
    )
    if error:
        raise MalformedCsvError(
            f"{error.file_path} has {error.problem}; mend it, or load the folder as a delivery"
        )


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names = []
    for position, name in enumerate(header):
        while not name or name.lower() in map(str.lower, names):
            name = f"{name or '_c'}{position}"
        names.append(name)
    return names
