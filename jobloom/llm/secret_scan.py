"""Secret detection and redaction using only DataFrame functions, with no shuffle.

Three regex patterns detect secrets with a recognisable format. Any other long token of key characters goes through
the randomness tests, with the false discovery rate controlled per document and encoding.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    ceil,
    col,
    concat,
    decode,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from jobloom.llm.corpus import text_or_empty
from jobloom.llm.randomness import (
    run_randomness_tests,
    benjamini_hochberg_threshold,
    text_p_value,
)

# Kind -> (regex that captures the secret, minimum secret length). Spans with the same start are sorted in this order.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"

_SECRET_KINDS = [*PATTERNS, RANDOM_KIND]
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def scan_secrets(docs: DataFrame, **options: float) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row, passing ``options`` to ``find_secret_spans``.

    Null or empty text yields an empty list. Rows are scanned independently, so duplicate rows and null ids are safe.
    """
    return docs.select(
        "doc_id", find_secret_spans(text_or_empty(), **options).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, *, mask: str = "[SECRET]", **options: float
) -> DataFrame:
    """Return ``docs`` with the secrets in ``text`` replaced by ``mask``. Overlapping secrets share a single mask.

    If an ``n_chars`` column exists, it is recomputed for redacted rows. Other rows, including null texts, are unchanged.
    """
    scanned_df = docs.select(
        struct("*").alias("row"),
        find_secret_spans(text_or_empty(), **options).alias("secrets"),
    )
    masked_text = when(
        size("secrets") > 0,
        _mask_spans(col("row.text").cast("string"), col("secrets"), mask),
    )
    redacted_row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField("n_chars", length("masked"))
    output_row = when(col("masked").isNotNull(), redacted_row).otherwise(col("row"))
    return (
        scanned_df.select("row", masked_text.alias("masked"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def find_secret_spans(
    text: Column,
    *,
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in a text as structs of ``kind``, ``start`` and ``end``, sorted by start and then by kind.

    Positions are 0-based code point offsets, and ``end`` is exclusive. A span covers only the secret; with
    ``whole_matches`` it starts at the name the secret is assigned to. Each of the ``PATTERNS`` yields its leftmost
    non-overlapping matches, so spans of different kinds may overlap. The kind ``random`` marks tokens of at least
    ``min_length`` key characters that pass the randomness tests, unless a pattern already matched the same span.
    """
    if min_length < 2:
        raise ValueError("the randomness tests need at least two characters")
    start_field = "match_start" if whole_matches else "start"
    spans_by_kind = [
        _label_spans(_find_regex_matches(text, pattern, min_len), kind, start_field)
        for kind, (pattern, min_len) in PATTERNS.items()
    ]
    random_spans = _find_random_strings(text, min_length, false_discovery_rate)

    def append_random_spans(regex_spans: Column) -> Column:
        return concat(
            regex_spans,
            _label_spans(
                array_except(
                    _extract_span_bounds(random_spans),
                    _extract_span_bounds(regex_spans),
                ),
                RANDOM_KIND,
            ),
        )

    def format_span(span: Column) -> Column:
        kind = lit(_SECRET_KINDS)[span["rank"]]
        return struct(
            kind.alias("kind"), span["shown"].alias("start"), span["end"].alias("end")
        )

    return transform(
        sort_array(_bind_once(concat(*spans_by_kind), append_random_spans)), format_span
    )


def _find_random_strings(
    text: Column, min_length: int, false_discovery_rate: float
) -> Column:
    """Return the tokens of key characters that are significant after Benjamini-Hochberg correction per encoding.

    Digit-only and uppercase strings are tested separately from paths, so a text with many paths cannot hide them.
    """
    tokens = _find_regex_matches(
        text, rf"([A-Za-z0-9+/_-]{{{min_length},}}={{0,2}})", min_length
    )

    def add_test_result(token: Column, scores: Column) -> Column:
        return token.withField("encoding", scores["encoding"]).withField(
            "p", text_p_value(scores)
        )

    def score_candidates(candidates: Column) -> Column:
        return zip_with(
            candidates, run_randomness_tests(candidates["value"]), add_test_result
        )

    def group_by_encoding(candidates: Column) -> Column:
        encodings = array_distinct(candidates["encoding"])
        return transform(
            encodings,
            lambda encoding: F.filter(
                candidates, lambda token: token["encoding"] == encoding
            ),
        )

    def filter_significant(candidates: Column) -> Column:
        threshold = _bind_once(
            candidates["p"],
            lambda p_values: benjamini_hochberg_threshold(
                p_values, false_discovery_rate
            ),
        )
        return _bind_once(
            threshold,
            lambda max_p: F.filter(candidates, lambda token: token["p"] <= max_p),
        )

    return flatten(
        transform(
            _bind_once(_bind_once(tokens, score_candidates), group_by_encoding),
            filter_significant,
        )
    )


def _find_regex_matches(text: Column, pattern: str, min_length: int) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each match's trailing capture group, plus the ``match_start``.

    Captures shorter than ``min_length`` are dropped. Spark's regex functions do not return match positions, so these
    are computed as a prefix sum over the lengths of the matches and the gaps between them.
    """

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(full_matches))
        matches = zip_with(
            full_matches, regexp_extract_all(text, lit(pattern), 1), build_match
        )
        lengths = zip_with(
            gaps, full_matches, lambda gap, full_match: length(gap) + length(full_match)
        )
        spans = zip_with(
            matches, _prefix_scan(lengths, lambda left, right: left + right), build_span
        )
        return when(size(full_matches) > 0, spans).otherwise(array())

    def build_match(full_match: Column, value: Column) -> Column:
        return struct(full_match.alias("whole"), value.alias("value"))

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            match["value"].alias("value"),
            (end - length(match["value"])).alias("start"),
            end.alias("end"),
            (end - length(match["whole"])).alias("match_start"),
        )

    spans = _bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)
    return F.filter(spans, lambda span: span["end"] - span["start"] >= min_length)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace sorted spans with ``mask``. UTF-32 is fixed-width, so slicing needs no scan from the start of the text."""

    def apply_mask(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(previous_end: Column, span: Column) -> Column:
            start = greatest(previous_end, lit(0))
            tail = slice_text(start, shiftright(length(utf32_bytes), 2))
            gap_with_mask = concat(slice_text(start, span["start"]), lit(mask))
            return when(span.isNull(), tail).when(
                span["start"] > previous_end, gap_with_mask
            )

        previous_ends = array_prepend(_prefix_scan(spans["end"], greatest), -1)
        return array_join(zip_with(previous_ends, spans, build_segment), "")

    return _bind_once(encode(text, "UTF-32"), apply_mask)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, index: combine(value, zeroifnull(get(acc, index - stride))),
        )

    return _bind_once(
        values,
        lambda items: aggregate(
            sequence(lit(0), ceil(log2(size(items)))), items, scan_step
        ),
    )


def _extract_span_bounds(spans: Column) -> Column:
    return transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )


def _label_spans(spans: Column, kind: str, start_field: str = "start") -> Column:
    """Tag spans with their kind, as structs that sort by ``start_field`` and then by kind."""

    def label_span(span: Column) -> Column:
        rank = lit(_SECRET_KINDS.index(kind)).alias("rank")
        return struct(
            span[start_field].alias("shown"),
            rank,
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return transform(spans, label_span)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]
