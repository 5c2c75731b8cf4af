"""Unicode-aware text expressions."""

import json
import zlib
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    from_json,
    get,
    initcap,
    lit,
    lower,
    nullif,
    overlay,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_element_at,
    upper,
    when,
)

from jobloom.rules import PLACEHOLDERS

# Every code point with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        (
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)
# Stored text can also be padded with the ASCII file, group, record and unit separators.
PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"
WORD_CHARACTERS = r"\p{L}\p{Nd}"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_ENTRIES_PER_MAP = 64


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def tidy(text: Column | str, padding: str = PADDING) -> Column:
    """Trim padding characters and convert placeholders such as ``nan`` to null."""
    return reduce(nullif, map(lit, PLACEHOLDERS), btrim(text, lit(padding)))


def squash(text: Column | str) -> Column:
    """Lowercase a string and remove all whitespace, so that comparisons tolerate missing spaces between words."""
    return regexp_replace(lower(text), r"\p{IsWhite_Space}+", "")


def words(text: Column | str) -> Column:
    """Tokenize a string into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(f"[{WORD_CHARACTERS}]+"), 0)


def title_case(lower_text: Column) -> Column:
    """Capitalize each cased letter that is not preceded by another: ``node.js`` becomes ``Node.Js``.

    Spark's ``initcap`` starts a new word only after a space, so it is sufficient only for ASCII letters and spaces.
    """
    tokens = regexp_extract_all(
        lower_text, lit(f"[{_CASED}]+[^{_CASED}]*|[^{_CASED}]+"), 0
    )
    capitalized = transform(
        tokens, lambda token: overlay(token, initcap(upper(token.substr(1, 1))), 1, 1)
    )
    return when(lower_text.rlike("[^a-z ]"), array_join(capitalized, "")).otherwise(
        initcap(lower_text)
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a constant string array, sent to Spark as a single literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def map_lookup(
    key: Column, mapping: Mapping[str, str | int], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a constant mapping, returning null if it is missing.

    Spark map lookups are linear scans, so a large mapping is split into small hash buckets by the key's CRC32.
    """
    buckets = [{} for _ in range(len(mapping) // _ENTRIES_PER_MAP + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_id = (crc32(key) % len(buckets)).cast("int") if len(buckets) > 1 else lit(0)
    return try_element_at(
        get(
            from_json(lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"),
            bucket_id,
        ),
        key,
    )
