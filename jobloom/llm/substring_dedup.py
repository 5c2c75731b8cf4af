"""Substring deduplication by seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) assigns each window an *anchor*: its word n-gram with the
   lowest hash. Identical windows have the same anchor at the same offset, and adjacent windows usually share one.
2. An anchor that occurs more than once is a *seed*. Each later occurrence is joined only to the first, so the number
   of pairs is linear rather than quadratic in the number of copies. Only the words around a seed are shuffled.
3. Each match is extended word by word in both directions, and is kept if it is at least one window long.
4. A window not covered by the match differs from the first occurrence but may equal another one, which is then also
   uncovered. These few windows are compared with each other by a 128-bit hash, so no duplicate is missed.
5. Overlapping or adjacent matches are merged into maximal duplicate spans.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    md5,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from jobloom.llm.arrays import (
    binary_array,
    flat_map_texts,
    list_array,
    list_sizes,
    counts_to_offsets,
    counts_to_parent_indices,
    make_text_udf,
    concat_ranges,
    struct_array,
)
from jobloom.llm.corpus import KEY_COLUMNS, KeyedTexts
from jobloom.llm.words import Words, hash_windows, split_words
from jobloom.operators.joins import find_hot_keys, join_salted
from jobloom.sources.workspace import eager_shuffle_cleanup, stage

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_LOCATION_SCHEMA = "doc bigint, variant bigint, position int"


class _WinnowingSizes(NamedTuple):
    window: int
    anchor: int


class _Anchors(NamedTuple):
    """Each anchor's hash, text index and first word index, and the word range of the windows that selected it."""

    hashes: np.ndarray
    owners: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, *, window_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word in a window of ``window_words`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Earlier means under a smaller ``doc_id`` or
    at a lower position in the same text. Windows are taken from the original input. ``anchor_words`` affects only cost.

    Returns, per input row: ``doc_id``; ``text``, with duplicate spans and their trailing whitespace removed;
    ``n_words``; ``n_removed``; and ``repeats``, the removed spans as 0-based word positions with ``end`` exclusive.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by their hash, and null ids sort last.
    """
    if not 1 <= anchor_words <= window_words:
        raise ValueError("anchor_words must be from 1 to window_words")
    texts = KeyedTexts(docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        extended_df = stage(
            _extend_seeds(
                _build_seed_pairs(texts, _WinnowingSizes(window_words, anchor_words)),
                window_words,
            )
        )
        matches_df = extended_df.filter(
            col("end") - col("start") >= window_words
        ).select(*KEY_COLUMNS, "start", "end")
        repeats_df = _merge_overlapping_matches(
            matches_df.unionByName(_match_uncovered_windows(extended_df, window_words)),
            texts.key,
        )
    annotated_df = texts.attach(texts.rows, repeats_df, "left")
    deduplicated = make_text_udf(_cut, "text string, n_words bigint, n_removed bigint")(
        "text", "repeats"
    )
    result_df = annotated_df.select(
        "doc_id",
        deduplicated.alias("cut"),
        coalesce("repeats", array()).alias("repeats"),
    )
    return result_df.select("doc_id", "cut.*", "repeats")


def _build_seed_pairs(texts: KeyedTexts, sizes: _WinnowingSizes) -> DataFrame:
    """Join the excerpt around each later occurrence of an anchor to the excerpt around its first occurrence."""
    anchors_df = flat_map_texts(
        texts.rows.drop("doc_id"),
        partial(_extract_anchors, sizes=sizes),
        f"anchor bigint, {_LOCATION_SCHEMA}",
    )
    duplicate_anchors_df = stage(
        anchors_df.groupBy("anchor").count().filter("count > 1")
    )
    hot_keys = find_hot_keys(duplicate_anchors_df, ["anchor"], weight="count")
    seeds_df = stage(
        join_salted(anchors_df, duplicate_anchors_df, ["anchor"], hot_keys, "left_semi")
    )
    first_occurrences_df = seeds_df.groupBy("anchor").agg(
        F.min(struct(*KEY_COLUMNS, col("position").alias("origin"))).alias("first")
    )
    seed_positions_df = (
        seeds_df.drop("anchor")
        .unionByName(first_occurrences_df.select("first.*"), allowMissingColumns=True)
        .groupBy(*texts.key)
        .agg(
            collect_list("origin").alias("origins"),
            collect_set("position").alias("positions"),
        )
        .select(
            *texts.key, "origins", array_except("positions", "origins").alias("echoes")
        )
    )
    seeded_texts_df = texts.attach(texts.rows, seed_positions_df, "inner")

    def build_excerpts(positions: str) -> DataFrame:
        input_df = seeded_texts_df.select(*KEY_COLUMNS, "origins", "echoes", "text")
        schema = (
            f"anchor bigint, {_LOCATION_SCHEMA}, lead int, size int, excerpt string"
        )
        return flat_map_texts(
            input_df,
            partial(_extract_excerpts, positions=positions, sizes=sizes),
            schema,
        )

    first_excerpts_df = build_excerpts("origins").selectExpr(
        "anchor", "lead AS first_lead", "excerpt AS first_excerpt"
    )
    return join_salted(
        build_excerpts("echoes"), first_excerpts_df, ["anchor"], hot_keys
    )


def _extend_seeds(pairs_df: DataFrame, window_words: int) -> DataFrame:
    """Extend each seed in both directions into a match from ``start`` to ``end``, and list the uncovered windows.

    An excerpt has ``size`` words, of which ``lead`` precede the anchor. Most pairs are identical and need no splitting.
    """
    excerpts_differ = col("excerpt") != col("first_excerpt")
    anchor_offset = col("lead")
    split_df = pairs_df.withColumns(
        {
            "words": when(excerpts_differ, split("excerpt", " ")),
            "first_words": when(excerpts_differ, split("first_excerpt", " ")),
        }
    )
    sides = [("words", anchor_offset), ("first_words", col("first_lead"))]
    left_length = _common_prefix_length(
        *(reverse(F.slice(words, 1, offset)) for words, offset in sides)
    )
    right_length = _common_prefix_length(
        *(F.slice(words, offset + 1, window_words) for words, offset in sides)
    )
    extended_df = split_df.withColumns(
        {
            "low": when(excerpts_differ, anchor_offset - left_length).otherwise(0),
            "high": when(excerpts_differ, anchor_offset + right_length).otherwise(
                col("size")
            ),
            "base": col("position") - anchor_offset,
        }
    )
    base = col("base")
    low = col("low")
    high = col("high")

    def hash_window(start: Column) -> Column:
        digest = unhex(md5(array_join(F.slice("words", start + 1, window_words), " ")))
        return struct((base + start).alias("start"), digest.alias("digest"))

    uncovered_starts = F.filter(
        sequence(lit(0), col("size") - window_words),
        lambda start: (start < low) | (start + window_words > high),
    )
    uncovered_windows = when(excerpts_differ, transform(uncovered_starts, hash_window))
    return extended_df.select(
        *KEY_COLUMNS,
        (base + low).alias("start"),
        (base + high).alias("end"),
        uncovered_windows.alias("leftovers"),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading words that two arrays have in common."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _match_uncovered_windows(extended_df: DataFrame, window_words: int) -> DataFrame:
    windows_df = extended_df.select(*KEY_COLUMNS, inline("leftovers"))
    location = struct(*KEY_COLUMNS, "start")
    counts_df = windows_df.groupBy("digest").agg(
        F.min(location).alias("first"), count("*").alias("count")
    )
    duplicates_df = stage(counts_df.filter("count > 1"))
    hot_keys = find_hot_keys(duplicates_df, ["digest"], weight="count")
    later_occurrences_df = join_salted(
        windows_df, duplicates_df, ["digest"], hot_keys
    ).filter(location > col("first"))
    return later_occurrences_df.select(
        *KEY_COLUMNS, "start", (col("start") + window_words).alias("end")
    )


def _merge_overlapping_matches(
    matches_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge overlapping or adjacent matches into a sorted ``repeats`` array per document."""
    window_spec = Window.partitionBy(*key_columns).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = matches_df.withColumn("opens", col("start") > previous_max_end)
    labelled_df = flagged_df.withColumn("chain", count_if("opens").over(window_spec))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans_df = labelled_df.groupBy(*key_columns, "chain").agg(span.alias("span"))
    return spans_df.groupBy(*key_columns).agg(
        sort_array(collect_list("span")).alias("repeats")
    )


def _winnow(words: Words, sizes: _WinnowingSizes) -> _Anchors:
    hashes = hash_windows(words.hashes(), sizes.anchor)
    # Pack the position into the low bits, so a window's minimum identifies its leftmost lowest hash.
    min_hashes = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = sizes.window - sizes.anchor + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    window_starts = words.window_starts(sizes.window)
    window_anchors = (min_hashes[window_starts] & _POSITION_MASK).astype(np.int64)
    run_bounds = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
    anchor_positions = window_anchors[run_bounds[:-1]]
    text_indices = np.searchsorted(words.offsets, anchor_positions, "right") - 1
    ends = window_starts[run_bounds[1:] - 1] + sizes.window
    return _Anchors(
        hashes[anchor_positions].view(np.int64),
        text_indices,
        anchor_positions,
        window_starts[run_bounds[:-1]],
        ends,
    )


def _build_anchor_columns(
    batch: pa.RecordBatch, words: Words, anchors: _Anchors
) -> dict:
    positions = (anchors.words - words.offsets[anchors.owners]).astype(np.int32)
    return {
        "anchor": anchors.hashes,
        **{name: batch[name].take(anchors.owners) for name in KEY_COLUMNS},
        "position": positions,
    }


def _extract_anchors(batch: pa.RecordBatch, sizes: _WinnowingSizes) -> pa.RecordBatch:
    words = split_words(batch["text"])
    return pa.record_batch(_build_anchor_columns(batch, words, _winnow(words, sizes)))


def _extract_excerpts(
    batch: pa.RecordBatch, positions: str, sizes: _WinnowingSizes
) -> pa.RecordBatch:
    """Return the anchors listed in the ``positions`` column, each with the words of the windows that selected it."""
    batch = batch.filter(list_sizes(batch[positions]) > 0)
    words = split_words(batch["text"])
    anchors = _winnow(words, sizes)
    seed_positions = (
        np.repeat(words.offsets[:-1], list_sizes(batch[positions]))
        + batch[positions].flatten().to_numpy()
    )
    anchor_indices = np.searchsorted(anchors.words, np.sort(seed_positions))
    seeds = _Anchors(*(field[anchor_indices] for field in anchors))
    lengths = seeds.ends - seeds.starts
    excerpts = pc.binary_join(
        list_array(
            words.strings().take(concat_ranges(seeds.starts, lengths)),
            counts_to_offsets(lengths),
        ),
        " ",
    )
    length_columns = {
        "lead": np.int32(seeds.words - seeds.starts),
        "size": np.int32(lengths),
    }
    return pa.record_batch(
        {
            **_build_anchor_columns(batch, words, seeds),
            **length_columns,
            "excerpt": excerpts,
        }
    )


def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = split_words(texts)
    spans = repeats.flatten()
    span_counts = list_sizes(repeats)
    text_indices = counts_to_parent_indices(span_counts)
    span_offsets = counts_to_offsets(span_counts)
    span_starts, span_ends = (
        words.offsets[text_indices] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    byte_offsets = np.append(words.starts, len(words.data))
    removed_lengths = (
        np.minimum(byte_offsets[span_ends], words.bounds[text_indices + 1])
        - byte_offsets[span_starts]
    )
    retained_bytes = np.delete(
        words.data, concat_ranges(byte_offsets[span_starts], removed_lengths)
    )
    return struct_array(
        text=binary_array(
            retained_bytes,
            words.bounds - counts_to_offsets(removed_lengths)[span_offsets],
        ).view(pa.string()),
        n_words=words.counts(),
        n_removed=np.diff(counts_to_offsets(span_ends - span_starts)[span_offsets]),
    )
