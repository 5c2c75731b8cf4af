"""Quality filters based on repetition counts and on divergence from per-language reference histograms.

Prose in a given language has a stable distribution of character classes and common words. Menus, all-caps text, symbol
runs and word lists do not, which shows up as a large Jensen-Shannon distance from the language's reference.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    log,
    octet_length,
    percentile,
    sort_array,
    struct,
    try_divide,
    when,
)

from jobloom.llm.arrays import (
    BATCH_BYTES,
    flat_map_texts,
    list_sizes,
    counts_to_parent_indices,
    make_text_udf,
    concat_ranges,
    to_bytes_and_offsets,
    iter_slices,
    struct_array,
)
from jobloom.llm.corpus import text_or_empty
from jobloom.llm.words import (
    TERMS,
    Words,
    classify_bytes,
    count_words,
    hash_spans,
    hash_strings,
    hash_windows,
    mix64,
    lookup_indices,
    split_lowercased,
    split_words,
)
from jobloom.operators.joins import join_lookup, join_on
from jobloom.operators.ranking import top
from jobloom.sources.workspace import stage

# Character classes, defined by the UTF-8 leading bytes of their members. Unlisted characters count as "control".
CHARACTER_CLASSES = {
    "control": b"",
    "space": string.whitespace.encode(),
    "symbol": b"#*$%&|<>",
    "vowel": b"aeiouy",
    "consonant": b"bcdfghjklmnpqrstvwxz",
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "outcry": b"!?",
    "other_mark": b"\"'()+-/=@[\\]^_`{}~\xc2\xe2",
    "accented_latin": bytes(range(0xC3, 0xCA)),
    "other_alphabet": bytes(range(0xCA, 0xE2)),
    "east_asian": bytes(range(0xE3, 0xEE)),
    "rare_plane": bytes(range(0xEE, 0x100)),
}

_SPACE, _SYMBOL = (list(CHARACTER_CLASSES).index(name) for name in ("space", "symbol"))
_NUM_CLASSES = len(CHARACTER_CLASSES)
# UTF-8 continuation bytes form an extra class that is excluded from the counts.
_CLASS_MEMBERS = [*CHARACTER_CLASSES.values(), bytes(range(0x80, 0xC0))]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CLASS_MEMBERS)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SHARE_BINS = 1000
_REPEAT_WINDOW = 3
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_chars bigint, n_terms bigint, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    The character and word histograms are checked only if the text has at least ``min_chars`` characters or ``min_terms``
    terms, respectively. The squared distance may exceed the squared threshold by the divergence expected from sampling
    noise at that sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars: int = 100
    min_terms: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.35


def build_language_references(docs: DataFrame, *, common_words: int = 32) -> DataFrame:
    """Build reference histograms for each ``lang``, including null, from all of its documents.

    ``class_shares`` holds the median share of each of the ``CHARACTER_CLASSES``, at a resolution of 0.001. The median is
    robust to low-quality documents as long as they are a minority. ``words`` holds the most frequent lowercase terms and
    ``word_shares`` their relative frequencies. The null group may mix languages, so it gets no common words.
    """
    schema = "lang string, kind int, steps int, word string, count bigint"
    partial_counts_df = flat_map_texts(
        docs.select(_language_column(docs), text_or_empty()),
        _compute_histograms,
        schema,
        BATCH_BYTES,
    )
    totals_df = stage(
        partial_counts_df.groupBy("lang", "kind", "steps", "word").agg(
            F.sum("count").alias("count")
        )
    )
    median = percentile("steps", 0.5, col("count")) / _SHARE_BINS
    medians_df = (
        totals_df.where("word IS NULL")
        .groupBy("lang", "kind")
        .agg(median.alias("share"))
    )
    class_shares_df = medians_df.groupBy("lang").agg(
        _collect_sorted("kind", "share").alias("class_shares")
    )

    terms_df = totals_df.where("word IS NOT NULL AND lang IS NOT NULL")
    top_terms_df = top(terms_df, common_words, desc("count"), "word", by=["lang"])
    term_totals_df = terms_df.groupBy("lang").agg(F.sum("count").alias("size"))
    word_shares_df = top_terms_df.join(term_totals_df, "lang").withColumn(
        "share", col("count") / col("size")
    )
    agg_exprs = _collect_sorted("rank", "word").alias("words"), _collect_sorted(
        "rank", "share"
    ).alias("word_shares")
    return join_on(
        class_shares_df,
        word_shares_df.groupBy("lang").agg(*agg_exprs),
        ["lang"],
        "left",
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and check each row against its ``lang`` reference, built from ``docs`` by default.

    Words are split on ASCII whitespace. Returns ``doc_id`` and:

    - ``n_words``; ``word_chars``, the code points in those words; and ``n_symbols``, the characters in ``#*$%&|<>``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by a repeated trigram, including its first occurrence;
    - ``base_failed``, true if the text has too few words or too many repeated words;
    - ``kept``, true if the text passes the base rules and both distance checks;
    - ``char_distance`` and ``word_distance``, from 0 to 1. A distance is null, and its check passes, if there is nothing
      to count or no reference to compare with.

    A null or empty text has zero counts and fails. Duplicate rows all contribute to the references. If there is no
    ``lang`` column, every row's language is null.
    """
    references = build_language_references(docs) if references is None else references
    texts_df = docs.select("doc_id", _language_column(docs), text_or_empty())
    joined_df = join_lookup(texts_df, references, ["lang"], "left", nulls_equal=True)
    metrics = make_text_udf(_compute_metrics, _METRICS_SCHEMA)(
        "text", "lang", "class_shares", "words", "word_shares"
    )
    metrics_df = joined_df.select("doc_id", "words", metrics.alias("measures")).select(
        "doc_id", "words", "measures.*"
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_char_outlier = _exceeds_divergence_limit(
        "char_distance",
        rules.max_char_distance,
        "n_chars",
        rules.min_chars,
        lit(_NUM_CLASSES - 1),
    )
    is_word_outlier = _exceeds_divergence_limit(
        "word_distance",
        rules.max_word_distance,
        "n_terms",
        rules.min_terms,
        F.size("words"),
    )
    return metrics_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        *("char_distance", "word_distance"),
    )


def jensen_shannon_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise distance between two weight matrices, from 0 to 1, or NaN where either row is all zero."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p, q = (
            weights / weights.sum(axis=1, keepdims=True) for weights in (left, right)
        )
        kl_terms = sum(
            np.where(probs == 0, 0, probs * np.log2(2 * probs / (p + q)))
            for probs in (p, q)
        )
        return np.sqrt(np.clip(kl_terms.sum(axis=1) / 2, 0, 1))


def _language_column(docs: DataFrame) -> Column:
    # Spark would constant-fold a null literal into the join condition and plan a cross join.
    null_lang = when(octet_length(text_or_empty()) < 0, "")
    return (
        (col("lang") if "lang" in docs.columns else null_lang)
        .cast("string")
        .alias("lang")
    )


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _exceeds_divergence_limit(
    distance_col: str,
    limit: float,
    size: str,
    min_size: int,
    degrees_of_freedom: Column,
) -> Column:
    """Check whether a distance exceeds ``limit``, allowing for sampling noise.

    A sample of size n from the reference itself has an expected divergence of about ``degrees_of_freedom / (8 n ln 2)``.
    """
    sampling_noise = try_divide(degrees_of_freedom, 8 * log(lit(2.0)) * col(size))
    return (
        (col(size) >= min_size) & (col(distance_col) ** 2 > limit**2 + sampling_noise)
    ).eqNullSafe(True)


def _count_character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix of character counts with one row per text and one column per class."""
    num_texts = len(offsets) - 1
    width = _NUM_CLASSES + 1
    flat_indices = np.repeat(
        width * np.arange(num_texts), np.diff(offsets)
    ) + classify_bytes(data, _BYTE_TO_CLASS)
    return np.bincount(flat_indices, minlength=width * num_texts).reshape(
        num_texts, width
    )[:, :_NUM_CLASSES]


def _compute_histograms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each language, count term occurrences and the texts in each share bin of each character class."""
    tables = []
    for lang in pc.unique(batch["lang"]):
        texts = batch["text"].filter(
            pc.is_in(batch["lang"], pa.array([lang], batch["lang"].type))
        )
        counts = np.vstack(
            [
                _count_character_classes(*to_bytes_and_offsets(texts[part]))
                for part in iter_slices(texts)
            ]
        )
        counts = counts[counts.any(axis=1)]
        share_bins = np.rint(
            _SHARE_BINS * counts / counts.sum(axis=1, keepdims=True)
        ).astype(np.int32)
        bin_keys, text_counts = np.unique(
            share_bins * _NUM_CLASSES + np.arange(_NUM_CLASSES, dtype=np.int32),
            return_counts=True,
        )
        share_counts = pa.table(
            {
                "kind": bin_keys % _NUM_CLASSES,
                "steps": bin_keys // _NUM_CLASSES,
                "count": text_counts,
            }
        )
        term_counts = pa.table(
            count_words(texts, lambda part: split_lowercased(part, TERMS).strings())
        )
        tables += [
            table.append_column("lang", pa.repeat(lang, len(table)))
            for table in (share_counts, term_counts)
        ]
    merged = pa.concat_tables(tables, promote_options="default")
    return pa.record_batch(
        {
            name: merged[name].combine_chunks()
            for name in ("lang", "kind", "steps", "word", "count")
        }
    )


def _compute_metrics(
    texts: pa.Array,
    langs: pa.Array,
    class_shares: pa.Array,
    common: pa.Array,
    shares: pa.Array,
) -> pa.Array:
    words = split_words(texts)
    terms = split_lowercased(texts, TERMS)
    class_counts = _count_character_classes(words.data, words.bounds)
    observed = _count_common_words(terms, langs, common)
    expected = _to_padded_matrix(shares, observed.shape[1])
    expected[:, -1] = np.where(
        expected.any(axis=1), np.maximum(1 - expected.sum(axis=1), 0), 0
    )
    to_nullable_array = partial(pa.array, from_pandas=True)
    return struct_array(
        n_words=words.counts(),
        word_chars=class_counts.sum(axis=1) - class_counts[:, _SPACE],
        n_symbols=class_counts[:, _SYMBOL],
        n_dup_lines=_count_duplicate_lines(words),
        n_repeat_words=_count_repeated_words(words),
        n_chars=class_counts.sum(axis=1),
        n_terms=terms.counts(),
        char_distance=to_nullable_array(
            jensen_shannon_distance(
                class_counts, _to_padded_matrix(class_shares, _NUM_CLASSES)
            )
        ),
        word_distance=to_nullable_array(jensen_shannon_distance(observed, expected)),
    )


def _to_padded_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(lists), width))
    sizes = list_sizes(lists)
    matrix[counts_to_parent_indices(sizes), concat_ranges(0, sizes)] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _count_common_words(terms: Words, langs: pa.Array, common: pa.Array) -> np.ndarray:
    """Return one row per text with counts of its language's common words; the last column counts all other terms."""
    lang_ids = langs.dictionary_encode("encode").indices.to_numpy()
    vocabularies = common.take(np.unique(lang_ids, return_index=True)[1])
    vocab_sizes = list_sizes(vocabularies)
    doc_indices = terms.owners()
    width = vocab_sizes.max(initial=0) + 1
    vocab_keys = hash_strings(vocabularies.flatten()) ^ mix64(
        counts_to_parent_indices(vocab_sizes)
    )
    columns = np.append(concat_ranges(0, vocab_sizes), width - 1)[
        lookup_indices(terms.hashes() ^ mix64(lang_ids)[doc_indices], vocab_keys)
    ]
    return np.bincount(
        doc_indices * width + columns, minlength=len(langs) * width
    ).reshape(-1, width)


def _find_equal_hash_pairs(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two index arrays that pair equal hashes within a text; a group of n equal hashes yields n - 1 pairs."""
    keys = hashes + doc_indices.astype(np.uint64)
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


def _count_duplicate_lines(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.append(words.bounds[:-1], newlines + 1))
    ends = np.sort(np.append(words.bounds[1:], newlines))
    has_words = words.starts.searchsorted(ends) > words.starts.searchsorted(starts)
    starts, ends = starts[has_words], ends[has_words]
    doc_indices = words.bounds.searchsorted(starts, "right") - 1
    _, duplicates = _find_equal_hash_pairs(
        mix64(hash_spans(words.data, starts, ends)), doc_indices
    )
    return np.bincount(doc_indices[duplicates], minlength=len(words.bounds) - 1)


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    doc_indices = words.owners()
    window_hashes = hash_windows(words.hashes(), _REPEAT_WINDOW)[starts]
    repeated_starts = starts[
        np.concatenate(_find_equal_hash_pairs(window_hashes, doc_indices[starts]))
    ]
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.bounds) - 1)
