import random
from hashlib import sha256

import pytest
import xxhash

from jobloom.llm import queries, sql, substring_dedup
from jobloom.llm.corpus import KeyedTexts
from jobloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_documents_sql,
    documents,
    generate_text,
    read_document_rows,
    split_words,
)
from tests.support import assert_same_rows, low_size_thresholds, values


def brute_force_substring_dedup(rows, window_words):
    """Return (doc_id, word count, removed count, kept words) per row, using a set of all windows seen so far.

    Rows with the same ID and text are processed once and share a result.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            ngram = tuple(words[start : start + window_words])
            if ngram in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(ngram)
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id, text] = doc_id, len(words), len(removed_positions), kept_words
    return [results[row[:2]] for row in rows]


def assert_equals_brute_force(result_df, rows, window_words=20):
    actual = [
        (*fields, split_words(text))
        for *fields, text in values(result_df, "doc_id", "n_words", "n_removed", "text")
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, window_words))


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_documents_sql(
        queries.substring_dedup(spark, small_dir), sql.SUBSTRING_DEDUP, small_dir
    )


def test_query_matches_brute_force(spark, medium_dir):
    reference_rows = brute_force_substring_dedup(read_document_rows(medium_dir), 20)
    expected = [
        (*fields, sha256(" ".join(kept_words).encode()).hexdigest())
        for *fields, kept_words in reference_rows
    ]
    assert_same_rows(values(queries.substring_dedup(spark, medium_dir)), expected)


def test_doc_id_tie_keeps_shared_substring_in_text_with_smaller_hash(spark):
    texts = [f"{prefix} {generate_text(0, 30)}" for prefix in ("One", "Two")]
    first, second = sorted(
        texts, key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42) ^ (1 << 63)
    )
    actual = values(
        remove_duplicate_substrings(documents(spark, [(7, text) for text in texts])),
        "n_removed",
        "text",
    )
    assert actual == [(0, first), (30, second[:4])]


def test_duplicate_must_span_a_full_window_and_is_removed_with_its_whitespace(spark):
    texts = [
        "a b c d e f",
        "x a b c y",
        "Go\n b  c d\te f\n\nthen stop",
        "b c d E",
        "k k k k k k",
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, texts), window_words=4, anchor_words=2
    )
    assert [row[1:] for row in values(result_df, "doc_id", "text", "repeats")] == [
        (texts[0], []),
        (texts[1], []),
        ("Go\n then stop", [{"start": 1, "end": 6}]),
        (texts[3], []),
        ("k ", [{"start": 1, "end": 6}]),
    ]


def test_handles_partial_matches_and_skewed_anchors_in_three_word_vocabulary(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(80))))
        for doc_id in range(60)
    ]
    with low_size_thresholds(spark):
        assert_equals_brute_force(
            remove_duplicate_substrings(
                documents(spark, rows), window_words=8, anchor_words=3
            ),
            rows,
            8,
        )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_equals_brute_force(remove_duplicate_substrings(odd_docs), EDGE_CASE_ROWS)


def test_seed_pair_count_is_linear_in_number_of_duplicates(spark):
    duplicates = KeyedTexts(documents(spark, [generate_text(0, 100)] * 200))
    pair_count = substring_dedup._build_seed_pairs(
        duplicates, substring_dedup._WinnowingSizes(20, 8)
    ).count()
    assert pair_count % 199 == 0 and 0 < pair_count // 199 < 25


def test_empty_input(no_docs):
    assert remove_duplicate_substrings(no_docs).collect() == []


def test_rejects_anchor_longer_than_window(no_docs):
    with pytest.raises(ValueError, match="anchor_words"):
        remove_duplicate_substrings(no_docs, window_words=5, anchor_words=6)
