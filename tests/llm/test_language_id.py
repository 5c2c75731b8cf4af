import math
import zlib
from statistics import fmean

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import queries
from jobloom.llm.language_id import identify_languages, train_language_references
from jobloom.llm.suffix_automaton import build_automaton, count_phrases
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_rows,
    copy_with_modified_labels,
)
from tests.support import assert_same_rows, values


def parse_greedy_phrases(text, reference):
    num_phrases = 0
    while text:
        match_length = next(
            (size for size in range(1, len(text)) if text[: size + 1] not in reference),
            len(text),
        )
        num_phrases, text = num_phrases + 1, text[match_length:]
    return num_phrases


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
)
def test_automaton_matches_greedy_longest_match_parse(reference, texts):
    columns = np.array(
        [list(text.encode().ljust(30, b"\0")) for text in texts], np.uint8
    ).T
    phrase_counts = count_phrases(
        build_automaton(reference.encode()), columns, np.zeros(len(texts), bool)
    )
    assert phrase_counts.tolist() == [
        parse_greedy_phrases(text, reference) for text in texts
    ]


def test_long_text_scores_match_greedy_parse(spark):
    # The references are nearly identical, so an off-by-one phrase count changes the score.
    reference_a = f"{generate_text(0, 400).replace('.', '')} {'la ' * 99}end"
    reference_b = reference_a.replace("ing", "gin", 2)
    references = train_language_references(
        documents(spark, [(0, reference_a, "a"), (1, reference_b, "b")])
    )
    texts = [
        reference_a,
        reference_b[700:].strip(),
        "la " * 2000 + reference_a,
        generate_text(1, 600).replace(".", ""),
    ]
    expected = []
    for text in texts:
        count_a, count_b = (
            parse_greedy_phrases(text, reference)
            for reference in (reference_a, reference_b)
        )
        expected.append(
            (
                "ab"[count_b < count_a],
                pytest.approx(1 / (1 + math.exp(-abs(count_a - count_b))), abs=1e-12),
            )
        )
    assert [
        row[1:]
        for row in values(identify_languages(documents(spark, texts), references))
    ] == expected


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=5),
    st.integers(1, 150),
    st.text("abc", max_size=9),
)
def test_phrase_can_span_any_number_of_columns(pattern, repeats, prefix):
    reference = pattern * repeats
    text = (prefix + pattern * 1500)[:1500]
    columns = np.frombuffer(text.encode() * 2, np.uint8).reshape(20, 150).T
    phrase_counts = count_phrases(
        build_automaton(reference.encode()), columns, np.arange(20) % 10 > 0
    )
    assert (
        phrase_counts[:10].sum()
        == phrase_counts[10:].sum()
        == parse_greedy_phrases(text, reference)
    )


def test_language_ties_are_broken_alphabetically(spark):
    references = train_language_references(
        documents(
            spark, [(0, generate_text(0, 200), "nn"), (1, generate_text(0, 200), "nb")]
        )
    )
    assert values(
        identify_languages(documents(spark, [generate_text(1, 50)]), references)
    ) == [(0, "nb", 0.5)]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="300 languages"):
        train_language_references(
            documents(spark, [(i, "text", f"lang{i}") for i in range(300)])
        )


def test_held_out_labels_do_not_leak(spark, small_dir, tmp_path):
    modified_dir = copy_with_modified_labels(
        small_dir, tmp_path, "documents", "lang", lambda lang: "xx", fold=2, folds=4
    )
    assert values(queries.language_id(spark, modified_dir)) == values(
        queries.language_id(spark, small_dir)
    )


def test_held_out_accuracy(spark, medium_dir):
    lang_by_id = {doc_id: lang for doc_id, _, lang in read_document_rows(medium_dir)}
    predictions = values(queries.language_id(spark, medium_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(lang_by_id)
    ]
    assert (
        fmean(
            predicted == lang_by_id[doc_id]
            for doc_id, held_out, predicted, _ in predictions
            if held_out
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_classifies_full_text_across_scripts_and_unequal_reference_sizes(spark):
    train_rows = [
        (0, generate_text(0, 4000), "en"),
        (1, generate_text(1, 300, "de"), "de"),
        (2, generate_text(2, 300, "ru"), "ru"),
    ]
    references = train_language_references(
        documents(spark, train_rows), reference_bytes=8000
    )
    assert references["en"].size == 8000 > references["de"].size
    texts = [
        generate_text(3, 12),
        generate_text(4, 12, "de"),
        generate_text(5, 12, "ru").upper(),
        f"{generate_text(6, 900)} {generate_text(7, 3000, 'de')}",
    ]
    predictions = values(identify_languages(documents(spark, texts), references))
    assert [row[1] for row in predictions] == ["en", "de", "ru", "de"] and all(
        row[2] > 0.9 for row in predictions
    )


@pytest.mark.parametrize(
    ("reference_bytes", "sample_texts"), [(2000, 1000), (65_536, 25)]
)
def test_sampling_takes_first_texts_by_length_bucket_and_hash(
    spark, reference_bytes, sample_texts
):
    def sort_key(text):
        return len(text) * 32 // reference_bytes, xxhash.xxh64_intdigest(
            text.encode(), 42
        ) ^ (1 << 63)

    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(list("abcdefgh"), rng.integers(20, 200))) for _ in range(600)
    ]
    train_df = documents(
        spark, [(i, text, "en") for i, text in enumerate(texts * 2)]
    ).repartition(7)
    reference = train_language_references(
        train_df, reference_bytes=reference_bytes, sample_texts=sample_texts
    )["en"]
    expected = "".join(sorted(texts, key=sort_key)[:sample_texts]).encode()[
        :reference_bytes
    ]
    assert reference.size == len(expected)
    assert all(map(np.array_equal, reference.automaton, build_automaton(expected)))


def test_edge_case_rows_without_letters_are_undetermined(odd_docs):
    prediction_by_has_letters = {True: ("en", 1.0), False: ("und", 0.0)}
    expected = [
        (doc_id, *prediction_by_has_letters[any(map(str.isalpha, text or ""))])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        values(identify_languages(odd_docs, train_language_references(odd_docs))),
        expected,
    )


def test_empty_input_yields_no_references(spark, no_docs):
    assert (
        train_language_references(no_docs) == {}
        and identify_languages(no_docs, {}).collect() == []
    )
    assert values(identify_languages(documents(spark, ["text"]), {})) == [
        (0, "und", 0.0)
    ]
