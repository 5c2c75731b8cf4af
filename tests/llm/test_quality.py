import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobloom.llm import queries
from jobloom.llm.quality import (
    CHARACTER_CLASSES,
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_labels,
    read_document_rows,
    split_words,
)
from tests.support import assert_same_rows, records, values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_query_matches_brute_force_and_agrees_with_labels(spark, medium_dir):
    actual = values(queries.quality_rules(spark, medium_dir), *BASE_COLUMNS, "kept")
    labels = read_document_labels(medium_dir, "quality")
    assert_same_rows(
        [row[:-1] for row in actual],
        [brute_force_quality_metrics(*row) for row in read_document_rows(medium_dir)],
    )
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
    confusion_matrix = Counter(
        (labels.get(doc_id), kept)
        for doc_id, *_, base_failed, kept in actual
        if not base_failed
    )
    assert (
        confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        values(evaluate_quality(odd_docs), *BASE_COLUMNS),
        [brute_force_quality_metrics(*row) for row in EDGE_CASE_ROWS],
    )


def test_metrics_respect_document_boundaries_and_exact_thresholds(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "é", "#", " ", "\n", "\r"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    distinct_words = [f"w{i}" for i in range(50)]
    texts += [
        " ".join(words)
        for words in (
            distinct_words,
            distinct_words[1:],
            distinct_words + ["a"] * 50,
            distinct_words + ["a"] * 51,
        )
    ]
    actual = values(evaluate_quality(documents(spark, texts)), *BASE_COLUMNS)
    assert actual == [brute_force_quality_metrics(*row) for row in enumerate(texts)]
    assert [row[-1] for row in actual[-4:]] == [False, True, False, True]


def test_char_and_word_histograms_reject_outliers_unless_text_is_too_short(spark):
    references = build_language_references(
        documents(spark, [generate_text(seed, 300) for seed in range(20)])
    ).cache()
    text = generate_text(99, 300)
    only_rare_words = " ".join(
        [word for word in generate_text(98, 900).split() if len(word) > 5][:300]
    )
    docs = documents(
        spark,
        [
            (0, text),
            (1, text.upper()),
            (2, only_rare_words),
            (3, text.upper(), "unheard of"),
        ],
    )
    assert values(evaluate_quality(docs, references), "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
    below_min_length_df = evaluate_quality(
        docs, references, QualityRules(min_chars=9999, min_terms=999)
    )
    assert all(row["kept"] for row in records(below_min_length_df))


def test_distances_and_kept_flag_match_reference_implementation(spark):
    def js_distance(counts, frequencies):
        p, q = (
            [value / sum(histogram) for value in histogram]
            for histogram in (counts, frequencies)
        )
        return (
            sum(
                x * math.log2(2 * x / (x + y)) for x, y in [*zip(p, q), *zip(q, p)] if x
            )
            / 2
        ) ** 0.5

    def is_within_threshold(counts, frequencies, threshold):
        return js_distance(counts, frequencies) ** 2 <= threshold**2 + (
            len(counts) - 1
        ) / (8 * math.log(2) * sum(counts))

    texts = [
        f"{generate_text(seed, 200)} {generate_text(-seed, 5 * max(seed - 24, 0), 'ru')}"
        for seed in range(36)
    ]
    docs = documents(spark, texts)
    (reference,) = records(build_language_references(docs))
    expected = []
    for text in texts:
        class_counts = [
            sum(char.encode()[0] in lead_bytes for char in text)
            for lead_bytes in CHARACTER_CLASSES.values()
        ]
        terms = re.findall(r"\w+", text)
        word_counts = [
            *map(terms.count, reference["words"]),
            sum(term not in reference["words"] for term in terms),
        ]
        char_histograms = class_counts, reference["class_shares"]
        word_histograms = word_counts, [
            *reference["word_shares"],
            1 - sum(reference["word_shares"]),
        ]
        expected.append(
            (
                is_within_threshold(*char_histograms, 0.2)
                and is_within_threshold(*word_histograms, 0.35),
                js_distance(*char_histograms),
                js_distance(*word_histograms),
            )
        )
    assert {row[0] for row in expected} == {True, False}
    assert_same_rows(
        values(evaluate_quality(docs), "kept", "char_distance", "word_distance"),
        expected,
    )


def test_uses_single_reference_when_lang_column_is_missing(spark):
    texts = [generate_text(seed, 100) for seed in range(5)] + [
        generate_text(5, 100).upper()
    ]
    actual = values(
        evaluate_quality(documents(spark, texts).drop("lang")),
        "doc_id",
        "kept",
        "word_distance",
    )
    assert actual == [(doc_id, doc_id < 5, None) for doc_id in range(6)]


def test_references_contain_exact_frequencies_across_all_texts(spark):
    rows = [(0, "B b, a", "x"), (1, "b c", "x"), (2, "a", None)]
    references_by_lang = {
        row["lang"]: row
        for row in records(
            build_language_references(documents(spark, rows), common_words=2)
        )
    }
    assert (
        references_by_lang["x"]["words"],
        references_by_lang["x"]["word_shares"],
    ) == (["b", "a"], [0.6, 0.2])
    assert (
        references_by_lang[None]["words"] is None
        and max(references_by_lang[None]["class_shares"]) == 1
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[1, 1], [1, 0], [1, 0], [0, 0]]),
        np.array([[3, 3], [0, 1], [1, 1], [1, 1]]),
    )
    assert distances == pytest.approx(
        [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, np.nan], nan_ok=True
    )


def test_empty_input(no_docs):
    assert evaluate_quality(no_docs).collect() == []
