import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm.periodic_runs import collapse_runs, find_runs
from jobloom.llm.re_pair import compress
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_rows,
    split_words,
)
from tests.support import assert_same_rows, records


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return ``(start, length, period)`` for each run by checking every period at every position."""
    ids = np.unique(words, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(ids) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.concatenate(([True], ids[:-period] != ids[period:], [True]))
        )
        lengths = np.diff(boundaries) - 1 + period
        for span_index in np.flatnonzero(
            lengths >= max(min_words, min_repeats * period)
        ):
            min_period_by_span.setdefault(
                (int(boundaries[span_index]), int(lengths[span_index])), period
            )
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def detect_runs(sequences, min_repeats=4, min_words=6):
    ids = np.array([symbol for sequence in sequences for symbol in sequence], np.int64)
    sequence_ids = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    runs_by_sequence = [[] for _ in sequences]
    for start, end, period in zip(
        *find_runs(ids, sequence_ids, min_repeats, min_words)
    ):
        runs_by_sequence[sequence_ids[start]].append(
            (
                start - np.searchsorted(sequence_ids, sequence_ids[start]),
                end - start,
                period,
            )
        )
    return runs_by_sequence


def assert_equals_brute_force(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        words, runs = split_words(text), brute_force_runs(
            [hash(word) for word in split_words(text)]
        )
        dropped_positions = {
            position
            for start, length, period in runs
            for position in range(start + period, start + length)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in dropped_positions
        ]
        expected.append(
            (doc_id, len(words), len(dropped_positions), runs, remaining_words)
        )
    actual = [tuple(row.values()) for row in records(collapse_runs(docs))]
    assert_same_rows(
        [
            (*row[:3], [tuple(run.values()) for run in row[3]], split_words(row[4]))
            for row in actual
        ],
        expected,
    )


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.lists(st.tuples(children, st.integers(1, 6)), max_size=3).map(
        lambda segments: [
            symbol for pattern, repeats in segments for symbol in pattern * repeats
        ][:600]
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(nested_repeats, min_size=1, max_size=3),
    st.integers(4, 5),
    st.integers(1, 9),
)
def test_nested_and_overlapping_runs(sequences, min_repeats, min_words):
    thresholds = min_repeats, min_words
    assert detect_runs(sequences, *thresholds) == [
        brute_force_runs(sequence, *thresholds) for sequence in sequences
    ]


def test_nearly_periodic_sequences():
    rng, fibonacci = random.Random(0), [[0], [0, 1]]
    while len(fibonacci[-1]) < 4000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    # The Thue-Morse sequence makes polynomial hashes collide.
    thue_morse = [i.bit_count() % 2 for i in range(1 << 14)]
    sequences = [
        fibonacci[-1],
        fibonacci[9] * 5,
        thue_morse,
        thue_morse[:2048] * 4,
        ([0] * 700 + [1]) * 6,
    ]
    sequences += [
        rng.choices([0, 1], [zero_weight, 1], k=5000) for zero_weight in (1, 3, 20)
    ]
    assert detect_runs(sequences) == [
        brute_force_runs(sequence) for sequence in sequences
    ]


def test_re_pair_replaces_most_frequent_pair_first():
    symbols = np.array([0, 1, 2, 3, 1, 2, 4, 1, 2, 0, 1, 2])
    grammar = compress(symbols, np.arange(12) < 11)
    expansions = [
        symbols[start : start + length].tolist()
        for start, length in zip(grammar.examples, grammar.lengths)
    ]
    assert expansions[:2] == [[1, 2], [0, 1, 2]] and expansions[-1] == symbols.tolist()
    for rule, start in zip(grammar.node_rules, grammar.node_starts):
        assert (
            symbols[start : start + grammar.lengths[rule]].tolist() == expansions[rule]
        )


def test_long_run_compresses_to_few_rules():
    symbols = np.tile(np.arange(7), 30_000)
    assert (
        len(compress(symbols, np.arange(len(symbols)) < len(symbols) - 1).lengths) < 50
    )


def test_collapse_runs_preserves_surrounding_whitespace(spark):
    # Synthetic spam text.
    docs = documents(
        spark,
        [
            "Sale!\n\tbuy now  buy now\nbuy now buy now buy\n\nBye ",
            "no no no no no",
            "a A " * 3,
        ],
    )
    assert sorted(tuple(row.values()) for row in records(collapse_runs(docs))) == [
        (
            0,
            11,
            7,
            [{"start": 1, "length": 9, "period": 2}],
            "Sale!\n\tbuy now\n\nBye ",
        ),
        (1, 5, 0, [], "no no no no no"),
        (2, 6, 0, [], "a A " * 3),
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    rows = [(doc_id, "la la la la") for doc_id in range(9)]
    assert_equals_brute_force(documents(spark, rows).coalesce(1), rows)


def test_very_long_text_is_scanned_in_full(spark):
    pattern = " ".join(f"w{i}" for i in range(50_000))
    (row,) = records(
        collapse_runs(documents(spark, ["la " * 500_000 + f"{pattern} " * 4]))
    )
    assert [tuple(run.values()) for run in row["runs"]] == [
        (0, 500_000, 1),
        (500_000, 200_000, 50_000),
    ]
    assert row["text"] == f"la {pattern} "


def test_sample_documents_match_brute_force(spark, medium_dir):
    rows = read_document_rows(medium_dir)
    assert_equals_brute_force(documents(spark, rows), rows)


def test_edge_case_rows(spark, odd_docs):
    assert_equals_brute_force(odd_docs, EDGE_CASE_ROWS)
    periodic_rows = [
        (None, f"{generate_text(1, 5, 'ru')} 😀 " * 4),
        (None, "\x00 " * 6),
    ]
    assert_equals_brute_force(documents(spark, periodic_rows), periodic_rows)


def test_empty_input(no_docs):
    assert collapse_runs(no_docs).collect() == []
