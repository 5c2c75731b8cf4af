"""All keys, tokens and passwords in this file are fake test data."""

import base64
import hashlib
import math
import random
import re
import string
from collections import defaultdict
from itertools import pairwise, product
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import lit

from jobloom.llm import queries, randomness
from jobloom.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    benjamini_hochberg_threshold,
)
from jobloom.llm.secret_scan import redact_secrets, scan_secrets
from jobloom.sources.tables import table_path
from tests.llm.support import EDGE_CASE_ROWS, documents, read_document_rows
from tests.support import assert_same_rows, records, values

ASSIGNMENT_PATTERN = r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def brute_force(text, group=1):
    spans = [
        (match.start(group), priority, kind, match.end(1))
        for priority, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan_secret_spans(spark, texts):
    return [
        [tuple(span.values()) for span in row[1]]
        for row in values(scan_secrets(documents(spark, texts)))
    ]


def test_query_matches_python_regex_reference(spark, medium_dir):
    expected = []
    for doc_id, text, _ in read_document_rows(medium_dir):
        spans = brute_force(text, group=0)
        counts = [
            sum(span[0] == kind for span in spans) for kind, _, _ in SECRET_PATTERNS
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(values(queries.secret_scan(spark, medium_dir)), expected)


def test_query_starts_assignment_span_at_key_name(spark, tmp_path):
    spans_by_text = {
        "😀 Password: 'hunter22'": "assign:2:21",
        f'token = "{"a" * 24}"': "assign:0:33,hex:9:33",
        f"{'0' * 23}api_key=abcdef": "hex:0:24,assign:23:37",
        "secret=q7Zk2LpX9vB4nRt8WcY1mHs6DfJ3gUe5": "assign:0:39",
        "token=short": "",
    }
    documents(spark, spans_by_text).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    actual = values(
        queries.secret_scan(spark, str(tmp_path)), "doc_id", "base_sha256", "spans"
    )
    assert [row[1] for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in spans_by_text.values()
    ]
    assert actual[3][2] == "assign:0:39"


def test_offsets_count_code_points_with_overlapping_and_failed_matches(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCDEFGH",
        "0123abcd",
        "ab",
        *" 😀\n",
    ]
    texts = [
        "".join(
            rng.choices(fragments, [3, 2, 1, 1, 6, 2, 1, 2, 6, 12, 2, 2, 2, 1], k=150)
        )
        for _ in range(150)
    ]
    texts.append("é token=abcdef " * 3000)
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == list(map(brute_force, texts))
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_that_match_no_pattern(spark, alphabet):
    rng = random.Random(1)
    actual = scan_secret_spans(
        spark, [f"use {''.join(rng.choices(alphabet, k=40))} here" for _ in range(200)]
    )
    assert sum(spans == [("random", 4, 44)] for spans in actual) >= 190


def test_detects_short_keys_among_hundreds_of_paths(spark):
    rng = random.Random(2)
    folders = "source tests config static images vendor python3 release-notes UserService build_2024".split()
    texts, expected_spans = [], []
    for length in (20, 24, 32) * 30:
        paths = " ".join("/".join(rng.choices(folders, k=4)) for _ in range(200))
        texts.append(
            f"{paths} {''.join(rng.choices(string.ascii_letters + string.digits, k=length))}"
        )
        expected_spans.append(("random", len(paths) + 1, len(texts[-1])))
    actual = scan_secret_spans(spark, texts)
    true_positives = sum(span in spans for span, spans in zip(expected_spans, actual))
    assert true_positives >= 0.9 * len(expected_spans) and true_positives >= 0.95 * sum(
        map(len, actual)
    )


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_lowercase, 20),
        (string.ascii_uppercase, 20),
        (string.ascii_lowercase, 24),
        (string.ascii_lowercase, 32),
        (string.ascii_uppercase, 32),
        (string.ascii_uppercase + "234567", 20),
        (string.digits, 40),
    ],
)
def test_detects_small_alphabet_keys_among_paths(spark, alphabet, length):
    rng = random.Random(3)
    paths = "usr/share/doc/release-notes " * 100
    actual = scan_secret_spans(
        spark, [paths + "".join(rng.choices(alphabet, k=length)) for _ in range(100)]
    )
    assert (
        sum(
            [span[1:] for span in spans] == [(len(paths), len(paths) + length)]
            for spans in actual
        )
        >= 90
    )


def test_long_words_are_not_flagged_regardless_of_case(spark):
    words = """
        internationalization antidisestablishmentarianism electroencephalographically counterrevolutionaries
        pneumonoultramicroscopicsilicovolcanoconiosis methylenedioxymethamphetamine anticonstitutionnellement
        kraftfahrzeughaftpflichtversicherung rechtsschutzversicherungsgesellschaften geschwindigkeitsbegrenzung
        esternocleidomastoideo precipitevolissimevolmente arbeidsongeschiktheidsverzekering frequentlyaskedquestions
    """.split()
    assert not any(
        scan_secret_spans(
            spark,
            [
                to_case(word)
                for word in words
                for to_case in (str, str.upper, str.title)
            ],
        )
    )


def reference_z_scores(value, encoding):
    alphabet = "".join(ENCODINGS[encoding])
    n = len(value)
    size = len(alphabet)
    class_of = {
        char: char_class for char_class in ENCODINGS[encoding] for char in char_class
    }
    chi_squared = sum(
        (value.count(char) - n / size) ** 2 / (n / size) for char in alphabet
    )
    p_change = fmean(class_of[a] != class_of[b] for a, b in product(alphabet, repeat=2))
    p_two_changes = fmean(
        fmean(class_of[a] != class_of[b] for a in alphabet) ** 2 for b in alphabet
    )
    changes = sum(class_of[a] != class_of[b] for a, b in pairwise(value))
    centred = [alphabet.index(char) - fmean(range(size)) for char in value]
    return (
        (chi_squared - size + 1) / (2 * (size - 1) * (1 - 1 / n)) ** 0.5,
        (changes - (n - 1) * p_change)
        / (
            (n - 1) * p_change * (1 - p_change)
            + 2 * (n - 2) * (p_two_changes - p_change**2)
        )
        ** 0.5,
        sum(a * b for a, b in pairwise(centred))
        / pvariance(range(size))
        / (n - 1) ** 0.5,
    )


def spelling_likelihood_ratio(value, alphabet):
    """Return the string's likelihood ratio of natural text to uniform random draws, given its first phonetic class."""
    classes = [
        [char for char in members if char in alphabet]
        for members in randomness._PHONETIC_CLASSES
    ]
    class_index = {
        char: index for index, members in enumerate(classes) for char in members
    }
    frequencies = dict.fromkeys(alphabet, 1) | dict(
        zip(string.ascii_letters, 2 * randomness._LETTER_FREQUENCIES)
    )
    text_likelihood = math.prod(
        frequencies[char] / sum(map(frequencies.get, classes[class_index[char]]))
        for char in value
    )
    for previous, char in pairwise(value):
        transitions = randomness._CLASS_TRANSITION_FREQUENCIES[class_index[previous]]
        text_likelihood *= transitions[class_index[char]] / sum(
            count for count, members in zip(transitions, classes) if members
        )
    return (
        text_likelihood
        * len(classes[class_index[value[0]]])
        * len(alphabet) ** (len(value) - 1)
    )


def brute_force_random_spans(text):
    candidates_by_encoding = defaultdict(list)
    for match in re.finditer(r"[A-Za-z0-9+/_-]{20,}={0,2}", text):
        value = match[0].translate(str.maketrans("-_", "+/", "="))
        encoding = next(
            name
            for name, char_classes in ENCODINGS.items()
            if set(value) <= set("".join(char_classes))
        )
        distance = math.hypot(*reference_z_scores(value, encoding))
        z = distance - (0.75**2 * len(value) + 2) ** 0.5
        p = (
            1
            if "letters" in encoding
            else 1 / (1 + math.exp(-0.07056 * z**3 - 1.5976 * z))
        )
        if distance <= 4:
            p = min(p, spelling_likelihood_ratio(value, "".join(ENCODINGS[encoding])))
        candidates_by_encoding[encoding].append((p, match.span()))
    detected = set()
    for candidates in map(sorted, candidates_by_encoding.values()):
        cutoff_rank = max(
            (
                rank
                for rank, (p, _) in enumerate(candidates, 1)
                if p <= 0.05 * rank / len(candidates)
            ),
            default=0,
        )
        detected |= {span for _, span in candidates[:cutoff_rank]}
    return [
        ("random", *span)
        for span in sorted(detected - {span[1:] for span in brute_force(text)})
    ]


def test_randomness_scores_match_reference_formulas(spark):
    rng = random.Random(4)
    alphabets = ["".join(char_classes) for char_classes in ENCODINGS.values()]
    strings = [
        "".join(rng.sample(alphabet * 3, 3 * len(alphabet) - 2))
        for alphabet in alphabets
    ]
    actual = spark.range(1).select(run_randomness_tests(lit(strings))).first()[0]
    for name, value, scores in zip(ENCODINGS, strings, actual, strict=True):
        assert (scores.encoding, scores.length) == (name, len(value))
        assert (scores.uniformity, scores.runs, scores.serial) == pytest.approx(
            reference_z_scores(value, name)
        )


def test_random_spans_match_brute_force(spark):
    rng = random.Random(5)

    def generate_candidate():
        alphabet = "".join(rng.choice(list(ENCODINGS.values())))
        token = "".join(
            rng.choices(alphabet[rng.randrange(4) :], k=rng.randrange(14, 30))
        )
        return rng.choice(
            [
                token,
                token,
                token[:9] * 3,
                f"release-notes/{token[:9]}",
                f"station{token}==",
            ]
        )

    texts = [
        " é ".join(generate_candidate() for _ in range(rng.randrange(1, 12)))
        for _ in range(120)
    ]
    actual = [
        [span for span in spans if span[0] == "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == list(map(brute_force_random_spans, texts))
    assert 100 < sum(map(len, actual)) < sum(text.count("é") for text in texts) - 100


def test_long_non_random_strings_are_not_flagged(spark):
    texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "usr/local/lib/python3/site-packages/setuptools",
        "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS_2",
        "the-best-10-recipes-of-the-year-2024",
        "012345678901234567890123456789"[:23],
        "-" * 60,
        base64.b64encode(b"to be or not to be, that is the question " * 8).decode(),
    ]
    assert scan_secret_spans(spark, texts) == [[]] * len(texts)


def test_each_randomness_test_detects_its_target_pattern(spark):
    strings = ["a1" * 16, "0123456789abcdef" * 4, "7cK2-Zq_9xB4="]
    alternating, sequential, url_safe = (
        spark.range(1).select(run_randomness_tests(lit(strings))).first()[0]
    )
    assert alternating.encoding == "hex" and alternating.uniformity == pytest.approx(
        (224 - 15) / (30 * 31 / 32) ** 0.5
    )
    assert alternating.runs > 4 and sequential.runs < -4 and sequential.serial > 4
    assert (url_safe.encoding, url_safe.length) == ("base64", 12)


def test_benjamini_hochberg_threshold_uses_step_up_procedure(spark):
    cases = [[0.04, 0.03], [0.04, 0.9], [0.01, 0.04, 0.9]]
    assert spark.range(1).select(
        [benjamini_hochberg_threshold(lit(p), 0.05) for p in cases]
    ).first() == (0.04, None, 0.01)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "0123456789abcdef" * 2
    texts = [
        f"\N{ZERO WIDTH NO-BREAK SPACE}😀 token = 'x{key}.y{key}z' and AKIA{'A' * 16}, end",
        key,
    ]
    redacted = [
        "\N{ZERO WIDTH NO-BREAK SPACE}😀 token = '[SECRET]' and [SECRET], end",
        "[SECRET]",
    ]
    actual = values(
        redact_secrets(documents(spark, texts)), "doc_id", "text", "n_chars"
    )
    assert actual == [(doc_id, text, len(text)) for doc_id, text in enumerate(redacted)]


def test_edge_case_rows_have_no_secrets_and_are_unchanged(odd_docs):
    assert_same_rows(
        values(scan_secrets(odd_docs)), [(row[0], []) for row in EDGE_CASE_ROWS]
    )
    assert values(redact_secrets(odd_docs)) == values(odd_docs)


def test_empty_input(no_docs):
    assert records(scan_secrets(no_docs)) == []
