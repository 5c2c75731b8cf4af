"""The toxic terms in this file are made-up test data."""

import random
import string
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from jobloom.llm import factorization_machine, queries
from jobloom.llm.factorization_machine import FactorizationMachine, SparseFeatureBatch
from jobloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from jobloom.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_labels,
    copy_with_modified_labels,
)
from tests.support import assert_same_rows, settings, values

RARE_PAIRS = [
    ("rotten zorblians", 1),
    ("rotten apples", 0),
    ("squash zorblians", 0),
    ("squash apples", 1),
]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def predictions(spark, texts, model):
    return [row[2] for row in values(score_toxicity(documents(spark, texts), model))]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(doc_id, 40)} {'blargface' * (doc_id % 4 == 0)}"
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return train_toxicity(documents(spark, texts), make_labels_df(spark, labels))


def test_held_out_precision_and_recall(spark, large_dir):
    scored_rows = values(queries.toxicity_scores(spark, large_dir))
    labels = read_document_labels(large_dir, "toxic")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scored_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out
    )
    # About 5% of toxic labels are on junk documents that no longer contain their toxic terms, which caps recall.
    assert confusion_matrix[1, 1] >= max(
        19 * confusion_matrix[0, 1], 9 * confusion_matrix[1, 0], 1
    )


def test_learns_term_interactions_that_are_not_linearly_separable(spark):
    pairs = [
        ("rotten", "zorblians", 1),
        ("rotten", "apples", 0),
        ("crush", "zorblians", 0),
        ("crush", "apples", 1),
    ]
    samples = random.Random(0).choices(pairs, k=600)
    texts = [
        f"{first} {generate_text(doc_id, 20)} {second}"
        for doc_id, (first, second, _) in enumerate(samples)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, pair[2]) for doc_id, pair in enumerate(samples[:500])]
    )
    trained_model = train_toxicity(documents(spark, texts), labels_df)
    assert predictions(spark, texts[500:], trained_model) == [
        pair[2] for pair in samples[500:]
    ]


def make_rare_pair_corpus():
    """Return training and held-out (text, label) rows, half of them toxic.

    Four terms, each in 2% of the training rows, are predictive only in pairs.
    """
    rng = random.Random(0)
    vocabulary = [
        "".join(letters) for letters in product(string.ascii_lowercase, repeat=3)
    ]

    def generate_filler():
        return " ".join(
            rng.sample(vocabulary[:300], 12) + rng.sample(vocabulary[300:9300], 8)
        )

    labeled_suffixes = (
        RARE_PAIRS * 40 + [("blargface", 1), ("", 0)] * 1920 + RARE_PAIRS * 25
    )
    rows = [
        (f"{generate_filler()} {suffix}", toxic) for suffix, toxic in labeled_suffixes
    ]
    return rows[:4000], rows[4000:]


def test_distributed_training_learns_rare_term_pairs_in_large_vocabulary(
    spark, monkeypatch
):
    monkeypatch.setattr(factorization_machine, "_BYTES_PER_TASK", 100_000)
    train_rows, held_out_rows = make_rare_pair_corpus()
    texts, labels = zip(*train_rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        trained_model = train_toxicity(
            documents(spark, texts), make_labels_df(spark, list(enumerate(labels)))
        )
    texts, labels = zip(*held_out_rows)
    assert np.equal(predictions(spark, texts, trained_model), labels).mean() >= 0.95


def test_detects_term_regardless_of_case_form_or_position(spark, model):
    long_text = generate_text(0, 30_000)
    texts = [
        long_text,
        f"{long_text} blargface",
        "“BLARGFACE!”",
        "blargface blargfaces",
    ]
    assert predictions(spark, texts, model) == [0, 1, 1, 1]


def test_edge_case_rows_are_classified_as_non_toxic(odd_docs, model):
    assert_same_rows(
        values(score_toxicity(odd_docs, model), "doc_id", "predicted"),
        [(row[0], 0) for row in EDGE_CASE_ROWS],
    )
    assert values(drop_toxic(odd_docs, model)) == values(odd_docs)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_dir = copy_with_modified_labels(
        small_dir, tmp_path, "labels", "toxic", lambda toxic: 1 - toxic, fold=0, folds=5
    )
    assert values(queries.toxicity_scores(spark, flipped_dir)) == values(
        queries.toxicity_scores(spark, small_dir)
    )


def test_distinguishes_high_term_frequencies(spark):
    texts = [
        f"{generate_text(doc_id, 20)} {'meh ' * (40 if doc_id % 2 else 10)}"
        for doc_id in range(120)
    ]
    trained_model = train_toxicity(
        documents(spark, texts), make_labels_df(spark, [(n, n % 2) for n in range(100)])
    )
    assert predictions(spark, texts[100:], trained_model) == [0, 1] * 10


def test_probabilities_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    rows = [[0, 2, 3, 7, 8], [], [4], [1, 2]]
    expected = []
    for row in rows:
        interaction_sum = sum(
            fm.factors[:, a] @ fm.factors[:, b] for a, b in combinations(row, 2)
        )
        log_odds = (
            fm.bias[0]
            + fm.weights[row].sum()
            + interaction_sum / max(len(row), 1) ** 0.5
        )
        expected.append(1 / (1 + np.exp(-log_odds)))
    actual = fm.probabilities(
        SparseFeatureBatch(
            np.array(sum(rows, [])), np.array([len(row) for row in rows])
        )
    )
    assert actual == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=4), rng.normal(size=(2, 4))
    )
    batch = SparseFeatureBatch(np.array([0, 1, 3, 1, 2]), np.array([3, 0, 2]))
    labels = np.array([1, 0, 0])

    def log_loss():
        return -np.log(np.abs(1 - labels - fm.probabilities(batch))).mean()

    for parameters, gradients in zip(fm, fm.gradients(batch, labels)):
        for index in np.ndindex(parameters.shape):
            loss_before = log_loss()
            parameters[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


def test_model_trained_without_labels_predicts_non_toxic(spark, no_docs):
    empty_model = train_toxicity(no_docs, make_labels_df(spark, []))
    assert (
        predictions(spark, ["blargface", None], empty_model) == [0, 0]
        and predictions(spark, [], empty_model) == []
    )
