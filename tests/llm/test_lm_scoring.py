import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from jobloom.llm import lm_scoring, queries
from jobloom.llm.lm_scoring import (
    _FIRST_BATCH,
    ModelOptions,
    score_corpus,
    score_documents,
    train_masked_model,
)
from jobloom.llm.window_network import log_probabilities
from jobloom.llm.words import hash_strings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_rows,
)
from tests.support import settings, low_size_thresholds, values


def generate_paired_text(seed):
    """Generate text in which ``aN`` is always followed by ``bN``, so each token predicts its pair."""
    return " ".join(f"a{i} b{i}" for i in random.Random(seed).choices(range(10), k=200))


def hash_tokens(tokens):
    return hash_strings(pa.array(tokens, pa.string())).view(np.int64).tolist()


def reference_pseudo_log_likelihood(model, token_counts, tokens):
    """Compute a text's pseudo-log-likelihood token by token, traversing the hierarchical softmax tree node by node."""
    weights = model.weights
    tree = model.tree
    vocab = model.tokens.tolist()
    padding_id = len(model.log_shares)

    def to_symbol(token):
        return (
            vocab.index(token)
            if token in vocab
            else len(vocab) + token % (padding_id - len(vocab))
        )

    padded_symbols = (
        [padding_id] * 2 + [to_symbol(token) for token in tokens] + [padding_id] * 2
    )
    log_likelihood = 0.0
    for position, token in enumerate(tokens, 2):
        embedding_rows = [
            slot * (padding_id + 1) + padded_symbols[position + offset]
            for slot, offset in enumerate((-2, -1, 1, 2))
        ]
        hidden = np.tanh(weights.embeddings[embedding_rows].sum(axis=0))
        node = tree.leaves[padded_symbols[position]]
        while node != tree.forks[-1]:
            odd_child_prob = 1 / (
                1
                + math.exp(
                    -weights.forks[node // 2] @ hidden - tree.log_odds[node // 2]
                )
            )
            log_likelihood = log_likelihood + math.log(
                odd_child_prob if node % 2 else 1 - odd_child_prob
            )
            node = tree.forks[node // 2]
        if token not in vocab:
            bucket_total = sum(
                count
                for other_token, count in token_counts.items()
                if to_symbol(other_token) == padded_symbols[position]
            )
            log_likelihood += math.log(max(token_counts[token], 1) / (bucket_total + 1))
    return log_likelihood


def corpus_perplexity(scores_df):
    num_tokens, log_likelihood = scores_df.agg(
        F.sum("n_tokens"), F.sum("log_likelihood")
    ).first()
    return math.exp(-log_likelihood / num_tokens)


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, [generate_paired_text(seed) for seed in range(600)])
    )


def test_trained_model_scores_match_reference_implementation(spark):
    texts = [generate_text(seed, 150).replace(".", " .") for seed in range(305)]
    options = ModelOptions(
        own_symbols=60, shared_symbols=4, shard_tokens=10_000, listed_counts=200
    )
    trained_model = train_masked_model(documents(spark, texts[5:]), options)
    token_counts = Counter(hash_tokens(" ".join(texts[5:]).split()))
    actual = [
        row[2]
        for row in values(score_documents(documents(spark, texts[:8]), trained_model))
    ]
    assert (
        np.abs(trained_model.weights.forks).max() > 0.1
        and 0 < len(trained_model.listed) <= 200 < trained_model.rare_counts.count()
    )
    assert actual == pytest.approx(
        [
            reference_pseudo_log_likelihood(
                trained_model, token_counts, hash_tokens(text.split())
            )
            for text in texts[:8]
        ],
        1e-5,
    )


def test_held_out_tokens_are_predicted_from_bidirectional_context(spark, model):
    text = generate_paired_text(-1000)
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 400))
    ordered_perplexity, shuffled_perplexity = (
        row[3]
        for row in values(
            score_documents(documents(spark, [text, shuffled_text]), model)
        )
    )
    # With one-sided context, every other token would have probability 1/10, giving a perplexity of sqrt(10).
    assert ordered_perplexity < 2 < 10**0.5 and shuffled_perplexity > 20


def test_symbol_probabilities_sum_to_one(model):
    symbols = np.arange(len(model.log_shares))
    contexts = np.tile([3, 1, 4, len(symbols)], (len(symbols), 1)).T
    assert np.exp(
        log_probabilities(model.weights, model.tree, contexts, symbols)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_untrained_model_returns_exact_unigram_frequencies(spark):
    docs = documents(spark, ["A a a b, b", "a c"])
    untrained_model = train_masked_model(
        docs, ModelOptions(own_symbols=2, shared_symbols=1, epochs=0)
    )
    # Including one unseen token, the total count is 9: 4 for "a", 2 for "b", and 1 each for ",", "c" and the unseen token.
    logp_a, logp_b, logp_rare = (
        math.log(frequency) for frequency in (4 / 9, 2 / 9, 1 / 9)
    )
    assert values(
        score_documents(docs, untrained_model), "doc_id", "n_tokens", "log_likelihood"
    ) == [
        (0, 6, pytest.approx(3 * logp_a + 2 * logp_b + logp_rare)),
        (1, 2, pytest.approx(logp_a + logp_rare)),
    ]


def test_rare_tokens_keep_individual_frequencies(spark, any_limits):
    docs = documents(spark, ["a " * 9 + "b " * 5, "c c d"])
    untrained_model = train_masked_model(
        docs, ModelOptions(own_symbols=1, shared_symbols=1, epochs=0)
    )
    logp_a, logp_b, logp_c, logp_singleton = (
        math.log(count / 18) for count in (9, 5, 2, 1)
    )
    eval_df = documents(
        spark, [(0, "b"), (0, "b"), (1, "c"), (2, "d"), (3, "unseen"), (4, "b a c b d")]
    )
    actual = [row[2] for row in values(score_documents(eval_df, untrained_model))]
    assert actual == pytest.approx(
        [
            logp_b,
            logp_b,
            logp_c,
            logp_singleton,
            logp_singleton,
            logp_a + 2 * logp_b + logp_c + logp_singleton,
        ]
    )


def test_ties_at_vocabulary_cutoff_are_broken_by_hash(spark):
    untrained_model = train_masked_model(
        documents(spark, ["top c top", "b a"]), ModelOptions(own_symbols=2, epochs=0)
    )
    assert untrained_model.tokens.tolist() == [
        *hash_tokens(["top"]),
        min(hash_tokens(["a", "b", "c"])),
    ]


def test_training_uses_every_token_position(spark):
    docs = documents(spark, [f"a{i} b{i}" for i in range(8000)])
    before, after = (
        train_masked_model(docs, ModelOptions(epochs=epochs)).weights.embeddings
        for epochs in (0, 1)
    )
    # Each token is the only context of one position. Output weights start at zero, so the first batch updates no embeddings.
    is_updated = (after != before).reshape(4, -1, after.shape[1]).any(axis=(0, 2))
    assert is_updated[:16_000].sum() == 16_000 - _FIRST_BATCH


def test_shards_contain_each_row_once_and_split_hot_keys(spark):
    columns = (
        "id AS row_no",
        "greatest(id, 3000) AS key",
        "1 AS n_tokens",
        "id AS symbols",
    )
    with low_size_thresholds(spark):
        rounds = lm_scoring._iter_training_rounds(
            spark.range(6000).selectExpr(*columns), shard_tokens=100, epoch=0
        )
        rows_by_round = [
            values(shards_df, "symbols", spark_partition_id())
            for shards_df, _ in rounds
        ]
    assert sorted(row_id for rows in rows_by_round for row_id, _ in rows) == list(
        range(6000)
    )
    shard_sizes_by_round = [
        Counter(shard_id for _, shard_id in rows) for rows in rows_by_round
    ]
    assert [len(shard_sizes) for shard_sizes in shard_sizes_by_round] == [
        1,
        4,
        13,
    ] and max(shard_sizes_by_round[-1].values()) < 500


def test_training_halves_perplexity_regardless_of_partitioning(spark, medium_dir):
    docs = documents(spark, read_document_rows(medium_dir))
    trained_perplexity = corpus_perplexity(queries.pseudo_likelihood(spark, medium_dir))
    assert (
        trained_perplexity
        < corpus_perplexity(score_corpus(docs, ModelOptions(epochs=0))) / 2
    )
    for num_partitions in (1, 4, 16):
        with settings(
            spark,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(20 * num_partitions)},
        ):
            assert corpus_perplexity(
                score_corpus(docs.repartition(num_partitions))
            ) == pytest.approx(trained_perplexity, 1e-4)


def test_edge_case_rows_are_scored_independently(odd_docs):
    model = train_masked_model(odd_docs)
    scores = values(score_documents(odd_docs, model))
    assert (
        len(scores) == len(EDGE_CASE_ROWS)
        and sum(row[1:] == (0, 0.0, None) for row in scores) == 4
    )
    assert all(
        math.isfinite(log_likelihood) and log_likelihood < 0
        for _, num_tokens, log_likelihood, _ in scores
        if num_tokens
    )
    coalesced_scores = values(score_documents(odd_docs.coalesce(1), model))
    assert [row[2] for row in coalesced_scores] == pytest.approx(
        [row[2] for row in scores], rel=1e-5
    )


def test_empty_input(no_docs):
    assert score_documents(no_docs, train_masked_model(no_docs)).collect() == []
