"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions. An insult combined with a mention of a group
can therefore score higher than the sum of the two, which a linear model cannot express.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode_outer,
    log,
    xxhash64,
    zeroifnull,
)

from jobloom.llm.arrays import (
    list_array,
    counts_to_offsets,
    pack_lists,
    make_text_udf,
    concat_ranges,
)
from jobloom.llm.corpus import text_key, text_or_empty
from jobloom.llm.factorization_machine import (
    FactorizationMachine,
    SparseFeatureBatch,
    fit_factorization_machine,
)
from jobloom.llm.words import TERMS, hash_spans, mix64, lookup_indices, split_lowercased
from jobloom.operators.ranking import first_per_key
from jobloom.sources.workspace import drop_staged, stage

THRESHOLD = 0.5

_HASH_BITS = 43
# Prefixes of these lengths are also hashed, so that unseen inflections or compounds of a known word still match.
_STEM_BYTES = (4, 6)
# A term's first four occurrences in a text are separate features, as is each later doubling of its count. The count
# bucket is stored in the low bits of the hash; this many bits are enough for the longest possible text.
_OCCURRENCE_BITS = 5


class ToxicityModel(NamedTuple):
    """A trained model. Each hash in ``terms`` has a dedicated feature; all other terms share the remaining features."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    informative_terms: int = 4096,
    frequent_terms: int = 256,
    shared_features: int = 1 << 17,
    factors: int = 4,
    steps: int = 56,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``sample_rows`` labelled documents are sampled by hash. No terms are dropped, since a term that is neutral
    alone may matter in an interaction. The top ``informative_terms`` by association with the label and the top
    ``frequent_terms`` by frequency get dedicated features to avoid collisions; all other terms are hashed into
    ``shared_features`` additional buckets. The sample stays on the executors, regardless of text length.

    Labels with a null id or value are ignored. An id with conflicting labels is treated as toxic, and documents are
    deduplicated by id. With no labels, the model classifies nothing as toxic.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labelled_docs = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = stage(first_per_key(labelled_docs, ["doc_id"], text_key()))

    terms = _select_feature_terms(sample, informative_terms, frequent_terms)
    n_features = len(terms) + shared_features
    features_udf = make_text_udf(
        lambda texts: _pack_features(
            _extract_indexed_features(texts, terms, n_features)
        ),
        "binary",
    )
    training_df = stage(
        sample.select("toxic", features_udf("text")).toDF("label", "features")
    )
    drop_staged(sample)
    machine = fit_factorization_machine(
        training_df, n_features, factors, steps, shared_features
    )
    drop_staged(training_df)
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 if ``score >= threshold``).

    Only the text is scored. A null or empty text has no terms, so its score depends only on the model's bias.
    """
    scored = docs.select(
        "doc_id",
        make_text_udf(partial(_score_texts, model=model), "double")(
            text_or_empty()
        ).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    return docs.filter(
        make_text_udf(partial(_score_texts, model=model), "double")(text_or_empty())
        < threshold
    )


def _select_feature_terms(
    sample: DataFrame, n_informative: int, n_frequent: int
) -> np.ndarray:
    """Select the top terms by log-likelihood ratio against the label prior, plus the top terms by document frequency."""
    n_docs, n_toxic = sample.agg(count("*"), zeroifnull(F.sum("toxic"))).first()
    prior = (n_toxic + 1) / (n_docs + 2)
    distinct_terms_udf = make_text_udf(
        lambda texts: _to_list_array(_extract_hashed_features(texts)), "array<bigint>"
    )
    term_counts = (
        sample.select("toxic", explode_outer(distinct_terms_udf("text")).alias("term"))
        .groupBy("term")
        .agg(count("term").alias("n"), F.sum("toxic").alias("hits"))
    )
    candidates = stage(term_counts.filter("n > 1"))
    doc_freq = col("n")
    toxic_freq = col("hits")
    llr = sum(
        zeroifnull(k * log(k / doc_freq / p))
        for k, p in ((toxic_freq, prior), (doc_freq - toxic_freq, 1 - prior))
    )
    top_terms = [
        candidates.orderBy(metric.desc(), "term").limit(k)
        for metric, k in ((llr, n_informative), (doc_freq, n_frequent))
    ]
    return np.unique(top_terms[0].union(top_terms[1]).toArrow()["term"].to_numpy())


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every lowercased term and stem."""
    words = split_lowercased(texts, TERMS)
    text_indices = [words.owners()]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= size)
        text_indices.append(text_indices[0][word_indices])
        hashes.append(
            ~hash_spans(
                words.data,
                words.starts[word_indices],
                words.starts[word_indices] + size,
            )
        )
    truncated_hashes = np.concatenate(hashes) >> np.uint64(
        64 - _HASH_BITS + _OCCURRENCE_BITS
    )
    return np.concatenate(text_indices), truncated_hashes.view(np.int64)


def _encode_term_counts(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and feature hashes, sorted by text, with one entry per count bucket that a term reaches."""
    keys = np.sort(text_indices << _HASH_BITS | hashes << _OCCURRENCE_BITS)
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(run_starts, append=len(keys))
    bucketed_keys = concat_ranges(
        keys[run_starts], np.minimum(counts, 1 + np.frexp(counts)[1])
    )
    return bucketed_keys >> _HASH_BITS, bucketed_keys & ((1 << _HASH_BITS) - 1)


def _extract_hashed_features(texts: pa.Array) -> SparseFeatureBatch:
    text_indices, hashes = _encode_term_counts(*_hash_terms(texts))
    return SparseFeatureBatch(hashes, np.bincount(text_indices, minlength=len(texts)))


def _extract_indexed_features(
    texts: pa.Array, terms: np.ndarray, n_features: int
) -> SparseFeatureBatch:
    """Return each text's feature indices: a term's position in ``terms``, or else a shared hash bucket after those."""
    text_indices, hashes = _encode_term_counts(*_hash_terms(texts))
    feature_ids = lookup_indices(hashes, terms)
    feature_ids = np.where(
        feature_ids < 0,
        len(terms) + mix64(hashes).view(np.int64) % (n_features - len(terms)),
        feature_ids,
    )
    keys = np.sort(text_indices * n_features + feature_ids)
    text_indices, feature_ids = np.divmod(
        keys[np.diff(keys, prepend=-1) > 0], n_features
    )
    return SparseFeatureBatch(
        feature_ids, np.bincount(text_indices, minlength=len(texts))
    )


def _to_list_array(batch: SparseFeatureBatch) -> pa.Array:
    return list_array(batch.features, counts_to_offsets(batch.sizes))


def _pack_features(batch: SparseFeatureBatch) -> pa.Array:
    return pack_lists(batch.features.astype(np.int32), counts_to_offsets(batch.sizes))


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    return pa.array(
        model.machine.probabilities(
            _extract_indexed_features(texts, model.terms, len(model.machine.weights))
        )
    )
