"""Document scoring by masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, ACL 2020).

Each token is masked in turn and predicted from its left and right context by a window network. The document's score is
the sum of the conditional log-probabilities. Tokens are lower-case runs of letters and digits, and runs of other
visible characters.

The model is trained on all documents. Tokens are counted exactly and the texts are encoded as two-byte symbols.
Documents are then hash-partitioned into training rounds and shards. Each task trains a replica of the network on every
position in one shard, and Spark averages the replicas after each round. Both shard count and shard size grow each
round, so few rounds are needed and a larger corpus gives more steps. None of this depends on input partitioning or
cluster size.

Rare tokens are predicted in two steps, as in a class-based model: the network predicts the probability of the token's
class, which is multiplied by the token's relative frequency within that class. The counts stay in an unbounded table:
the most frequent entries are looked up within the tasks, and the long tail is joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from jobloom.llm.arrays import (
    BATCH_BYTES,
    flat_map_texts,
    list_array,
    counts_to_parent_indices,
    pack_lists,
    make_text_udf,
    struct_array,
    unpack_lists,
)
from jobloom.llm.averaging import mean_over_partitions, flatten_arrays, unflatten_arrays
from jobloom.llm.corpus import text_or_empty, with_row_numbers
from jobloom.llm.window_network import (
    HuffmanTree,
    Weights,
    build_huffman_tree,
    init_weights,
    adagrad_step,
    log_probabilities,
)
from jobloom.llm.words import (
    TERMS_AND_PUNCTUATION,
    count_words,
    lookup_indices,
    split_lowercased,
)
from jobloom.operators.joins import find_hot_keys, with_shard_count
from jobloom.sources.workspace import drop_staged, eager_shuffle_cleanup, stage

_SYMBOL_DTYPE = np.dtype(np.uint16)
# Mini-batch sizes for the first round, which is short, and for all later rounds.
_FIRST_BATCH, _LATER_BATCH = 2048, 16_384
_SCORING_BATCH_SIZE = 16_384
_SHUFFLE_BUFFER_TOKENS = 1 << 18


@dataclass(frozen=True)
class ModelOptions:
    """Network and training hyperparameters. The count table grows with the vocabulary regardless of these.

    The ``own_symbols`` most frequent tokens each get a dedicated symbol, with ties broken by smaller hash; all others
    are hashed into ``shared_symbols`` buckets. The network has a context window of ``reach`` tokens on each side and a
    hidden layer of size ``width``. An epoch trains on every position once, and its first round has one shard of
    ``shard_tokens``. At most ``listed_counts`` rare-token counts are sent to the tasks, which affects only performance.
    """

    own_symbols: int = 16_000
    shared_symbols: int = 256
    reach: int = 2
    width: int = 16
    epochs: int = 1
    shard_tokens: int = 1 << 18
    listed_counts: int = 1 << 19

    def __post_init__(self):
        if self.own_symbols + self.shared_symbols > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError(
                f"there can be at most {np.iinfo(_SYMBOL_DTYPE).max} symbols"
            )


class MaskedModel(NamedTuple):
    """A trained network with its vocabulary.

    Each token hash in ``tokens`` has a dedicated symbol. All other tokens are hashed into shared symbols: ``listed``
    holds the counts of the most frequent in memory, and ``rare_counts`` holds the ``count`` of each remaining repeated
    ``word``. ``log_shares`` is the log fraction of a symbol's probability assigned to one token: all of it for a
    dedicated symbol, or the fraction per corpus occurrence for a shared one. An unseen token counts as one occurrence.
    """

    tokens: np.ndarray
    log_shares: np.ndarray
    tree: HuffmanTree
    weights: Weights
    reach: int
    listed: pd.Series
    rare_counts: DataFrame


def train_masked_model(
    docs: DataFrame, options: ModelOptions = ModelOptions()
) -> MaskedModel:
    """Count tokens and train the network on all texts, without deduplicating rows.

    If the corpus has no tokens, the model is uniform.
    """
    model, encoded = _train_and_encode(docs, options)
    drop_staged(encoded)
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score every token and return each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``perplexity``.

    ``log_likelihood`` is the sum of the tokens' conditional natural log-probabilities. ``perplexity`` is
    ``exp(-log_likelihood / n_tokens)``; lower values mean the text is more similar to the corpus. A null or blank text
    gets 0, 0.0 and null respectively.
    """
    return _score_encoded(model, _encode_documents(docs, model))


def score_corpus(docs: DataFrame, options: ModelOptions = ModelOptions()) -> DataFrame:
    """Train a model on ``docs`` and score them as ``score_documents`` does, encoding them only once."""
    return _score_encoded(*_train_and_encode(docs, options))


def _train_and_encode(
    docs: DataFrame, options: ModelOptions
) -> tuple[MaskedModel, DataFrame]:
    with eager_shuffle_cleanup(docs.sparkSession):
        model = _build_unigram_model(docs, options)
        encoded = _encode_documents(docs, model)
        state = flatten_arrays(
            *model.weights, *(np.ones(len(param)) for param in model.weights)
        )
        batch_size = _FIRST_BATCH
        for epoch in range(options.epochs):
            for symbols, n_shards in _iter_training_rounds(
                encoded, options.shard_tokens, epoch
            ):
                train = partial(_train_shard, _strip_counts(model), state, batch_size)
                state += mean_over_partitions(symbols, n_shards, train)
                batch_size = _LATER_BATCH
    return model._replace(weights=_unpack_state(state, model)[0]), encoded


def _build_unigram_model(docs: DataFrame, options: ModelOptions) -> MaskedModel:
    """Build the untrained model, which predicts each token by its relative frequency in the corpus."""
    partial_counts = flat_map_texts(
        docs.select(text_or_empty()),
        _count_tokens,
        "word bigint, count bigint",
        BATCH_BYTES,
    )
    counts = stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    frequent = stage(counts.orderBy(desc("count"), "word").limit(options.own_symbols))
    rare = counts.join(broadcast(frequent), "word", "left_anti")
    # Start each shared symbol with a pseudocount of one to reserve probability for unseen tokens.
    shared_counts = np.ones(options.shared_symbols)
    for symbol, total in (
        rare.groupBy(pmod("word", lit(len(shared_counts))))
        .agg(F.sum("count"))
        .collect()
    ):
        shared_counts[symbol] += total

    vocab = frequent.toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    log_shares = np.append(np.zeros(len(vocab)), -np.log(shared_counts))
    tree = build_huffman_tree(np.append(vocab["count"].to_numpy(), shared_counts))
    weights = init_weights(len(log_shares), options.reach, options.width)
    head_counts, tail_counts = _split_by_frequency(
        rare.where("count > 1"), options.listed_counts
    )
    return MaskedModel(
        vocab["word"].to_numpy(),
        log_shares,
        tree,
        weights,
        options.reach,
        head_counts,
        tail_counts,
    )


def _split_by_frequency(
    counts: DataFrame, max_words: int
) -> tuple[pd.Series, DataFrame]:
    """Split word counts into an in-memory head of at most ``max_words`` words and a distributed tail.

    The split uses the lowest count threshold that fits. There are few distinct counts, so the global window is cheap.
    """
    cumulative_words = F.sum("words").over(Window.orderBy(desc("count")))
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .withColumn("reaching", cumulative_words)
    )
    threshold = (
        histogram.where(col("reaching") <= max_words).agg(F.min("count")).first()[0]
        or math.inf
    )
    head = counts.where(col("count") >= threshold).toArrow()
    return pd.Series(head["count"].to_numpy(), head["word"].to_numpy()), counts.where(
        col("count") < threshold
    )


def _encode_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Materialise each row's ``symbols``, summed ``listed`` log-counts, ``rare`` token hashes and hash ``key``."""
    encode_udf = make_text_udf(
        partial(
            _encode_texts,
            tokens=model.tokens,
            n_symbols=len(model.log_shares),
            listed=model.listed,
        ),
        "n_tokens bigint, symbols binary, listed double, rare binary",
    )
    rows = docs.select(
        "doc_id",
        xxhash64("doc_id", text_or_empty()).alias("key"),
        encode_udf(text_or_empty()).alias("code"),
    )
    return with_row_numbers(rows.select("doc_id", "key", "code.*"))


def _iter_training_rounds(
    encoded: DataFrame, shard_tokens: int, epoch: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each round's symbols and shard (partition) count. Shard count quadruples and shard size doubles each round.

    Documents are hashed into ``[0, total_tokens)``, and each round takes a contiguous range. Heavily duplicated rows
    would all hash to the same value and cause skew, so they are hashed by row number instead.
    """
    total_tokens = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    key = col("key")
    if (hot_keys := find_hot_keys(encoded, ["key"])) is not None:
        encoded = with_shard_count(encoded, ["key"], hot_keys)
        key = when(col("_shards") > 1, col("row_no")).otherwise(key)
    hashed = encoded.withColumn(
        "place", pmod(xxhash64(key, lit(epoch)), lit(total_tokens))
    )
    start, max_shards = 0, 1
    while start < total_tokens:
        end = min(start + max_shards * shard_tokens, total_tokens)
        n_shards = math.ceil((end - start) / shard_tokens)
        round_docs = hashed.where(col("place").between(start, end - 1))
        round_docs = round_docs.repartitionById(
            n_shards, (col("place") % n_shards).cast("int")
        )
        yield round_docs.sortWithinPartitions("place", "key").select(
            "symbols"
        ), n_shards
        start = end
        max_shards = 4 * max_shards
        shard_tokens = 2 * shard_tokens


def _score_encoded(model: MaskedModel, encoded: DataFrame) -> DataFrame:
    """Score the encoded rows, materialise the result and drop the staged input."""
    predict_udf = make_text_udf(
        partial(_compute_log_likelihoods, model=_strip_counts(model)), "double"
    )
    predicted = encoded.select(
        "row_no",
        "doc_id",
        "n_tokens",
        "listed",
        predict_udf("symbols").alias("predicted"),
    )
    # The network scores a rare token as if it occurred once in the corpus, so its log-count must be added. Each batch
    # emits one lookup row per word, which avoids hot keys in the join.
    rare = encoded.select("row_no", "rare")
    inverted_index = flat_map_texts(
        rare, _index_rare_words, "word bigint, rows array<bigint>", BATCH_BYTES
    )
    with_counts = inverted_index.join(model.rare_counts.hint("merge"), "word")
    corrections = with_counts.select(
        explode("rows").alias("row_no"), log("count").alias("gain")
    )
    corrections = corrections.groupBy("row_no").agg(F.sum("gain").alias("gain"))
    log_likelihood = (col("predicted") + col("listed") + zeroifnull("gain")).alias(
        "log_likelihood"
    )
    with eager_shuffle_cleanup(encoded.sparkSession):
        scored = stage(
            predicted.join(corrections, "row_no", "left").select(
                "doc_id", "n_tokens", log_likelihood
            )
        )
    drop_staged(encoded)
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _strip_counts(model: MaskedModel) -> MaskedModel:
    """Return the model without its token counts, which the network does not need."""
    return model._replace(listed=None, rare_counts=None)


def _unpack_state(
    state: np.ndarray, model: MaskedModel
) -> tuple[Weights, list[np.ndarray]]:
    shapes = [param.shape for param in model.weights]
    arrays = unflatten_arrays(state, shapes + [shape[:1] for shape in shapes])
    return Weights(*arrays[: len(shapes)]), arrays[len(shapes) :]


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    return count_words(
        batch["text"],
        lambda texts: split_lowercased(texts, TERMS_AND_PUNCTUATION)
        .hashes()
        .view(np.int64),
    )


def _encode_texts(
    texts: pa.Array, tokens: np.ndarray, n_symbols: int, listed: pd.Series
) -> pa.Array:
    words = split_lowercased(texts, TERMS_AND_PUNCTUATION)
    hashes = words.hashes().view(np.int64)
    vocab_indices = lookup_indices(hashes, tokens)
    oov_positions = np.flatnonzero(vocab_indices < 0)
    symbols = vocab_indices.astype(_SYMBOL_DTYPE)
    symbols[oov_positions] = len(tokens) + hashes[oov_positions] % (
        n_symbols - len(tokens)
    )
    head_indices = listed.index.get_indexer(hashes[oov_positions])
    log_counts = np.log(listed.to_numpy()[head_indices[head_indices >= 0]])
    rare_positions = oov_positions[head_indices < 0]
    return struct_array(
        n_tokens=words.counts(),
        symbols=pack_lists(symbols, words.offsets),
        listed=np.bincount(
            words.owners()[oov_positions[head_indices >= 0]], log_counts, len(texts)
        ).astype(float),
        rare=pack_lists(
            hashes[rare_positions], np.searchsorted(rare_positions, words.offsets)
        ),
    )


def _pad_and_concatenate(
    symbols: np.ndarray, sizes: np.ndarray, model: MaskedModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols as one sequence with padding around each text, and each symbol's position in it."""
    positions = np.arange(len(symbols)) + model.reach * (
        counts_to_parent_indices(sizes) + 1
    )
    sequence = np.full(
        positions.max(initial=0) + model.reach + 1, len(model.log_shares), _SYMBOL_DTYPE
    )
    sequence[positions] = symbols
    return sequence, positions


def _iter_example_batches(
    sequence: np.ndarray, places: np.ndarray, radius: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield mini-batches of context windows and target symbols for the positions in ``places``."""
    context_offsets = np.delete(np.arange(-radius, radius + 1), radius)[:, None]
    for start in range(0, len(places), size):
        batch = places[start : start + size]
        yield sequence.take(batch + context_offsets), sequence.take(batch)


def _iter_shuffle_buffers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Group texts into shuffle buffers whose boundaries do not depend on the input batch boundaries."""
    buffer, n_tokens = [], 0
    for text in (text for batch in batches for text in batch["symbols"].to_pylist()):
        buffer.append(text)
        n_tokens += len(text) // _SYMBOL_DTYPE.itemsize
        if n_tokens >= _SHUFFLE_BUFFER_TOKENS:
            yield pa.array(buffer, pa.binary())
            buffer, n_tokens = [], 0
    yield pa.array(buffer, pa.binary())


def _train_shard(
    model: MaskedModel,
    state: np.ndarray,
    batch_size: int,
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, np.ndarray]:
    """Train on one shard and return its example count and the delta to the weights and AdaGrad accumulators."""
    local_state = state.copy()
    weights, accumulators = _unpack_state(local_state, model)
    rng, n_examples = np.random.default_rng(0), 0
    for texts in _iter_shuffle_buffers(batches):
        sequence, positions = _pad_and_concatenate(
            *unpack_lists(texts, _SYMBOL_DTYPE), model
        )
        n_examples += len(positions)
        for contexts, targets in _iter_example_batches(
            sequence, rng.permutation(positions), model.reach, batch_size
        ):
            adagrad_step(weights, accumulators, model.tree, contexts, targets)
    return n_examples, local_state - state


def _compute_log_likelihoods(texts: pa.Array, model: MaskedModel) -> pa.Array:
    symbols, sizes = unpack_lists(texts, _SYMBOL_DTYPE)
    batch_log_probs = [
        log_probabilities(model.weights, model.tree, contexts, targets)
        for contexts, targets in _iter_example_batches(
            *_pad_and_concatenate(symbols, sizes, model),
            model.reach,
            _SCORING_BATCH_SIZE,
        )
    ]
    token_log_probs = np.concatenate([[], *batch_log_probs]) + model.log_shares.take(
        symbols
    )
    return pa.array(
        np.bincount(counts_to_parent_indices(sizes), token_log_probs, len(texts)),
        pa.float64(),
    )


def _index_rare_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build an inverted index from each rare ``word`` in the batch to the row number of each occurrence."""
    hashes, sizes = unpack_lists(batch["rare"], np.int64)
    order = np.argsort(hashes, kind="stable")
    words, starts = np.unique(hashes[order], return_index=True)
    postings = list_array(
        batch["row_no"].to_numpy().repeat(sizes)[order], np.append(starts, len(order))
    )
    return pa.record_batch({"word": words, "rows": postings})
