"""A small neural network that predicts a masked symbol from its left and right context.

Position-specific embeddings of the context symbols are summed into one hidden layer. The output is a hierarchical
softmax (Morin and Bengio, 2005): each symbol is a path in the Huffman tree of the corpus counts, and each internal node
(*fork*) has a logistic unit. Probabilities are normalized, but a prediction evaluates only about ten forks instead of
the whole vocabulary.

Batches are sorted by target leaf, so examples that pass through the same fork are contiguous. Examples with the same
path through the *trunk*, the levels nearest the root, share one matrix product. Deeper levels are processed one at a
time, bottom-up.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from jobloom.llm.arrays import counts_to_offsets

_LEARNING_RATE = 0.2
_TRUNK_LEVELS = 8


class HuffmanTree(NamedTuple):
    """A Huffman tree with nodes numbered by level, deepest first. Fork ``f`` has children ``2f`` and ``2f + 1``.

    ``leaves`` and ``forks`` hold the node id of each symbol and fork, and ``log_odds`` holds each fork's bias towards
    its odd child. ``level_ends`` holds the end offsets of the levels below the trunk. ``ways`` maps each symbol to its
    trunk path, a row index into ``trunk_forks`` and ``trunk_turns``. A turn is -1 for the even child, 1 for the odd
    child, and 0 for padding in paths shorter than the trunk.
    """

    leaves: np.ndarray
    forks: np.ndarray
    log_odds: np.ndarray
    level_ends: np.ndarray
    ways: np.ndarray
    trunk_forks: np.ndarray
    trunk_turns: np.ndarray


class Weights(NamedTuple):
    """Network weights. ``embeddings`` has a block per context position, with a row per symbol plus one for padding."""

    embeddings: np.ndarray
    forks: np.ndarray


class _PathSteps(NamedTuple):
    """The forks on the examples' paths, with their weights, the branch taken and the logit of the odd child."""

    forks: np.ndarray
    fork_weights: np.ndarray
    turns: np.ndarray
    log_odds: np.ndarray


def build_huffman_tree(counts: np.ndarray) -> HuffmanTree:
    """Build the tree for two or more symbols with positive counts. Within each level, forks precede leaves."""
    depths = _huffman_depths(counts)
    leaves = np.zeros(len(counts), np.intp)
    forks = []
    level_ends = [0]
    log_odds = []
    fork_counts = np.zeros(0)
    for depth in range(depths.max(), 0, -1):
        symbols = np.flatnonzero(depths == depth)
        leaves[symbols] = level_ends[-1] + len(fork_counts) + np.arange(len(symbols))
        level_counts = np.append(fork_counts, counts[symbols])
        level_ends.append(level_ends[-1] + len(level_counts))
        fork_counts = level_counts[0::2] + level_counts[1::2]
        forks.append(level_ends[-1] + np.arange(len(fork_counts)))
        log_odds.append(np.log(level_counts[1::2] / level_counts[0::2]))
    forks = np.concatenate(forks)
    lower_level_ends = np.array(level_ends[1:-_TRUNK_LEVELS], np.intp)
    return HuffmanTree(
        leaves,
        forks,
        np.float32(np.concatenate(log_odds)),
        lower_level_ends,
        *_build_trunk_paths(leaves, forks, lower_level_ends)
    )


def init_weights(vocab_size: int, window_radius: int, hidden_size: int) -> Weights:
    """Initialize the weights so that the network predicts the corpus unigram distribution."""
    embeddings = np.random.default_rng(0).normal(
        0, 0.05, (2 * window_radius * (vocab_size + 1), hidden_size)
    )
    return Weights(
        embeddings.astype(np.float32),
        np.zeros((vocab_size - 1, hidden_size), np.float32),
    )


def log_probabilities(
    weights: Weights, tree: HuffmanTree, contexts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each target, given its column in ``contexts``."""

    def compute_branch_log_probs(steps: _PathSteps) -> np.ndarray:
        margins = steps.turns * steps.log_odds
        return np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins)))

    order = _argsort_by_leaf(tree, targets)
    hidden = _compute_hidden_layer(weights, contexts.take(order, axis=1))
    _, trunk = _forward_trunk(weights, tree, hidden, targets)
    sorted_log_probs = np.einsum(
        "ij,ij->i", compute_branch_log_probs(trunk), np.abs(trunk.turns)
    )
    for level in _forward_below_trunk(weights, tree, hidden, targets.take(order)):
        sorted_log_probs[: len(level.forks)] += compute_branch_log_probs(level)
    log_probs = np.empty_like(sorted_log_probs)
    log_probs[order] = sorted_log_probs
    return log_probs


def adagrad_step(
    weights: Weights,
    accumulators: list[np.ndarray],
    tree: HuffmanTree,
    contexts: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Take an in-place AdaGrad step on the log-likelihood, using one squared-gradient accumulator per weight row."""
    order = _argsort_by_leaf(tree, targets)
    contexts = contexts.take(order, axis=1).astype(np.intp)
    hidden = _compute_hidden_layer(weights, contexts)

    spans, trunk = _forward_trunk(weights, tree, hidden, targets)
    errors = (trunk.turns - np.tanh(trunk.log_odds / 2) * np.abs(trunk.turns)) / 2
    hidden_grads = np.empty_like(hidden)
    trunk_grads = np.zeros_like(trunk.fork_weights)
    for span, fork_weights, grads in zip(spans, trunk.fork_weights, trunk_grads):
        errors[span].dot(fork_weights, hidden_grads[span])
        errors[span].T.dot(hidden[span], grads)
    fork_grads = [
        _sum_gradients_by_row(
            trunk.forks.ravel(),
            _view_as_complex(trunk_grads.reshape(trunk.forks.size, -1)).T,
        )
    ]

    for level in _forward_below_trunk(weights, tree, hidden, targets.take(order)):
        errors = ((level.turns - np.tanh(level.log_odds / 2)) / 2)[:, None]
        hidden_grads[: len(errors)] += level.fork_weights * errors
        run_starts = np.flatnonzero(
            np.concatenate(([True], level.forks[1:] != level.forks[:-1]))
        )
        grads = np.add.reduceat(
            _view_as_complex(hidden[: len(errors)] * errors), run_starts
        )
        fork_grads.append((level.forks[run_starts], grads.view(np.float32)))

    hidden_grads *= 1 - hidden * hidden
    grad_columns = _view_as_complex(hidden_grads).T.copy()
    rows_per_position = len(weights.embeddings) // len(contexts)
    for position, symbols in enumerate(contexts):
        rows, grads = _sum_gradients_by_row(symbols, grad_columns)
        _apply_adagrad_update(
            weights.embeddings,
            accumulators[0],
            position * rows_per_position + rows,
            grads,
        )
    _apply_adagrad_update(
        weights.forks, accumulators[1], *map(np.concatenate, zip(*fork_grads))
    )


def _huffman_depths(counts: np.ndarray) -> np.ndarray:
    heap = [(count, node) for node, count in enumerate(counts.tolist())]
    merges = []
    heapq.heapify(heap)
    while len(heap) > 1:
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        heapq.heappush(heap, (left_count + right_count, len(counts) + len(merges)))
        merges.append((left, right))
    depths = [0] * (len(counts) + len(merges))
    for parent, (left, right) in reversed(list(enumerate(merges, len(counts)))):
        depths[left] = depths[right] = depths[parent] + 1
    return np.array(depths[: len(counts)])


def _build_trunk_paths(
    leaves: np.ndarray, forks: np.ndarray, level_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute ``ways``, ``trunk_forks`` and ``trunk_turns`` by walking up from each symbol's deepest trunk node."""
    nodes = leaves.copy()
    for end in level_ends:
        nodes[nodes < end] = forks[nodes[nodes < end] >> 1]
    nodes, path_ids = np.unique(nodes, return_inverse=True)
    path_forks, turns = np.zeros((2, len(nodes), _TRUNK_LEVELS), np.intp)
    for level in range(_TRUNK_LEVELS):
        has_parent = nodes != forks[-1]
        path_forks[has_parent, level], turns[has_parent, level] = (
            nodes[has_parent] >> 1,
            2 * (nodes[has_parent] & 1) - 1,
        )
        nodes[has_parent] = forks[nodes[has_parent] >> 1]
    return path_ids, path_forks, np.float32(turns)


def _argsort_by_leaf(tree: HuffmanTree, targets: np.ndarray) -> np.ndarray:
    """Return the indices that sort the targets by leaf. Downcasting to a narrow integer lets NumPy use radix sort."""
    return np.argsort(
        tree.leaves.take(targets).astype(np.min_scalar_type(tree.forks[-1])),
        kind="stable",
    )


def _compute_hidden_layer(weights: Weights, contexts: np.ndarray) -> np.ndarray:
    hidden = np.zeros((contexts.shape[1], weights.forks.shape[1]), np.float32)
    for embeddings, symbols in zip(
        np.split(weights.embeddings, len(contexts)), contexts
    ):
        hidden += embeddings.take(symbols, axis=0)
    return np.tanh(hidden, out=hidden)


def _forward_trunk(
    weights: Weights, tree: HuffmanTree, hidden: np.ndarray, targets: np.ndarray
) -> tuple[list[slice], _PathSteps]:
    """Return each trunk path's slice of examples, and the steps: forks and weights per path, the rest per example."""
    counts = np.bincount(tree.ways.take(targets), minlength=len(tree.trunk_forks))
    spans = [slice(*bounds) for bounds in pairwise(counts_to_offsets(counts).tolist())]
    fork_weights = weights.forks.take(tree.trunk_forks, axis=0)
    log_odds = np.empty((len(targets), _TRUNK_LEVELS), np.float32)
    for span, path_weights in zip(spans, fork_weights.transpose(0, 2, 1)):
        hidden[span].dot(path_weights, log_odds[span])
    log_odds += tree.log_odds.take(tree.trunk_forks).repeat(counts, axis=0)
    return spans, _PathSteps(
        tree.trunk_forks,
        fork_weights,
        tree.trunk_turns.repeat(counts, axis=0),
        log_odds,
    )


def _forward_below_trunk(
    weights: Weights, tree: HuffmanTree, hidden: np.ndarray, targets: np.ndarray
) -> Iterator[_PathSteps]:
    """Yield the steps of each level, deepest first, for the leading examples whose leaves are at least that deep."""
    nodes = tree.leaves.take(targets)
    for count in filter(None, np.searchsorted(nodes, tree.level_ends).tolist()):
        forks = nodes[:count] >> 1
        fork_weights = weights.forks.take(forks, axis=0)
        log_odds = np.einsum(
            "ij,ij->i", fork_weights, hidden[:count]
        ) + tree.log_odds.take(forks)
        yield _PathSteps(
            forks, fork_weights, np.float32(nodes[:count] & 1) * 2 - 1, log_odds
        )
        nodes[:count] = tree.forks.take(forks)


def _apply_adagrad_update(
    values: np.ndarray, accumulator: np.ndarray, rows: np.ndarray, grads: np.ndarray
) -> None:
    accumulator[rows] += np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
    grads *= (_LEARNING_RATE / np.sqrt(accumulator[rows]))[:, None]
    values[rows] = values.take(rows, axis=0) + grads


def _sum_gradients_by_row(
    rows: np.ndarray, grad_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and their summed gradients, given gradient columns from ``_view_as_complex``."""
    row_to_group = np.bincount(rows)
    distinct_rows = np.flatnonzero(row_to_group > 0)
    row_to_group[distinct_rows] = np.arange(len(distinct_rows))
    group_ids = row_to_group.take(rows)
    totals = np.zeros((len(grad_columns), len(distinct_rows)), grad_columns.dtype)
    for total, column in zip(totals, grad_columns):
        np.add.at(total, group_ids, column)
    return distinct_rows, totals.T.copy().view(np.float32)


def _view_as_complex(values: np.ndarray) -> np.ndarray:
    """View column pairs as complex numbers to halve NumPy's additions. Does nothing if the column count is odd."""
    return values if values.shape[1] % 2 else values.view(np.complex64)
