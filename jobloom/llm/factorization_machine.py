"""A second-order factorization machine over binary features (Rendle, ICDM 2010), trained with logistic loss."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from jobloom.llm.arrays import counts_to_offsets, iter_slices, unpack_lists
from jobloom.llm.averaging import mean_over_partitions, flatten_arrays, unflatten_arrays

_FIRST_FACTORS = 0.03
_WEIGHT_RATE, _FACTOR_RATE = 0.15, 0.1
# Adam's beta1 and beta2 are low: full-batch gradients need little smoothing, and they shrink so fast that the moment
# estimates must decay quickly.
_SLOPE_MEMORY, _SQUARE_MEMORY = 0.65, 0.5
_WEIGHT_PENALTY = 0.3
_FACTOR_PENALTY = 2.0
_LEANING_PENALTY = 10.0
_BYTES_PER_TASK = 12 << 20
_BYTES_PER_SLICE = 1 << 20


class SparseFeatureBatch(NamedTuple):
    """The concatenated distinct feature indices of each row in a batch, and the number of features per row."""

    features: np.ndarray
    sizes: np.ndarray


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, plus a linear weight and a latent vector (a column of ``factors``) per feature.

    The interaction between two features is the dot product of their latent vectors.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseFeatureBatch) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseFeatureBatch, labels: np.ndarray
    ) -> "FactorizationMachine":
        """Return the gradient of the batch's mean logistic loss with respect to every parameter."""
        probabilities, scale, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        scaled_errors = errors * scale

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                rows.features, row_values.repeat(rows.sizes), len(self.weights)
            ).astype(np.float32)

        factor_grads = np.array(
            [sum_by_feature(scaled_errors * sums) for sums in factor_sums]
        ) - self.factors * sum_by_feature(scaled_errors)
        return FactorizationMachine(
            errors.sum(keepdims=True), sum_by_feature(errors), factor_grads
        )

    def _forward(self, rows: SparseFeatureBatch) -> tuple[np.ndarray, ...]:
        """Run the forward pass, computing all pairwise interactions in linear time.

        The interaction term is divided by the square root of the row's feature count so it does not dominate long rows.
        """
        active = np.flatnonzero(
            ((self.weights != 0) | self.factors.any(axis=0)).take(rows.features)
        )
        features = rows.features[active]
        sizes = np.diff(np.searchsorted(active, counts_to_offsets(rows.sizes)))
        factors = self.factors.take(features, axis=1)
        factor_sums = _row_sums(factors, sizes)
        sq_norms = _row_sums(np.einsum("ij,ij->j", factors, factors), sizes)
        scale = 1 / np.sqrt(np.maximum(rows.sizes, 1))
        interactions = (np.square(factor_sums).sum(axis=0) - sq_norms) / 2
        logits = (
            self.bias
            + _row_sums(self.weights.take(features), sizes)
            + scale * interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, scale, factor_sums


def fit_factorization_machine(
    rows: DataFrame, n_features: int, n_factors: int, steps: int, n_shared: int = 0
) -> FactorizationMachine:
    """Fit a regularised model with proximal Adam on a materialised table of ``label`` and packed 32-bit ``features``.

    At each step, the executors aggregate the gradient over all rows. The driver holds only the model and its gradients,
    and the result is independent of partitioning, up to floating-point rounding.

    Features more strongly associated with one label get a lower L1 penalty and a higher learning rate on their weights.
    This keeps the many uninformative features of a long row at zero, so they cannot outweigh a few predictive ones.

    The last ``n_shared`` features are numerous and mostly rare, so their factors are prone to overfitting. These
    factors also get an L1 penalty, which grows with label association so that the linear weight carries the main effect.
    """
    n_rows, n_positive, n_bytes = (
        rows.agg(count("*"), F.sum("label"), F.sum(length("features")))
        .fillna(0)
        .first()
    )
    prior = (n_positive + 0.5) / (n_rows + 2)
    n_tasks = n_bytes // _BYTES_PER_TASK + 1
    compute_mean = partial(mean_over_partitions, rows.coalesce(n_tasks), n_tasks)
    frequencies = np.zeros(2 * n_features) + compute_mean(
        partial(_feature_label_frequencies, n_features=n_features)
    )
    neg_counts, pos_counts = np.rint(n_rows * frequencies).reshape(2, n_features)
    factors = np.random.default_rng(0).normal(
        0, _FIRST_FACTORS, (n_factors, n_features)
    ) * (pos_counts + neg_counts > 0)
    shapes = [(1,), (n_features,), factors.shape]

    def broadcast_to_params(*parts: np.ndarray | float) -> np.ndarray:
        return flatten_arrays(*map(np.broadcast_to, parts, shapes))

    params = broadcast_to_params(np.log(prior / (1 - prior)), 0, factors)
    model = FactorizationMachine(*unflatten_arrays(params, shapes))
    if not n_rows:
        return model

    # Label association: how far each feature alone shifts the log-odds from the prior.
    association = np.abs(
        np.log((pos_counts / prior + 2) / (neg_counts / (1 - prior) + 2))
    )
    shared_l1 = (np.arange(n_features) >= n_features - n_shared) * (
        _WEIGHT_PENALTY + _LEANING_PENALTY * association
    )
    l1 = (
        broadcast_to_params(0, _WEIGHT_PENALTY / (0.1 + association), shared_l1)
        / n_rows
    )
    l2 = broadcast_to_params(0, 0, _FACTOR_PENALTY) / n_rows
    learning_rates = broadcast_to_params(
        _WEIGHT_RATE, _WEIGHT_RATE * (0.1 + association), _FACTOR_RATE
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        # Send only the few non-zero parameters; otherwise Spark would keep a file of the full model for every step.
        nonzero = np.flatnonzero(params).astype(np.int32)
        grads = (
            compute_mean(
                partial(
                    _mean_gradients,
                    shapes=shapes,
                    places=nonzero,
                    values=params[nonzero],
                )
            )
            + l2 * params
        )
        first_moment += (1 - _SLOPE_MEMORY) * (grads - first_moment)
        second_moment += (1 - _SQUARE_MEMORY) * (grads**2 + l1**2 - second_moment)
        step_sizes = (
            learning_rates
            * (1 - (step - 1) / steps)
            / (np.sqrt(second_moment / (1 - _SQUARE_MEMORY**step)) + 1e-8)
        )
        params -= step_sizes * first_moment / (1 - _SLOPE_MEMORY**step)
        params -= np.clip(params, -step_sizes * l1, step_sizes * l1)
    return model


def _feature_label_frequencies(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> tuple[int, np.ndarray]:
    """Return the row count and the fraction of rows that have each feature with label 0, then with label 1."""
    counts, n_rows = np.zeros(2 * n_features), 0
    for rows, labels in _iter_mini_batches(batches):
        counts += np.bincount(
            rows.features + n_features * labels.repeat(rows.sizes),
            minlength=len(counts),
        )
        n_rows += len(labels)
    return n_rows, np.float32(counts / max(n_rows, 1))


def _mean_gradients(
    batches: Iterator[pa.RecordBatch],
    shapes: list[tuple[int, ...]],
    places: np.ndarray,
    values: np.ndarray,
) -> tuple[int, np.ndarray]:
    """Return the row count and mean gradient for a sparse model with ``values`` at the indices ``places``."""
    params, grad_sum = np.zeros((2, sum(map(math.prod, shapes))), np.float32)
    params[places] = values
    model = FactorizationMachine(*unflatten_arrays(params, shapes))
    n_rows = 0
    for rows, labels in _iter_mini_batches(batches):
        grad_sum += len(labels) * flatten_arrays(*model.gradients(rows, labels))
        n_rows += len(labels)
    return n_rows, grad_sum / max(n_rows, 1)


def _iter_mini_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[SparseFeatureBatch, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["features"], _BYTES_PER_SLICE):
            features, sizes = unpack_lists(batch["features"][row_slice], np.int32)
            yield SparseFeatureBatch(features.astype(np.intp), sizes), batch["label"][
                row_slice
            ].to_numpy()


def _row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros((*values.shape[:-1], len(sizes)), values.dtype)
    sums[..., sizes > 0] = np.add.reduceat(
        values, counts_to_offsets(sizes)[:-1][sizes > 0], axis=-1
    )
    return sums
