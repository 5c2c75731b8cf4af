"""Exact ridge regression on sparse binary features.

With binary features, the normal equations reduce to feature counts and pairwise co-occurrence counts.
Spark aggregates these in one pass over the rows, so the cost of solving depends only on the model's dimensions.
The system is solved by conjugate gradient: on the driver if the counts are small, and over DataFrames otherwise.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    lit,
    sort_array,
    zeroifnull,
)

from jobloom.operators.cooccurrence import count_cooccurrences
from jobloom.operators.joins import find_hot_keys, join_salted
from jobloom.session import get_broadcast_threshold
from jobloom.sources.workspace import checkpoint, drop_staged, measure, stage

_TOLERANCE = 1e-12

# Only the driver holds the counts, not every executor, so allow this multiple of the broadcast threshold.
_IN_MEMORY_BROADCASTS = 4

MatVec = Callable[[np.ndarray], np.ndarray]


class RidgeFit(NamedTuple):
    intercept: float
    weights: DataFrame


def fit_ridge(df: DataFrame, penalty: float = 1.0) -> RidgeFit:
    """Regress ``label`` on ``features``, an array of distinct 64-bit ids.

    Minimises the sum of squared errors plus ``penalty`` times the squared weights. The intercept is not penalised.
    The returned weights have the columns ``feature`` and ``weight``.
    """
    df = checkpoint(df.select(sort_array("features").alias("items"), "label"))
    total, mean_label = df.agg(
        greatest(F.count("*"), lit(1)), zeroifnull(avg("label"))
    ).first()
    singles = measure(
        df.select(explode("items").alias("feature"), "label")
        .groupBy("feature")
        .agg(
            F.count("*").alias("count"),
            F.sum(col("label") - mean_label).alias("excess"),
        )
    )
    pairs = measure(count_cooccurrences(df.withColumn("weight", lit(1))))
    fits_in_memory = (
        singles.bytes + pairs.bytes
        <= _IN_MEMORY_BROADCASTS * get_broadcast_threshold(df.sparkSession)
    )
    weights, weighted_count = (
        _solve_in_memory if fits_in_memory else _solve_distributed
    )(singles.rows, pairs.rows, total, penalty)
    return RidgeFit(float(mean_label - weighted_count / total), weights)


def _solve_in_memory(
    singles: DataFrame, pairs: DataFrame, total: int, penalty: float
) -> tuple[DataFrame, float]:
    """Solve on the driver, returning the weights and their dot product with the feature counts."""
    features, counts, rhs = (
        values.to_numpy() for values in singles.toArrow().sort_by("feature").columns
    )
    first, second, pair_counts = (
        values.to_numpy() for values in pairs.toArrow().columns
    )
    row = np.searchsorted(features, first)
    column = np.searchsorted(features, second)

    def apply_centred_gram(vector: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(i, pair_counts * vector[j], len(features))
            for i, j in ((row, column), (column, row))
        ]
        return (
            sum(sums) + (counts + penalty) * vector - counts * (counts @ vector / total)
        )

    weights = _conjugate_gradient(
        apply_centred_gram, rhs, counts * (1 - counts / total) + penalty
    )
    return (
        singles.sparkSession.createDataFrame(
            pa.table({"feature": features, "weight": weights})
        ),
        counts @ weights,
    )


def _solve_distributed(
    singles: DataFrame, pairs: DataFrame, total: int, penalty: float
) -> tuple[DataFrame, float]:
    """Run conjugate gradient with each vector as a DataFrame column, so only aggregates are collected to the driver."""
    count, weight, residual, direction = map(
        col, ("count", "weight", "residual", "direction")
    )
    preconditioned = residual / (count * (1 - count / total) + penalty)
    gram_entries = pairs.union(pairs.select("second", "first", "weight")).toDF(
        "feature", "other", "shared"
    )
    hot_keys = find_hot_keys(gram_entries, ["other"])

    def collect_sums(df: DataFrame, *terms: Column) -> Row:
        return df.agg(*[zeroifnull(F.sum(term)) for term in terms]).first()

    staged = stage(
        singles.select(
            "feature",
            "count",
            lit(0.0).alias("weight"),
            col("excess").alias("residual"),
        )
    )
    state = staged.withColumn("direction", preconditioned)
    error = initial_error = collect_sums(state, residual * preconditioned)[0]
    while error > _TOLERANCE**2 * initial_error:
        terms = join_salted(
            gram_entries,
            state.select(col("feature").alias("other"), "direction"),
            ["other"],
            hot_keys,
        )
        off_diagonal_sums = terms.groupBy("feature").agg(
            F.sum(col("shared") * direction).alias("spread")
        )
        previous = staged
        staged = stage(state.join(off_diagonal_sums, "feature", "left"))
        drop_staged(previous)
        product = zeroifnull("spread") + (count + penalty) * direction
        count_dot, curvature = collect_sums(
            staged, count * direction, direction * product
        )
        step = error / (curvature - count_dot * count_dot / total)
        state = staged.withColumns(
            {
                "weight": weight + step * direction,
                "residual": residual - step * (product - count * (count_dot / total)),
            }
        )
        previous_error = error
        error = collect_sums(state, residual * preconditioned)[0]
        state = state.withColumn(
            "direction", preconditioned + error / previous_error * direction
        ).drop("spread")
    return state.select("feature", "weight"), collect_sums(state, count * weight)[0]


def _conjugate_gradient(
    matvec: MatVec, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient with a Jacobi (diagonal) preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        solution += step * direction
        residual -= step * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
