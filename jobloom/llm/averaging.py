"""Data-parallel training: each task computes gradients or updates a model replica, and Spark averages the results."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobloom.llm.arrays import binary_array, to_bytes_and_offsets
from jobloom.sources.workspace import eager_shuffle_cleanup

# Vectors are sharded so that the task averaging one shard across all partitions handles about this many values.
_VALUES_PER_TASK = 1 << 20
_MIN_SHARD_SIZE = 256
_SMALL_PARTITION_COUNT = 8


def mean_over_partitions(
    rows: DataFrame,
    partitions: int,
    compute: Callable[[Iterator[pa.RecordBatch]], tuple[int, np.ndarray]],
) -> np.ndarray | float:
    """Return the weighted mean of the per-partition float32 vectors from ``compute``, or 0 if there are no examples.

    ``compute`` returns an example count, used as the weight, and a vector. If ``partitions`` is small, the vectors are
    averaged on the driver. Otherwise the executors average them shard by shard, so the driver collects only one vector.
    """
    average_on_driver = partitions <= _SMALL_PARTITION_COUNT

    def compute_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_examples, vector = compute(batches)
        if num_examples:
            shard_size = (
                len(vector)
                if average_on_driver
                else max(_VALUES_PER_TASK // partitions, _MIN_SHARD_SIZE)
            )
            offsets = np.append(np.arange(0, len(vector), shard_size), len(vector))
            shards = binary_array(vector.view(np.uint8), vector.itemsize * offsets)
            shard_ids = np.arange(len(shards))
            yield pa.record_batch(
                {
                    "piece": shard_ids,
                    "examples": np.full_like(shard_ids, num_examples),
                    "vector": shards,
                }
            )

    shards_df = rows.mapInArrow(
        compute_shards, "piece bigint, examples bigint, vector binary"
    )
    with eager_shuffle_cleanup(rows.sparkSession):
        if not average_on_driver:
            shards_df = shards_df.groupBy("piece").applyInArrow(
                _average_shard, "piece bigint, vector binary"
            )
        collected = shards_df.toArrow()
    if not len(collected):
        return 0.0
    if average_on_driver:
        return _weighted_mean(collected.to_batches())
    return to_bytes_and_offsets(collected.sort_by("piece")["vector"].combine_chunks())[
        0
    ].view(np.float32)


def flatten_arrays(*arrays: np.ndarray) -> np.ndarray:
    """Flatten and concatenate the arrays into a single float32 vector."""
    return np.concatenate([array.ravel() for array in arrays], dtype=np.float32)


def unflatten_arrays(
    vector: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    """Invert ``flatten_arrays``. The results are views, so writing to them updates ``vector``."""
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(vector, ends[:-1]), shapes)
    ]


def _average_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    yield pa.record_batch(
        {
            "piece": first_batch["piece"][:1],
            "vector": [_weighted_mean(chain([first_batch], batches)).tobytes()],
        }
    )


def _weighted_mean(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    weighted_sum, num_examples = 0.0, 0
    for batch in batches:
        vectors = (
            to_bytes_and_offsets(batch["vector"])[0]
            .view(np.float32)
            .reshape(len(batch), -1)
        )
        weighted_sum += batch["examples"].to_numpy() @ vectors
        num_examples += batch["examples"].to_numpy().sum()
    return np.float32(weighted_sum / num_examples)
