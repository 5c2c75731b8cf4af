"""NumPy views of ragged Arrow arrays, and wrappers for processing them with ``arrow_udf`` and ``mapInArrow``."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays are several times larger than the input text; this slice size keeps them in the CPU cache.
_SLICE_BYTES = 1 << 19
BATCH_BYTES = 8 << 20


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = _SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` slice by slice. The first (text) argument determines the slices."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        slices = iter_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(values[row_slice] for values in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over record batch slices of a DataFrame whose last column is string or binary."""
    _limit_arrow_batch_size(df.sparkSession)

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for row_slice in iter_slices(batch.columns[-1], slice_bytes):
                yield func(batch[row_slice])

    return df.mapInArrow(apply_in_slices, schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric list into one binary value, which Spark stores and transfers much faster than an array."""
    return binary_array(values.view(np.uint8), offsets * values.itemsize)


def unpack_lists(
    lists: pa.Array, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_lists`` into flattened values and list lengths."""
    data, offsets = to_bytes_and_offsets(lists)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes or list elements. Rows are never split, so a slice may be larger."""
    lengths = (
        list_sizes(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts).fill_null(0).to_numpy()
    )
    starts = counts_to_offsets(lengths)[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(BATCH_BYTES))
