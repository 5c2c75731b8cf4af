"""MinHash LSH bands for finding similar sets, and bitmap sketches for pruning most false-positive candidates.

Two sets have the same minimum hash with a probability equal to their Jaccard index (Broder, 1997). A band combines
several such minima, so dissimilar sets rarely share one.

A sketch is a bitmap in which each element flips one bit (Sandes, Teodoro and Melo, 2020). Two sets differ in at least
as many elements as their bitmaps do in bits, so the sketch filter never rejects a similar pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_count, lit, pmod

from jobloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_MINHASHES = 256
_NUM_BANDS = 56
_SKETCH_WORDS = 16
# Two sets exactly at the threshold share this many bands on average, and so at least one in 98% of cases.
_EXPECTED_SHARED_BANDS = 4.6

# LSH buckets with at most this many sets are compared pairwise using their sketches.
SMALL_BUCKET_SIZE = 16
_SLICE_ROWS = 10_000
_SKETCH_SCHEMA = "struct<size: int, bits: array<bigint>>"


def signature(hashes: Column, threshold: float) -> Column:
    """Compute the ``bands`` and ``sketch`` of a non-empty set of 64-bit hashes for a given similarity threshold."""

    def compute_batch_signatures(hash_sets: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _compute_signatures(hash_sets, threshold), ["bands", "sketch"]
        )

    return arrow_udf(
        compute_batch_signatures, f"bands array<bigint>, sketch {_SKETCH_SCHEMA}"
    )(hashes)


def find_band_collisions(
    sets_df: DataFrame, threshold: float, num_buckets: int
) -> DataFrame:
    """Find sets that share a band within a ``scope``. Each scope must fit in one task, as bands are never shuffled.

    Each input row has a ``seq``, ``hashes`` and a ``digest``; rows are deduplicated by scope and digest, keeping the
    first. Sets that share a band form an LSH bucket (``shelf``), and ``place`` is their position in it by ``seq``.
    Large LSH buckets return one row per set with its ``sketch``. Small ones return only the candidate pairs that pass
    the sketch filter, with ``place`` holding the position of ``earlier_seq``.
    """

    def find_group_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        signature_batches = []
        for batch in batches:
            bands, sketches = _compute_signatures(batch["hashes"], threshold)
            key_columns = batch.select(["seq", "scope", "digest"])
            signature_batches.append(
                key_columns.append_column("bands", bands).append_column(
                    "sketch", sketches
                )
            )
        yield from _iter_collisions(pa.Table.from_batches(signature_batches), threshold)

    grouped = sets_df.withColumn("bucket", pmod("scope", lit(num_buckets))).groupBy(
        "bucket"
    )
    return grouped.applyInArrow(
        find_group_collisions,
        f"seq long, place long, earlier_seq long, shelf long, sketch {_SKETCH_SCHEMA}",
    )


def may_be_similar(sketch: Column, other_sketch: Column, threshold: float) -> Column:
    """Check whether the upper bound on Jaccard similarity implied by two sketches reaches the threshold."""
    hamming_distance = sum(
        bit_count(sketch["bits"][word].bitwiseXOR(other_sketch["bits"][word]))
        for word in range(_SKETCH_WORDS)
    )
    total_size = sketch["size"] + other_sketch["size"]
    return (total_size - hamming_distance) / (
        total_size + hamming_distance
    ) >= threshold


def _iter_collisions(
    signatures: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    seqs = signatures["seq"].to_numpy()
    sketches = signatures["sketch"].combine_chunks()
    sizes = sketches.field("size").to_numpy()
    bits = sketches.field("bits").flatten().to_numpy().reshape(len(signatures), -1)
    row_indices, bucket_ids = _find_shared_buckets(signatures)
    _, bucket_starts, bucket_sizes = np.unique(
        bucket_ids, return_index=True, return_counts=True
    )
    bucket_starts = np.repeat(bucket_starts, bucket_sizes)
    is_small = np.repeat(bucket_sizes <= SMALL_BUCKET_SIZE, bucket_sizes)
    positions = np.arange(len(row_indices)) - bucket_starts
    column_names = ["seq", "place", "earlier_seq", "shelf", "sketch"]

    for chunk in _iter_slices(np.flatnonzero(~is_small)):
        rows = row_indices[chunk]
        nulls = pa.nulls(len(chunk), pa.int64())
        yield pa.record_batch(
            [
                seqs[rows],
                positions[chunk],
                nulls,
                bucket_ids[chunk],
                sketches.take(rows),
            ],
            column_names,
        )
    for position in range(SMALL_BUCKET_SIZE):
        later_entries = np.flatnonzero(is_small & (positions > position))
        for pairs in _iter_slices(
            np.unique(
                row_indices[later_entries] * len(signatures)
                + row_indices[bucket_starts[later_entries] + position]
            )
        ):
            later, earlier = np.divmod(pairs, len(signatures))
            hamming_distances = np.unpackbits(
                (bits[later] ^ bits[earlier]).view(np.uint8), axis=1
            ).sum(axis=1, dtype=np.int16)
            total_sizes = sizes[later] + sizes[earlier]
            candidates = np.flatnonzero(
                (total_sizes - hamming_distances) / (total_sizes + hamming_distances)
                >= threshold
            )
            nulls = [
                pa.nulls(len(candidates), dtype)
                for dtype in (pa.int64(), sketches.type)
            ]
            yield pa.record_batch(
                [
                    seqs[later[candidates]],
                    np.full(len(candidates), position),
                    seqs[earlier[candidates]],
                    *nulls,
                ],
                column_names,
            )


def _find_shared_buckets(signatures: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and LSH bucket ids of all bands shared by multiple sets, sorted by bucket and ``seq``."""
    seqs = signatures["seq"].to_numpy()
    scopes = signatures["scope"].to_numpy()
    seq_order = np.argsort(seqs)
    distinct_rows = seq_order[
        np.unique(
            (scopes ^ signatures["digest"].to_numpy())[seq_order], return_index=True
        )[1]
    ]
    bands = [
        chunk.flatten().to_numpy().reshape(-1, _NUM_BANDS)
        for chunk in signatures["bands"].chunks
    ]
    collisions = []
    for band in range(_NUM_BANDS):
        bucket_ids = (np.concatenate([chunk[:, band] for chunk in bands]) ^ scopes)[
            distinct_rows
        ]
        _, inverse_indices, bucket_sizes = np.unique(
            bucket_ids, return_inverse=True, return_counts=True
        )
        is_shared = bucket_sizes[inverse_indices] > 1
        collisions.append((distinct_rows[is_shared], bucket_ids[is_shared]))
    row_indices, bucket_ids = map(np.concatenate, zip(*collisions))
    order = np.lexsort((seqs[row_indices], bucket_ids))
    return row_indices[order], bucket_ids[order]


def _iter_slices(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _SLICE_ROWS] for start in range(0, len(rows), _SLICE_ROWS)
    )


def _compute_signatures(
    hash_sets: pa.Array, threshold: float
) -> tuple[pa.Array, pa.Array]:
    band_size = max(
        [
            1,
            *(
                size
                for size in range(1, 33)
                if _NUM_BANDS * threshold**size >= _EXPECTED_SHARED_BANDS
            ),
        ]
    )
    hashes = hash_sets.flatten().to_numpy()
    offsets = hash_sets.offsets.to_numpy() - hash_sets.offsets[0].as_py()
    return _compute_band_hashes(hashes, offsets, band_size), _compute_sketches(
        hashes, offsets
    )


def _compute_band_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> pa.Array:
    rng, hashes = np.random.default_rng(0), hashes.astype(np.uint32)
    multipliers = rng.integers(1 << 32, size=_NUM_MINHASHES, dtype=np.uint32) | 1
    minhashes = np.array(
        [
            np.minimum.reduceat(hashes * multiplier, offsets[:-1])
            for multiplier in multipliers
        ],
        np.int64,
    )
    bands = [
        rng.integers(1 << 63, size=size)
        @ minhashes[rng.permutation(_NUM_MINHASHES)[:size]]
        for _ in range(_NUM_BANDS)
    ]
    return _to_list_array(np.column_stack(bands))


def _compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sizes = np.diff(offsets)
    bits, (word, bit) = np.zeros((len(sizes), _SKETCH_WORDS), np.int64), np.divmod(
        hashes >> 32, 64
    )
    np.bitwise_xor.at(
        bits, (np.repeat(np.arange(len(sizes)), sizes), word % _SKETCH_WORDS), 1 << bit
    )
    return pa.StructArray.from_arrays(
        [sizes.astype(np.int32), _to_list_array(bits)], ["size", "bits"]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )
