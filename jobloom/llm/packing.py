"""Pack documents into training sequences with the Sum-of-Squares bin packing algorithm.

Following Csirik, Johnson, Kenyon, Orlin, Shor and Weber (JACM 2006), open sequences are counted by gap (remaining
capacity), and each chunk is placed where it minimizes the sum of the squared counts. This keeps many gap sizes
available, so most chunks find an exact fit.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from jobloom.llm.arrays import (
    binary_array,
    flat_map_texts,
    list_sizes,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from jobloom.llm.bpe import encode_in_place
from jobloom.llm.corpus import text_or_empty, with_row_numbers
from jobloom.llm.tokenizer import ByteLevelBpe
from jobloom.llm.word_table import build_common_word_tables
from jobloom.operators.joins import join_lookup
from jobloom.sources.workspace import measure, stage

SEQUENCE_TOKENS = 2048

_SLICE_BYTES = 2 << 20
_NO_GAP_SENTINEL = np.iinfo(np.int32).max


def pack_documents(
    docs: DataFrame, tokenizer: ByteLevelBpe, *, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split documents with ``chunk_documents`` and pack the chunks with ``assign_chunks_to_sequences``."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer, capacity=capacity), capacity=capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    *,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``, and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only ``end_id``.
    Duplicate rows and rows with a null id are each chunked independently.
    """
    slots, slot_ids = build_common_word_tables(docs, tokenizer)
    encode = partial(
        encode_in_place, tokenizer=tokenizer, slots=slots, slot_ids=slot_ids
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return flat_map_texts(
        docs.select("doc_id", text_or_empty()),
        partial(_chunk_batch, encode=encode, capacity=capacity, end_id=end_id),
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
        _SLICE_BYTES,
    )


def assign_chunks_to_sequences(
    pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 40_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. Fails if any ``length`` is not between 1 and ``capacity``.

    Chunks in a sequence are contiguous from offset 0. They are hash-partitioned by row number into shards of about
    ``shard_pieces`` rows, so every shard follows the corpus's length distribution and no source or duplicate group can
    cause skew. Only lengths are shuffled to the shards. Each shard is packed independently and wastes about one sequence.
    """
    numbered_df = with_row_numbers(pieces.select(struct("*").alias("row"), "length"))
    shard = pmod(xxhash64("row_no"), lit(numbered_df.count() // shard_pieces + 1))

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row_no", "ascending")])
        sequence_ids, offsets = pack_sum_of_squares(
            table["length"].fill_null(0).to_numpy(), capacity
        )
        base_id = table["shard"][0].as_py() << 32
        return pa.table(
            {
                "row_no": table["row_no"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    shards = numbered_df.select(shard.alias("shard"), "row_no", "length").groupBy(
        "shard"
    )
    assignments_df = measure(
        shards.applyInArrow(
            pack_shard, "row_no bigint, sequence_id bigint, offset bigint"
        ),
        stage,
    )
    assigned_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        join_lookup(numbered_df, assignments_df, ["row_no"])
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the ``doc_ids``, ``lengths`` and concatenated ``ids`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate(
                "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
            ).alias("ids"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return the sequence id and offset of each.

    Ties go to the smallest gap, and a new sequence is opened only when a chunk fits no existing gap.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    sequences_by_gap = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        # Moving a sequence from a gap with count n to a gap with count m adds (2m + 1) - (2n - 1) to the sum of squares.
        # Full sequences are not counted.
        cost_delta = 2 * (gap_counts[: capacity + 1 - length] - gap_counts[length:] + 1)
        cost_delta[0] -= 1
        cost_delta[gap_counts[length:] == 0] = _NO_GAP_SENTINEL
        gap = length + int(cost_delta.argmin())
        if gap_counts[gap]:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            sequence_id = num_sequences
            gap = capacity
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
    return sequence_ids, offsets


def _chunk_batch(
    batch: pa.RecordBatch, encode: Callable, capacity: int, end_id: int
) -> pa.RecordBatch:
    encoded = encode(batch["text"])
    token_ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    ).astype("<u4")
    token_counts = list_sizes(encoded).astype(np.int64) + 1
    chunk_counts = -(-token_counts // capacity)
    doc_indices = counts_to_parent_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    ends = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(
                token_ids.view(np.uint8),
                token_ids.itemsize * counts_to_offsets(lengths),
            ),
        }
    )
