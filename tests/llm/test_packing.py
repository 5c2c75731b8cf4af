import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest

from jobloom.llm import queries
from jobloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
    pack_sum_of_squares,
)
from tests.brute_force import group_by
from tests.llm.support import EDGE_CASE_ROWS, read_document_rows
from tests.support import assert_same_rows, records

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def assert_tightly_packed(pieces, capacity, spare):
    sequences = group_by(
        sorted(pieces, key=lambda piece: piece["offset"]),
        lambda piece: piece["sequence_id"],
    )
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert (
            offsets == [piece["offset"] for piece in sequence]
            and total_length <= capacity
        )
    assert (
        len(sequences)
        <= -(-sum(piece["length"] for piece in pieces) // capacity) + spare
    )


def test_query_packs_all_tokens_into_near_minimal_sequence_count(
    spark, small_dir, library_tokenizer
):
    pieces = records(queries.sequence_packing(spark, small_dir))
    expected = expected_pieces(read_document_rows(small_dir), library_tokenizer, 2048)
    actual = [
        tuple(piece[name] for name in (*PIECE_COLUMNS, "ids_crc32")) for piece in pieces
    ]
    assert_same_rows(
        actual, [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    )
    assert_tightly_packed(pieces, 2048, spare=2)


def test_edge_case_rows_are_chunked_packed_and_assembled(
    odd_docs, tokenizer, library_tokenizer
):
    packed_df = pack_documents(odd_docs, tokenizer, capacity=64)
    pieces = records(packed_df)
    actual = [
        tuple(piece[name] for name in (*PIECE_COLUMNS, "ids")) for piece in pieces
    ]
    assert_same_rows(
        actual, list(expected_pieces(EDGE_CASE_ROWS, library_tokenizer, 64))
    )
    assert_tightly_packed(pieces, 64, spare=2)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    assert all(
        sequences[piece["sequence_id"]].startswith(piece["ids"], 4 * piece["offset"])
        for piece in pieces
    )


def test_each_placement_minimizes_sum_of_squares():
    def placement_cost(gaps, target_id, length):
        gap_counts = Counter(
            gap - length * (candidate_id == target_id)
            for candidate_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    lengths = np.random.default_rng(0).integers(1, 21, 400)
    gaps = {}
    for length, sequence_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidate_costs = [
            placement_cost(gaps, candidate_id, length)
            for candidate_id, gap in gaps.items()
            if gap >= length
        ]
        assert (sequence_id in gaps) == bool(candidate_costs)
        assert not candidate_costs or placement_cost(gaps, sequence_id, length) == min(
            candidate_costs
        )
        assert offset == 20 - gaps.setdefault(sequence_id, 20)
        gaps[sequence_id] -= length


def test_sharded_packing_stays_tight_with_skewed_lengths(spark):
    pieces_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 17, pmod(hash(id), 64) + 1) AS length", "'x' AS offset"
    )
    assigned_pieces = records(
        assign_chunks_to_sequences(pieces_df, capacity=128, shard_pieces=1000)
    )
    assert (
        len(assigned_pieces) == 6000
        and len({piece["sequence_id"] >> 32 for piece in assigned_pieces}) == 7
    )
    assert_tightly_packed(assigned_pieces, 128, spare=20)


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_sum_of_squares(np.array([5, length]), 10)


def test_empty_input(no_docs, tokenizer):
    assert pack_documents(no_docs, tokenizer).collect() == []
