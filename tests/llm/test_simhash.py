import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from jobloom.llm import queries
from jobloom.llm.gray_index import gray_rank, find_hamming_edges
from jobloom.llm.simhash import find_near_duplicates
from jobloom.sources.tables import create_local_df
from jobloom.sources.workspace import measure
from tests.brute_force import connected_components, group_by
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_rows,
    split_words,
)
from tests.support import assert_same_rows, low_size_thresholds, values


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def to_signed_int64(code):
    return code - (code >> 63 << 64)


def cluster_by_hamming_distance(codes, max_distance):
    return connected_components(
        codes,
        [
            pair
            for pair in combinations(codes, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ],
    )


def brute_force_simhash_dedup(rows):
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    clusters = cluster_by_hamming_distance({code for _, code in fingerprints}, 2)
    return [
        (
            doc_id,
            code,
            min(
                (
                    other_id
                    for other_id, other_code in fingerprints
                    if other_code in clusters[code] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, code in fingerprints
    ]


def assert_equals_brute_force(result_df, rows):
    expected = [
        (doc_id, to_signed_int64(code), component_id)
        for doc_id, code, component_id in brute_force_simhash_dedup(rows)
    ]
    actual = values(result_df, "doc_id", "fingerprint", "component_id", "kept")
    assert_same_rows([row[:3] for row in actual], expected)
    clusters = cluster_by_hamming_distance({fingerprint(row[1]) for row in rows}, 2)
    for group in group_by(
        actual, lambda row: min(clusters[row[1] % (1 << 64)])
    ).values():
        assert [doc_id for doc_id, _, _, is_kept in group if is_kept] == [group[0][2]]


def test_query_matches_brute_force(spark, medium_dir):
    expected = [
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in brute_force_simhash_dedup(
            read_document_rows(medium_dir)
        )
    ]
    assert_same_rows(
        values(queries.simhash_dedup(spark, medium_dir).drop("kept")), expected
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_equals_brute_force(find_near_duplicates(odd_docs), EDGE_CASE_ROWS)


def test_skewed_cluster_of_exact_and_near_duplicates(spark):
    text = generate_text(0, 300)
    rows = list(
        enumerate(
            [
                *[text] * 60,
                *[f"{text} {generate_text(n, 3)}" for n in range(60)],
                generate_text(1, 300),
            ]
        )
    )
    with low_size_thresholds(spark):
        assert_equals_brute_force(
            find_near_duplicates(documents(spark, rows), block_size=16), rows
        )


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 1 << 40, (1 << 63) + 5, (1 << 64) - 1]
    codes_df = create_local_df(
        spark, [[to_signed_int64(rank ^ rank >> 1)] for rank in ranks], "code bigint"
    )
    assert values(codes_df.select(gray_rank(col("code")))) == [
        (rank - (1 << 63),) for rank in ranks
    ]


@pytest.mark.parametrize("distance, block_size", [(2, 40), (4, 1000)])
def test_index_finds_transitive_matches_across_blocks_and_levels(
    spark, distance, block_size
):
    rng, codes = random.Random(distance), set()
    for code in [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(8):
            codes.add(code)
            code ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
    table = measure(
        create_local_df(
            spark, [[to_signed_int64(code)] for code in codes], "code bigint"
        )
    )
    edges = [
        (a % (1 << 64), b % (1 << 64))
        for a, b in values(find_hamming_edges(table, distance, block_size))
    ]
    assert connected_components(codes, edges) == cluster_by_hamming_distance(
        codes, distance
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
