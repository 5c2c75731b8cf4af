import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from jobloom.llm import hard_negatives
from jobloom.llm.corpus import read_embeddings
from jobloom.llm.hard_negatives import mine_hard_negatives
from jobloom.llm.threshold_search import ScoreWindow, SortedLists
from jobloom.sources.tables import create_local_df
from tests.support import values

ALL_ROWS_FILTER = "vec_id IS NOT NULL"


def embeddings(spark, rows, label_type="int"):
    return create_local_df(
        spark, rows, f"vec_id bigint, label {label_type}, embedding array<double>"
    ).repartition(3)


def brute_force_triplets(rows, is_anchor=lambda vec_id: True):
    """Compute the expected triplets by scoring every row against every anchor."""
    rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    triplets = []
    for anchor_id, anchor_label, anchor in (row for row in rows if is_anchor(row[0])):
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1]))
        for positive_score, positive_id, _ in [
            hit for hit in scored if hit[2] == anchor_label and hit[1] != anchor_id
        ][:5]:
            negatives = [
                hit
                for hit in scored
                if hit[2] != anchor_label
                and 50 * positive_score <= 100 * hit[0] <= 95 * positive_score
            ][:3]
            triplets += [
                (anchor_id, positive_id, rank, hit[1], positive_score, hit[0])
                for rank, hit in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def generate_tied_vector_rows(count, seed=0):
    """Generate vectors with so few distinct component values that most scores tie. One label covers half the rows."""
    rng = random.Random(seed)
    return [
        (
            i,
            rng.choice([0, 0, 0, 1, 2, i]),
            [rng.randint(-3, 3) / 256 for _ in range(4)],
        )
        for i in range(count)
    ]


small_vectors = st.lists(st.integers(-3, 3), min_size=3, max_size=3)


@given(
    st.lists(small_vectors, min_size=1, max_size=60),
    small_vectors,
    st.integers(-9, 9),
    st.integers(-9, 20),
)
def test_threshold_search_matches_full_scan(vectors, anchor, min_score, max_score):
    ids = np.arange(len(vectors))[::-1]
    window = ScoreWindow(3, min_score, max_score)
    SortedLists(ids, np.array(vectors)).search(np.array(anchor), ids % 4 > 0, [window])
    hits = [
        (score, vec_id)
        for score, vec_id in zip(np.array(vectors) @ anchor, ids)
        if vec_id % 4 and min_score <= score <= max_score
    ]
    assert window.best == sorted(hits, key=lambda hit: (-hit[0], hit[1]))[:3]


def test_threshold_search_terminates_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    anchor = np.array([5, -7, 0])
    window = ScoreWindow(5, -(10**9), 10**9)
    num_scored = SortedLists(np.arange(20_000), vectors).search(
        anchor, np.ones(20_000, bool), [window]
    )
    assert [score for score, _ in window.best] == sorted(
        vectors @ anchor, reverse=True
    )[:5]
    assert num_scored < 2000


def test_search_continues_when_threshold_equals_kth_score():
    for ids in (np.arange(500), np.arange(500)[::-1]):
        window = ScoreWindow(2, 0, 9)
        SortedLists(ids, np.ones((500, 1), int)).search(
            np.array([4]), np.ones(500, bool), [window]
        )
        assert window.best == [(4, 0), (4, 1)]


def test_sample_embeddings_match_brute_force(spark, medium_dir):
    embeddings_df = read_embeddings(spark, medium_dir)
    expected = brute_force_triplets(
        values(embeddings_df, "vec_id", "label", "embedding"),
        lambda vec_id: vec_id % 20 == 0,
    )
    assert (
        values(mine_hard_negatives(embeddings_df, col("vec_id") % 20 == 0))
        == expected
        != []
    )


def test_ties_across_many_blocks_and_batches(spark, any_limits):
    rows = generate_tied_vector_rows(150)
    assert values(
        mine_hard_negatives(
            embeddings(spark, rows), expr(ALL_ROWS_FILTER), block_cells=100
        )
    ) == brute_force_triplets(rows)


def test_prunes_heavily_duplicated_vectors_without_losing_hits(spark, monkeypatch):
    rows = generate_tied_vector_rows(60)
    rows += [(100 + i, i % 2, [(3 - i % 2) / 256] * 4) for i in range(3000)]
    searched_row_counts = []
    original_layout = hard_negatives._matrix_layout
    monkeypatch.setattr(
        hard_negatives,
        "_matrix_layout",
        lambda df: searched_row_counts.append(df.count()) or original_layout(df),
    )
    actual = values(
        mine_hard_negatives(embeddings(spark, rows), col("vec_id") % 51 == 0)
    )
    assert (
        actual == brute_force_triplets(rows, lambda vec_id: vec_id % 51 == 0)
        and len(actual) > 300
    )
    assert searched_row_counts[0] <= 60 + 3000 / 51 + 1 + 2 * 5


def test_negative_score_bounds_are_inclusive(spark):
    rows = [(i, "ab"[i > 1], [x / 256]) for i, x in enumerate([1, 100, 96, 95, 50, 49])]
    result_df = mine_hard_negatives(
        embeddings(spark, rows, "string"), col("vec_id") == 0
    )
    assert values(result_df) == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]


def test_edge_case_rows(spark):
    valid_rows = [
        *generate_tied_vector_rows(30),
        (-1, 0, []),
        (40, 1, [0.0] * 4),
        (41, 0, [0.01]),
        (42, 2, [900.0] * 6),
    ]
    excluded_rows = [
        (None, 0, [1.0]),
        (50, None, [1.0]),
        (51, 0, None),
        (41, 1, [0.5]),
        valid_rows[0],
        valid_rows[0],
    ]
    excluded_rows += [
        (60 + i, 0, [0.01, invalid_value])
        for i, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    conflicting_columns = {
        name: lit("x")
        for name in ("vector", "scope", "score", "rank", "block", "is_anchor", "count")
    }
    embeddings_df = embeddings(spark, valid_rows + excluded_rows).withColumns(
        conflicting_columns
    )
    assert values(
        mine_hard_negatives(embeddings_df, expr(ALL_ROWS_FILTER))
    ) == brute_force_triplets(valid_rows)


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(OverflowError, match="lower the scale"):
        mine_hard_negatives(embeddings(spark, [(0, 0, [-1e30])]), expr(ALL_ROWS_FILTER))


@pytest.mark.parametrize("rows", [[], [(0, 0, [1.0])], [(0, 0, [1.0]), (1, 0, [1.0])]])
def test_returns_empty_result_when_no_triplet_exists(spark, rows):
    assert (
        mine_hard_negatives(embeddings(spark, rows), expr(ALL_ROWS_FILTER)).collect()
        == []
    )
