import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from jobloom.llm import queries, sharding
from jobloom.llm.sharding import GroupExtent, assign_shards, minimax_cuts, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, read_document_rows
from tests.support import records, values


def brute_force_min_max_shard_size(sizes, num_shards):
    """Return the minimum possible size of the largest shard by trying every contiguous partitioning."""
    bounds = [0, *accumulate(sizes)]

    @cache
    def min_max_size(start, remaining_shards):
        if remaining_shards == 1:
            return bounds[-1] - bounds[start]
        return min(
            max(bounds[cut] - bounds[start], min_max_size(cut, remaining_shards - 1))
            for cut in range(start, len(bounds))
        )

    return min_max_size(0, num_shards)


def compute_group_sizes(texts):
    sizes = Counter()
    for data in ((text or "").encode() for text in texts):
        sizes[sha256(data).digest()] += len(data) + 1
    return [sizes[digest] for digest in sorted(sizes)]


def get_shard_sizes(assignments):
    """Return each shard's size in bytes, after asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row["shard"]].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return [
        sum(row["size"] for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


@given(
    st.lists(st.integers(1, 9) | st.integers(1, 500), max_size=14), st.integers(1, 6)
)
def test_cuts_are_optimal_and_never_split_a_group(sizes, shards):
    bounds = [0, *accumulate(sizes)]
    cuts = minimax_cuts(
        [GroupExtent(*extent, 0) for extent in pairwise(bounds)], bounds[-1], shards
    )
    assert len(cuts) == shards and cuts[-1] == bounds[-1] and set(cuts) <= set(bounds)
    assert len(set(cuts) - {0}) == min(shards, len(sizes))
    assert max(
        end - start for start, end in pairwise([0, *cuts])
    ) == brute_force_min_max_shard_size(sizes, shards)


def test_equal_sized_groups_are_distributed_evenly():
    assert minimax_cuts(
        [GroupExtent(start, start + 5, 0) for start in range(0, 45, 5)], 45, 4
    ) == [15, 25, 35, 45]


def test_query_shards_sample_documents_optimally(spark, medium_dir):
    texts = {doc_id: text or "" for doc_id, text, _ in read_document_rows(medium_dir)}
    assignments = records(queries.balanced_shards(spark, medium_dir))
    assert sorted(row["doc_id"] for row in assignments) == sorted(texts)
    for row in assignments:
        data = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in assignments}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(assignments)
    assert len(shard_sizes) == 8 and max(shard_sizes) == brute_force_min_max_shard_size(
        compute_group_sizes(texts.values()), 8
    )


@pytest.mark.parametrize("shards", [3, 40])
def test_cuts_from_a_subset_of_groups_match_cuts_from_all_groups(
    spark, monkeypatch, shards
):
    rng = random.Random(shards)
    texts = [f"{i} " + "x" * int(rng.paretovariate(1.2)) for i in range(30_000)]
    extent_counts = []
    monkeypatch.setattr(sharding, "_REACH", 4)
    monkeypatch.setattr(
        sharding,
        "minimax_cuts",
        lambda *args: extent_counts.append(len(args[0])) or minimax_cuts(*args),
    )
    shard_sizes = get_shard_sizes(
        records(assign_shards(documents(spark, texts), shards))
    )
    bounds = [0, *accumulate(compute_group_sizes(texts))]
    cuts = minimax_cuts(
        [GroupExtent(*extent, 0) for extent in pairwise(bounds)], bounds[-1], shards
    )
    assert list(accumulate(shard_sizes)) == sorted(set(cuts))
    assert extent_counts[-1] < len(texts) / 5


def test_thousands_of_shards_are_optimal_and_do_not_grow_the_query_plan(spark):
    rng = random.Random(0)
    texts = [f"{i} " + "x" * rng.randrange(200) for i in range(20_000)]
    assignments_df = assign_shards(documents(spark, texts), 3000)
    assert (
        assignments_df._jdf.queryExecution().analyzed().toString().count("CASE WHEN")
        < 5
    )

    def count_required_shards(capacity):
        count, load = 1, 0
        for size in compute_group_sizes(texts):
            count, load = (
                (count, load + size) if load + size <= capacity else (count + 1, size)
            )
        return count

    shard_sizes = get_shard_sizes(records(assignments_df))
    assert len(shard_sizes) == 3000 and count_required_shards(
        max(shard_sizes)
    ) <= 3000 < count_required_shards(max(shard_sizes) - 1)


def test_skewed_group_fills_one_shard_and_leaves_no_shard_empty(spark):
    docs = documents(spark, ["copy" if i % 3 == 0 else f"{i:04}" for i in range(6000)])
    shard_sizes = get_shard_sizes(records(assign_shards(docs)))
    assert (
        len(shard_sizes) == 8
        and sorted(shard_sizes)[-1] == 10_000
        and sorted(shard_sizes)[-2] <= 20_000 / 6 + 5
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    duplicates_df = spark.range(4000).select(
        lit(1).alias("doc_id"), lit(b"same").alias("digest")
    )
    positions_df = sharding._add_global_positions(duplicates_df)
    assert (
        max(count for _, count in values(positions_df.groupBy("slice").count())) < 1000
    )
    assert values(positions_df, "position") == [(position,) for position in range(4000)]


def test_edge_case_assignments_are_independent_of_row_order(odd_docs):
    assignments_df = assign_shards(odd_docs, 3)
    assert max(
        get_shard_sizes(records(assignments_df))
    ) == brute_force_min_max_shard_size(
        compute_group_sizes(row[1] for row in EDGE_CASE_ROWS), 3
    )
    assert (
        len(set(values(assignments_df.filter("size = 1"), "shard", "text_crc32"))) == 1
    )
    assert values(assignments_df) == values(
        assign_shards(odd_docs.orderBy(desc("text")).coalesce(1), 3)
    )
    assert assignments_df.count() == len(EDGE_CASE_ROWS)


def test_supports_custom_grouping_column(odd_docs):
    assignments_df = assign_shards(odd_docs, 8, group=col("lang"))
    assert values(assignments_df.groupBy("shard").count()) == [
        (0, 3),
        (1, len(EDGE_CASE_ROWS) - 3),
    ]


def test_written_shards_contain_every_document(spark, odd_docs, tmp_path):
    manifest = write_shards(odd_docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(values(written_df, "doc_id", "text")) == Counter(
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    )
    assert [size for _, _, size in values(manifest)] == get_shard_sizes(
        records(assign_shards(odd_docs, 3))
    )


def test_empty_input(no_docs, tmp_path):
    assert (
        assign_shards(no_docs).collect()
        == write_shards(no_docs, str(tmp_path / "shards")).collect()
        == []
    )
