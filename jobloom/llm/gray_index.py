"""Hamming-distance similarity join over 64-bit codes, using a Gray-order hierarchical index.

Based on the HA-Index of Tang, Yu, Aref, Malluhi and Ouzzani (EDBT 2015). Codes that are close in Gray order share many
bits. Each index node covers a contiguous range of codes and stores their bitwise AND (``every``) and bitwise OR
(``some``). A bit that is always set in one node and never set in another differs in every pair of their codes. Such
bits accumulate down the tree, and a node pair is pruned once their number exceeds the maximum distance.

By the pigeonhole principle, codes that differ in ``d`` bits match on one of ``d + 1`` segments. The index is therefore
built for ``d + 1`` bit rotations (``turn``), each with a different segment as the prefix, which must match exactly.
Each node is then compared with only a few others, regardless of table size. The upper levels are DataFrames, and each
leaf block is indexed within a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)

from jobloom.sources.workspace import SizedTable, stage

_UPPER_FAN_OUT = 16
_PAIRS_PER_BATCH = 1 << 16
_SIGN_BIT = -(1 << 63)

Level = tuple[np.ndarray, np.ndarray]


def find_hamming_edges(
    codes: SizedTable, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that group distinct ``code`` values into connected components by Hamming distance.

    The components are the same as those formed by all pairs within ``max_distance``. Each task reduces its pairs to a
    spanning forest, so a dense cluster yields about as many edges as it has codes. Codes are range-partitioned into
    blocks of about ``block_size`` regardless of their distribution, so dense clusters do not cause skew.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    prefix_bits = 64 // (max_distance + 1)
    exploded = codes.rows.select(
        "code",
        explode(lit([prefix_bits * n for n in range(max_distance + 1)])).alias("turn"),
    )
    rotated = exploded.withColumn(
        "code", expr("shiftleft(code, turn) | shiftrightunsigned(code, 64 - turn)")
    )
    n_blocks = codes.count * (max_distance + 1) // block_size + 1
    ranked = rotated.withColumn("rank", gray_rank(col("code"))).repartitionByRange(
        n_blocks, "turn", "rank"
    )
    # Range boundaries are resampled on each evaluation, so the blocks must be materialised.
    blocks = stage(
        ranked.withColumn("node", spark_partition_id())
        .groupBy("turn", "node")
        .agg(
            bit_and("code").alias("every"),
            bit_or("code").alias("some"),
            sort_array(collect_list(struct("rank", "code")))["code"].alias("codes"),
        )
    )
    prefix_mask = -1 << (64 - prefix_bits)
    pairs = _find_candidate_node_pairs(
        blocks.drop("codes"), n_blocks, max_distance, prefix_mask
    )
    for side in "ab":
        block_codes = blocks.select(
            "turn", col("node").alias(side), col("codes").alias(f"{side}_codes")
        )
        pairs = pairs.join(block_codes, ["turn", side])
    return pairs.mapInArrow(
        partial(_compute_block_edges, max_distance=max_distance, lead=prefix_mask),
        "a bigint, b bigint",
    )


def gray_rank(code: Column) -> Column:
    """Return a code's position in the reflected Gray sequence, with the sign bit flipped to sort as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(_SIGN_BIT))


def _find_candidate_node_pairs(
    nodes: DataFrame, n_nodes: int, max_distance: int, lead: int
) -> DataFrame:
    """Return one level's candidate node pairs ``a <= b`` by expanding and pruning the parent level's candidates.

    ``lead`` is the mask of prefix bits that must match exactly.
    """
    is_top_level = n_nodes <= _UPPER_FAN_OUT
    nodes = nodes.withColumn(
        "parent", lit(0) if is_top_level else expr(f"node div {_UPPER_FAN_OUT}")
    )
    a, b = (
        nodes.toDF(
            *(name if name == "turn" else f"{side}_{name}" for name in nodes.columns)
        )
        for side in "ab"
    )
    if is_top_level:
        pairs = a.join(b, "turn")
    else:
        mask_aggs = bit_and("every").alias("every"), bit_or("some").alias("some")
        parents = nodes.groupBy("turn", col("parent").alias("node")).agg(*mask_aggs)
        parent_pairs = _find_candidate_node_pairs(
            parents, -(-n_nodes // _UPPER_FAN_OUT), max_distance, lead
        )
        pairs = (
            parent_pairs.toDF("turn", "a_parent", "b_parent")
            .join(a, ["turn", "a_parent"])
            .join(b, ["turn", "b_parent"])
        )
    diff_bits = expr("(a_every & ~b_some) | (b_every & ~a_some)")
    is_candidate = (bit_count(diff_bits) <= max_distance) & (
        diff_bits.bitwiseAND(lit(lead)) == 0
    )
    return (
        pairs.filter(is_candidate)
        .filter("a_node <= b_node")
        .selectExpr("turn", "a_node AS a", "b_node AS b")
    )


def _compute_block_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, lead: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rotation, *blocks in zip(
            batch["turn"].to_pylist(), batch["a_codes"], batch["b_codes"]
        ):
            left, right = (block.values.to_numpy().view(np.uint64) for block in blocks)
            codes, inverse = np.unique(
                np.concatenate((left, right)), return_inverse=True
            )
            roots = np.arange(len(codes))
            for a, b in find_close_pairs(left, right, max_distance, lead):
                _union_sets(roots, inverse[a], inverse[len(left) + b])
            codes = (
                (codes >> np.uint64(rotation)) | (codes << np.uint64(-rotation % 64))
            ).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(codes)))
            yield pa.record_batch({"a": codes[non_roots], "b": codes[roots[non_roots]]})


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, lead: int = 0
) -> Iterator[Level]:
    """Yield index pairs of codes within ``max_distance`` in two Gray-ordered blocks, using a dual-tree traversal.

    ``lead`` is the mask of prefix bits that must match exactly.
    """
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (a_and, a_or), (b_and, b_or) = left_levels[level], right_levels[level]
        in_bounds = (a < len(a_and)) & (b < len(b_and))
        a, b = a[in_bounds], b[in_bounds]
        diff_bits = (a_and[a] & ~b_or[b]) | (b_and[b] & ~a_or[a])
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & np.uint64(lead % (1 << 64)) == 0
        )
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + (0, 0, 1, 1)).ravel()
        b = (2 * b[:, None] + (0, 1, 0, 1)).ravel()
        for start in range(0, len(a), _PAIRS_PER_BATCH):
            stack.append(
                (
                    level - 1,
                    a[start : start + _PAIRS_PER_BATCH],
                    b[start : start + _PAIRS_PER_BATCH],
                )
            )


def _build_tree_levels(codes: np.ndarray, height: int) -> list[Level]:
    """Return the AND and OR masks for each level of a binary tree over the codes, from the leaves to the root."""
    levels = [(codes, codes)]
    for _ in range(height):
        and_masks, or_masks = levels[-1]
        starts = np.arange(0, len(and_masks), 2)
        levels.append(
            (
                np.bitwise_and.reduceat(and_masks, starts),
                np.bitwise_or.reduceat(or_masks, starts),
            )
        )
    return levels


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a`` and ``b`` in place, compressing paths so members point to their set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
