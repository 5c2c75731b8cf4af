"""Sharding by minimax contiguous partitioning, using only DataFrame functions.

Documents are sorted by a hash of their group key, which keeps duplicates adjacent and gives a deterministic shuffle.
The sorted sequence is then split at group boundaries. A binary search finds the smallest capacity at which a greedy
pass fits all documents into the shards, and that pass determines the cut points.

The search does not need to collect every group. It first assumes that a cut can fall at any byte offset, collects the
groups near the resulting cuts, and repeats with those groups treated as atomic. Ignoring the other groups only relaxes
the problem, so cuts that stay unchanged after an iteration are optimal for all groups.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    col,
    count,
    crc32,
    get,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    split,
    unhex,
    when,
)

from jobloom.llm.corpus import text_or_empty, with_row_numbers
from jobloom.session import get_shuffle_partitions
from jobloom.sources.workspace import drop_staged, stage

# Collect a group if its distance to a cut is at most this multiple of its size. Each such group is at least 1/64 further
# out than the previous one, so an iteration collects at most about 128 * ln(bytes) rows per cut: under 4,500 for 1 PB.
_REACH = 64


class GroupExtent(NamedTuple):
    """A group's byte range in the global sort order, and the number of rows that precede it."""

    start: int
    end: int
    position: int


def assign_shards(
    docs: DataFrame, shards: int = 8, *, group: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` within the shard (both 0-based).

    A row's size is the UTF-8 byte length of its text plus one for a separator. Rows with the same text, or the same
    ``group`` value, go to the same shard. The cuts minimise the largest shard for this sort order. A group that exceeds
    the capacity gets its own shard and the rest are balanced. With fewer groups than shards, trailing shards are empty.

    Null and empty texts form one group, each with size 1 and checksum 0. Duplicate rows get separate slots; within a
    group, slots are ordered by ``doc_id``, nulls last. The result does not depend on input order or partitioning.

    The driver holds three integers for each group near a cut, typically 130 to 200 groups per shard.
    """
    return _add_shard_columns(
        docs, shards, group, crc32(text_or_empty()).alias("text_crc32")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int = 8, *, group: Column | None = None
) -> DataFrame:
    """Write texts to a new directory, sharded as in ``assign_shards``, and return document and byte counts per shard.

    Shard ``n`` is the Parquet partition ``shard=n``. Multiple tasks write to it, each one file of consecutive slots.
    """
    sharded_df = _add_shard_columns(docs, shards, group, text_or_empty())
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(
        count("*").alias("documents"), F.sum("size").alias("bytes")
    )


def minimax_cuts(
    atomic_extents: Sequence[GroupExtent], total: int, shards: int
) -> list[int]:
    """Return each shard's end offset at the minimum feasible capacity, without splitting the sorted ``atomic_extents``.

    Whenever the remainder fits a smaller capacity, the search is rerun on it so the last shards are not underfilled.
    """
    starts = [extent.start for extent in atomic_extents]

    def find_next_cut(start: int, capacity: int) -> int:
        cut = min(start + capacity, total)
        index = bisect_left(starts, cut)
        if index and (split_extent := atomic_extents[index - 1]).end > cut:
            return (
                split_extent.start if split_extent.start > start else split_extent.end
            )
        return cut

    def compute_greedy_cuts(
        start: int, remaining_shards: int, capacity: int
    ) -> list[int]:
        return list(
            accumulate([capacity] * remaining_shards, find_next_cut, initial=start)
        )

    def is_feasible(start: int, remaining_shards: int, capacity: int) -> bool:
        return (
            capacity >= 0
            and compute_greedy_cuts(start, remaining_shards, capacity)[-1] == total
        )

    cuts, capacity = [0], total
    while remaining_shards := shards + 1 - len(cuts):
        capacity = _binary_search_min(
            partial(is_feasible, cuts[-1], remaining_shards), capacity
        )
        candidate_cuts = compute_greedy_cuts(cuts[-1], remaining_shards, capacity)
        num_accepted = _binary_search_min(
            lambda n: is_feasible(
                candidate_cuts[n], remaining_shards - n, capacity - 1
            ),
            remaining_shards,
        )
        cuts += candidate_cuts[1 : num_accepted + 1]
    return cuts[1:]


def _binary_search_min(predicate: Callable[[int], bool], upper_bound: int) -> int:
    """Return the smallest integer in ``range(upper_bound)`` satisfying a monotonic predicate, else ``upper_bound``."""
    return bisect_right(range(upper_bound), False, key=predicate)


def _add_shard_columns(
    docs: DataFrame, shards: int, group: Column | None, content: Column
) -> DataFrame:
    if shards < 1:
        raise ValueError("there must be at least one shard")
    digest = unhex(
        sha2(text_or_empty() if group is None else group.cast("string"), 256)
    )
    size = octet_length(text_or_empty()).cast("bigint") + 1
    rows = docs.select("doc_id", size.alias("size"), content, digest.alias("digest"))
    positioned_df = _add_global_positions(rows)
    extents_df = stage(_compute_group_extents(positioned_df))
    shard_starts = _find_shard_starts(extents_df, shards)
    drop_staged(extents_df)
    slot = col("position") - _array_literal(shard_starts)[col("shard")]
    sharded_df = positioned_df.withColumn(
        "shard", _find_interval_index(col("position"), shard_starts)
    )
    return sharded_df.select(*rows.columns[:-1], "shard", slot.alias("slot"))


def _add_global_positions(rows: DataFrame) -> DataFrame:
    """Sort rows and add their partition id (``slice``) and global ``position``. A large group can span partitions."""
    numbered_df = with_row_numbers(rows)
    sort_keys = ("digest", asc_nulls_last("doc_id"), "row_no")
    sorted_df = numbered_df.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    # Range boundaries are resampled on every evaluation, so the partition ids and row numbers must be materialised.
    staged_df = stage(
        sorted_df.withColumns(
            {"slice": spark_partition_id(), "row_no": monotonically_increasing_id()}
        )
    )
    drop_staged(numbered_df)
    partition_stats_df = staged_df.groupBy("slice").agg(
        count("*").alias("rows"), F.min("row_no").alias("first")
    )
    offsets_df = partition_stats_df.select(
        "slice", (_exclusive_running_sum("rows", "slice") - col("first")).alias("shift")
    )
    return staged_df.join(broadcast(offsets_df), "slice").withColumn(
        "position", col("row_no") + col("shift")
    )


def _compute_group_extents(positioned_df: DataFrame) -> DataFrame:
    """Return one ``GroupExtent`` row per group, from a running sum within each partition plus the partition's offset."""
    groups_df = positioned_df.groupBy("digest").agg(
        F.sum("size").alias("size"),
        F.min("position").alias("position"),
        F.min("slice").alias("slice"),
    )
    partition_sizes_df = groups_df.groupBy("slice").agg(F.sum("size").alias("size"))
    offsets_df = partition_sizes_df.select(
        "slice", _exclusive_running_sum("size", "slice").alias("carried")
    )
    start = col("carried") + _exclusive_running_sum("size", "position", "slice")
    extents_df = groups_df.join(broadcast(offsets_df), "slice").withColumn(
        "start", start
    )
    return extents_df.select(
        "start", (col("start") + col("size")).alias("end"), "position"
    )


def _find_shard_starts(extents_df: DataFrame, shards: int) -> list[int]:
    """Return the position of the first row of each non-empty shard."""
    total = extents_df.agg(F.max("end")).first()[0] or 0
    known_extents: set[GroupExtent] = set()
    previous_cuts = None
    while (cuts := minimax_cuts(sorted(known_extents), total, shards)) != previous_cuts:
        known_extents.update(
            GroupExtent(*row)
            for row in _filter_boundary_groups(extents_df, cuts).collect()
        )
        previous_cuts = cuts
    position_by_offset = {extent.start: extent.position for extent in known_extents}
    return [0, *(position_by_offset[cut] for cut in cuts if cut < total)]


def _filter_boundary_groups(extents_df: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """Keep the groups whose distance to a shard boundary is at most ``_REACH`` times their size."""
    start = col("start")
    end = col("end")
    shard = col("shard")
    starts = [0, *cuts[:-1]]
    distance = least(
        start - _array_literal(starts)[shard], _array_literal(cuts)[shard] - end
    )
    boundary_df = extents_df.withColumn(
        "shard", _find_interval_index(start, starts)
    ).filter(distance <= _REACH * (end - start))
    return boundary_df.drop("shard")


def _find_interval_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending ``starts`` for the index of the last one that is at most ``value``."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(_array_literal(starts), index + step) <= value, index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(len(starts).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array from a single literal, so the number of plan nodes does not grow with the number of shards."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _exclusive_running_sum(value: str, order_by: str, *partition_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window) - col(value)
