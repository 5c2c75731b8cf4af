"""Compute exact medians for overlapping groups without materialising a row per group and value."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, isnotnull, lit, pmod, size, xxhash64

from jobloom.operators.counts import WEIGHT_COLUMN
from jobloom.operators.joins import find_hot_keys, join_lookup, with_shard_count
from jobloom.session import get_max_group_rows, get_shuffle_partitions
from jobloom.shipping import register_pickle_by_value
from jobloom.sources.workspace import SizedTable, checkpoint

register_pickle_by_value(__name__)

# Approximate number of ``groups`` array elements that use as much memory as one ordinary row.
_GROUPS_PER_ROW = 32


def compute_median_counts(
    counts: DataFrame, memberships: SizedTable, group: str, key: str, value: str
) -> DataFrame:
    """Return counts per ``group``, ``key`` and ``value`` that preserve each group and key's exact count and median.

    ``counts`` are per ``cell``, key and value, and ``memberships`` maps each cell to the ids of its ``groups``.
    Each task sorts a key's values and emits only the two middle values per group, each with half the total weight.
    Hot keys that are too large for one task keep all their values. Rows with a null key or value are dropped.
    """
    spark = counts.sparkSession
    non_null = counts.filter(isnotnull(key) & isnotnull(value)).select(
        "cell", key, value, WEIGHT_COLUMN
    )
    estimated_rows = F.sum(ceil(size("groups") / _GROUPS_PER_ROW)).alias("count")
    key_sizes = checkpoint(
        join_lookup(non_null, memberships, ["cell"]).groupBy(key).agg(estimated_rows)
    )
    hot_keys = find_hot_keys(key_sizes, [key], weight="count")
    num_buckets = (
        4 * (key_sizes.agg(F.sum("count")).first()[0] or 0) // get_max_group_rows(spark)
        + 1
    )
    sharded = (
        non_null.withColumn("_shards", lit(1))
        if hot_keys is None
        else with_shard_count(non_null, [key], hot_keys)
    )

    hot_df = join_lookup(
        sharded.filter("_shards > 1").drop("_shards"), memberships, ["cell"]
    )
    hot_df = hot_df.select(explode("groups").alias(group), key, value, WEIGHT_COLUMN)
    bucketed = (
        sharded.filter("_shards = 1")
        .drop("_shards")
        .withColumn("_bucket", pmod(xxhash64(key), lit(num_buckets)))
    )
    regular_df = join_lookup(
        bucketed.repartition(get_shuffle_partitions(spark), "_bucket"),
        memberships,
        ["cell"],
    )
    schema = hot_df.schema.toNullable()
    return (
        regular_df.groupBy("_bucket")
        .applyInArrow(
            lambda table: _find_median_values(table, group, key, value), schema
        )
        .union(hot_df)
    )


def _find_median_values(table: pa.Table, group: str, key: str, value: str) -> pa.Table:
    key_ids = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
    value_order = np.lexsort((table[value].to_numpy(), key_ids)).astype(np.int32)
    group_lists = table["groups"].combine_chunks().take(value_order)
    encoded_groups = group_lists.flatten().dictionary_encode()
    group_ids = encoded_groups.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded_groups.dictionary))
    )
    group_order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[group_order]
    row_indices = np.repeat(value_order, group_lists.value_lengths().to_numpy())[
        group_order
    ]

    key_ids = key_ids[row_indices]
    cumulative_weights = np.cumsum(table[WEIGHT_COLUMN].to_numpy()[row_indices])
    ends = cumulative_weights[
        np.append(
            (group_ids[1:] != group_ids[:-1]) | (key_ids[1:] != key_ids[:-1]), True
        )
    ]
    totals = np.diff(ends, prepend=0)
    lower, upper = (totals + 1) // 2, totals // 2
    weights = np.concatenate([lower, upper])
    positions = np.concatenate([ends - upper, ends - lower + 1])
    median_indices = np.searchsorted(cumulative_weights, positions[weights > 0])
    return pa.table(
        {
            group: encoded_groups.dictionary.take(group_ids[median_indices]),
            key: table[key].take(row_indices[median_indices]),
            value: table[value].take(row_indices[median_indices]),
            WEIGHT_COLUMN: weights[weights > 0],
        }
    )
