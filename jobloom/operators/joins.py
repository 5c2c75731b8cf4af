"""Skew-aware equi-joins that check a table's size before broadcasting it and salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from jobloom.functions.text import column
from jobloom.session import get_max_group_rows, get_shuffle_partitions
from jobloom.sources.tables import create_local_df
from jobloom.sources.workspace import SizedTable, measure

# Any key ranked below this limit holds less than 1/50,000 of the rows, so it is safe to leave unsalted.
_MAX_HOT_KEYS = 50_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join on key columns with the same names, keeping the left side's columns first and in their original order."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_equal else "="
    condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_equal: bool = False,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table that has few rows per key.

    The lookup's size is measured first. A small lookup is broadcast to avoid shuffling the facts; otherwise both
    sides are shuffled and the facts' hot keys are salted. Detecting hot keys takes an extra pass over the facts,
    unless ``key_counts`` provides each key's ``count``.
    """
    lookup = lookup if isinstance(lookup, SizedTable) else measure(lookup)
    if lookup.fits_broadcast:
        return join_on(
            facts, broadcast(lookup.rows), keys, how, nulls_equal=nulls_equal
        )
    hot_keys = (
        find_hot_keys(facts, keys)
        if key_counts is None
        else find_hot_keys(key_counts, keys, weight="count")
    )
    return join_salted(facts, lookup.rows, keys, hot_keys, how, nulls_equal=nulls_equal)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
    *,
    nulls_equal: bool = False,
) -> DataFrame:
    """Like ``join_lookup``, but for a lookup that grows with the facts, using precomputed ``hot_keys``."""
    facts, salted_lookup, salt_cols = _salt(facts, lookup, keys, hot_keys, "_salt")
    return join_on(
        facts, salted_lookup, [*keys, *salt_cols], how, nulls_equal=nulls_equal
    ).drop(*salt_cols)


def join_skewed(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames with skew on either or both sides. Pass the smaller one as ``right``.

    Unless ``right`` is small enough to broadcast, both sides are salted to spread each hot key over a grid of tasks.
    """
    sized_right = measure(right)
    if sized_right.fits_broadcast:
        return join_on(left, broadcast(sized_right.rows), keys)
    left_hot_keys = find_hot_keys(left, keys)
    right_hot_keys = find_hot_keys(sized_right.rows, keys)
    left, right, left_salt_cols = _salt(
        left, sized_right.rows, keys, left_hot_keys, "_left_salt"
    )
    right, left, right_salt_cols = _salt(
        right, left, keys, right_hot_keys, "_right_salt"
    )
    salt_cols = [*left_salt_cols, *right_salt_cols]
    return join_on(left, right, [*keys, *salt_cols]).drop(*salt_cols)


def unseen(df: DataFrame, history: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is absent from a much larger, optional ``history`` (a null-safe anti join).

    If ``df`` is small, its keys are broadcast to filter the history, which avoids shuffling the full history.
    """
    if history is None:
        return df
    batch = measure(df)
    seen_keys = history.select(*keys)
    if batch.fits_broadcast:
        seen_keys = join_on(
            seen_keys,
            broadcast(batch.rows.select(*keys)),
            keys,
            "left_semi",
            nulls_equal=True,
        )
    seen_keys = seen_keys.select(struct(*keys).alias("_known")).distinct()
    return batch.rows.join(seen_keys, struct(*keys) == col("_known"), "left_anti")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame | None:
    """Return the hash and shard count of each key with too many rows for one task, or None if there are none.

    If ``weight`` is given, that column holds the number of rows that each row represents.
    """
    spark = df.sparkSession
    max_rows = get_max_group_rows(spark)
    max_shards = 4 * get_shuffle_partitions(spark)
    key_counts = df.groupBy(xxhash64(*keys)).agg(
        (F.sum(weight) if weight else count("*")).alias("count")
    )
    hot_keys = (
        key_counts.filter(col("count") > max_rows)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    shard_counts = [
        (key_hash, min(-(-size // max_rows), max_shards)) for key_hash, size in hot_keys
    ]
    return (
        create_local_df(spark, shard_counts, "_key_hash bigint, _shards int")
        if shard_counts
        else None
    )


def with_shard_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add ``_shards``: the shard count from ``find_hot_keys`` for the row's key, or 1 if the key is not hot."""
    joined = df.join(broadcast(hot_keys), xxhash64(*keys) == col("_key_hash"), "left")
    return joined.withColumn("_shards", coalesce("_shards", lit(1))).drop("_key_hash")


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt one side's hot keys into shards and replicate the other side's matching rows to every shard.

    The salt is derived from a row's values and partition id. Duplicate rows therefore stay as spread out as they were
    in the input, and a retried task assigns the same salts regardless of row order.
    """
    if hot_keys is None:
        return skewed_df, replicated_df, []
    row_salt = pmod(
        pmod(F.hash(*map(column, skewed_df.columns)), "_shards") + spark_partition_id(),
        "_shards",
    )
    all_salts = explode(sequence(lit(0), col("_shards") - 1))
    return (
        with_shard_count(skewed_df, keys, hot_keys)
        .withColumn(salt_col, row_salt)
        .drop("_shards"),
        with_shard_count(replicated_df, keys, hot_keys)
        .withColumn(salt_col, all_salts)
        .drop("_shards"),
        [salt_col],
    )
