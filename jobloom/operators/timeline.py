"""Skew-tolerant ordered window functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from jobloom.operators.joins import find_hot_keys, join_on, with_shard_count
from jobloom.session import get_max_group_rows, get_shuffle_partitions
from jobloom.sources.workspace import checkpoint, measure


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with window functions that never process a hot key in a single task.

    The rows of hot keys are range-partitioned into contiguous slices. Windows run within each slice, and a second
    window over one summary row per slice carries values across slice boundaries. The number of summaries is at
    most the number of hot keys plus shuffle partitions, so they are broadcast. Without hot keys, each method is a
    single ordinary window, and all of them share one shuffle.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Partition by ``keys`` and sort by ascending ``order``; rows that tie on both must be interchangeable."""
        spark = rows.sparkSession
        sized_table = measure(rows)
        hot_keys = (
            find_hot_keys(sized_table.rows, keys)
            if sized_table.count > get_max_group_rows(spark)
            else None
        )
        if hot_keys is None:
            return cls(sized_table.rows, keys, order, False)
        shard_counts_df = with_shard_count(sized_table.rows, keys, hot_keys)
        unsliced_df = shard_counts_df.filter("_shards = 1").withColumn("_slice", lit(0))
        sliced_df = shard_counts_df.filter("_shards > 1").repartitionByRange(
            get_shuffle_partitions(spark), *keys, *order
        )
        # Range boundaries are resampled on each evaluation, so checkpoint to keep the slice ids stable.
        sliced_df = checkpoint(sliced_df.withColumn("_slice", spark_partition_id() + 1))
        return cls(
            unsliced_df.unionByName(sliced_df).drop("_shards"), keys, order, True
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def with_previous(self, name: str, value: Column) -> "Timeline":
        """Add the last non-null value among the key's preceding rows."""
        last_value = max_by(value, when(value.isNotNull(), struct(*self._order)))
        return self._add(name, value, _last_before, last_value, coalesce)

    def with_next(self, name: str, value: Column) -> "Timeline":
        """Add the value from the key's next row, or null on its last row. ``value`` must not be null."""
        first_value = min_by(value, struct(*self._order))
        return self._add(
            name,
            value,
            lambda column, window: lead(column).over(window),
            first_value,
            coalesce,
        )

    def with_total_before(self, name: str, value: Column) -> "Timeline":
        """Add the running sum of the value over the key's preceding rows."""
        return self._add(
            name,
            value,
            _sum_before,
            F.sum(value),
            lambda slice_sum, carry: slice_sum + zeroifnull(carry),
        )

    def with_lowest(self, name: str, value: Column) -> "Timeline":
        """Add the minimum non-null value over all of the key's rows."""
        return self._add(name, value, _partition_min, F.min(value), least)

    def _add(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> "Timeline":
        partition_cols = [*self._keys, "_slice"] if self._sliced else self._keys
        rows = self._rows.withColumn(
            name,
            window_fn(value, Window.partitionBy(*partition_cols).orderBy(*self._order)),
        )
        if self._sliced:
            slice_summary_df = (
                self._rows.filter("_slice > 0")
                .groupBy(*partition_cols)
                .agg(slice_agg.alias("_carry"))
            )
            cross_slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
            carry_df = broadcast(
                slice_summary_df.withColumn(
                    "_carry", window_fn(col("_carry"), cross_slice_window)
                )
            )
            rows = join_on(rows, carry_df, partition_cols, "left", nulls_equal=True)
            rows = rows.withColumn(name, combine_fn(col(name), col("_carry"))).drop(
                "_carry"
            )
        return replace(self, _rows=rows)


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 0-based row number in the given order, without sorting a large table in a single task."""
    timeline = Timeline.of(rows.withColumn("_all", lit(0)), ["_all"], order)
    return timeline.with_total_before(name, lit(1)).rows.drop("_all")


def _last_before(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _partition_min(value: Column, window: WindowSpec) -> Column:
    return F.min(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
