"""Count pairwise co-occurrences of items within arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from jobloom.session import get_shuffle_partitions

_TILE_SIZE = 256


def count_cooccurrences(baskets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """For each item pair, sum the ``weight`` of the ``items`` arrays in which ``first`` precedes ``second``.

    Avoids a self-join: pairs are aggregated map-side and only the partial sums are shuffled, so frequent items do not
    cause skew. Arrays too long for one task are split into tiles first.
    Any ``extra_aggs`` over ``weight`` are added as columns.
    """
    num_blocks = ceil(size("items") / _TILE_SIZE).cast("int")
    small_baskets = baskets.filter(size("items").between(2, _TILE_SIZE)).select(
        "weight",
        col("items").alias("firsts"),
        col("items").alias("seconds"),
        lit(True).alias("diagonal"),
    )
    tiles = (
        baskets.filter(size("items") > _TILE_SIZE)
        .withColumn("row", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("column", explode(sequence("row", num_blocks - 1)))
        .select(
            "weight",
            F.slice("items", col("row") * _TILE_SIZE + 1, _TILE_SIZE).alias("firsts"),
            F.slice("items", col("column") * _TILE_SIZE + 1, _TILE_SIZE).alias(
                "seconds"
            ),
            (col("row") == col("column")).alias("diagonal"),
        )
        .repartition(get_shuffle_partitions(baskets.sparkSession))
    )
    following_items = F.slice(
        "seconds", when(col("diagonal"), col("position") + 2).otherwise(1), _TILE_SIZE
    )
    return (
        small_baskets.unionByName(tiles)
        .select(
            "weight",
            "seconds",
            "diagonal",
            posexplode("firsts").alias("position", "first"),
        )
        .select("weight", "first", explode(following_items).alias("second"))
        .groupBy("first", "second")
        .agg(F.sum("weight").alias("weight"), *extra_aggs)
    )
