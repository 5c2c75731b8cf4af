"""Ranking, top-k selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobloom.operators.timeline import Timeline


def with_rank(df: DataFrame, *order: Column | str, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number as ``rank``. Each group is sorted in a single task, so groups must be small."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def with_rank_by_score(
    df: DataFrame, score: Column, tiebreaker: str, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_rank``, by descending score, for groups of any size, such as those of free-text locations."""
    keyed_df = df.withColumns({"_all": lit(0), "_order": -score})
    ranked_df = (
        Timeline.of(keyed_df, ["_all", *by], ["_order", tiebreaker])
        .with_total_before("rank", lit(1))
        .rows
    )
    return ranked_df.withColumn("rank", (col("rank") + 1).cast("int")).drop(
        "_all", "_order"
    )


def top(
    df: DataFrame, k: int, *order: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``rank``.

    Spark keeps only ``k`` rows per group in each input task before the shuffle, so a large group costs no more
    than a small one.
    """
    if not by:
        return with_rank(df.orderBy(*order).limit(k), *order)
    return with_rank(df, *order, by=by).filter(col("rank") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the first row per key, treating nulls as equal. As in ``top``, hot keys are pruned before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
