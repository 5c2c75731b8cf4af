"""Keep-first deduplication across micro-batches, backed by Spark's state store.

Streaming ``dropDuplicates`` keeps an arbitrary row within a batch, not the first. Instead, a streaming aggregation
tracks each key's minimum ordering value and emits it as a *marker* row (``_is_claim``) in the batch where the key first
appears. A row is kept if a marker in the same batch references it. Hot keys are partially aggregated before the
shuffle, and each batch looks up only its own keys, regardless of state size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, struct

from jobloom.operators.ranking import first_per_key

# Spark rejects chained aggregations because the downstream one might see a key's result twice. Each marker is emitted
# only once, so queries that deduplicate on multiple keys can safely disable the check with this setting.
CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def with_first_seen_markers(
    stream_df: DataFrame, order_col: str, *keys: Column
) -> DataFrame:
    """Return the stream's rows plus a marker for each row that remains after deduplicating on each key in turn.

    Rows are ordered by batch, then by ascending ``order_col``. No key is marked twice, even if a row with a lower
    ``order_col`` arrives late. Rows with the same ``order_col`` value must be exact duplicates.
    """
    aliased_keys = [key.alias(f"_key{index}") for index, key in enumerate(keys)]
    markers_df = _with_batch_timestamp(stream_df).select(
        order_col, "_batch_time", *aliased_keys
    )
    for key in markers_df.columns[2:]:
        first_row = F.min(struct(*markers_df.drop(key).columns)).alias("first")
        markers_df = (
            markers_df.groupBy(key)
            .agg(first_row, _is_new())
            .filter("_is_new")
            .select("first.*")
        )
    markers_df = markers_df.select(order_col, lit(True).alias("_is_claim"))
    return stream_df.withColumn("_is_claim", lit(False)).unionByName(
        markers_df, allowMissingColumns=True
    )


def filter_first_seen(batch_df: DataFrame, order_col: str) -> DataFrame:
    """Return the marked rows of a materialized ``with_first_seen_markers`` batch, without exact duplicates."""
    marked_df = batch_df.filter("NOT _is_claim").join(
        batch_df.filter("_is_claim").select(order_col), order_col, "left_semi"
    )
    return first_per_key(marked_df.drop("_is_claim"), [order_col], order_col)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch. Unlike ``dropDuplicates``, this pre-aggregates hot keys."""
    return (
        _with_batch_timestamp(stream_df)
        .groupBy(*stream_df.columns)
        .agg(_is_new())
        .filter("_is_new")
        .drop("_is_new")
    )


def _with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark preserves when it replays a batch."""
    return stream_df.withColumn("_batch_time", current_timestamp())


def _is_new() -> Column:
    """Return an aggregate expression that is true if the group first appeared in the current batch."""
    return (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
