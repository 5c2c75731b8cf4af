"""Incremental deduplication across batches, backed by tables of previously seen keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, lower

from jobloom.cleaning.duplicates import hash_key_columns
from jobloom.operators.joins import unseen
from jobloom.operators.ranking import first_per_key
from jobloom.sources.files import Location
from jobloom.sources.partitions import PartitionedTable
from jobloom.sources.workspace import checkpoint, measure

_DIGEST_BYTES = 32


class DedupKeyStore:
    """Persistent store of the deduplication keys seen in any batch, saved as hashes and partitioned by hex prefix.

    A batch reads only the partitions that match its keys. Once partitions reach ``partition_bytes``, new keys use a
    prefix one digit longer, so the partition count grows with the table and existing data is never rewritten. A key
    lookup therefore checks one partition per prefix length in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str],
        partition_bytes: int = 128 << 20,
    ):
        self._spark = spark
        self._columns = columns
        self._partition_bytes = partition_bytes
        schema = {"key": "binary", "prefix": "string", "delivery": "bigint"}
        self._keys = PartitionedTable(spark, path, schema, "prefix", "delivery")

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Record the keys not seen in an earlier batch and return the first row, by ``seq``, for each."""
        deduped = checkpoint(
            first_per_key(
                df.withColumn("key", hash_key_columns(self._columns)), ["key"], "seq"
            )
        )
        new_records = measure(
            unseen(deduped, self._earlier_keys(deduped, batch_id), ["key"])
        )
        prefix = _partition_prefix(self._digits_for(new_records.count))
        self._keys.overwrite(
            new_records.rows.withColumns({"prefix": prefix, "delivery": lit(batch_id)})
        )
        return new_records.rows.drop("key")

    def forget(self, batch_id: int) -> None:
        """Null out the keys written by an interrupted attempt at a batch, since the retry may contain other rows."""
        partitions = (
            self._keys.read()
            .filter(col("delivery") == batch_id)
            .select("prefix", "delivery")
            .distinct()
        )
        self._keys.overwrite(
            checkpoint(partitions).withColumn("key", lit(None).cast("binary"))
        )

    def _earlier_keys(self, keyed_df: DataFrame, batch_id: int) -> DataFrame | None:
        prefix_lengths = set(map(len, self._keys.partitions()))
        if not prefix_lengths:
            return None
        longest_prefixes = (
            keyed_df.select(_partition_prefix(max(prefix_lengths))).distinct().collect()
        )
        keys = self._keys.read(
            prefix[:length] for prefix, in longest_prefixes for length in prefix_lengths
        )
        return keys.filter(col("delivery") < batch_id)

    def _digits_for(self, num_new_keys: int) -> int:
        """Return the prefix length for new keys. Hashes are uniformly distributed, so only one partition is sampled."""
        sample_prefix = max(sorted(self._keys.partitions()), key=len, default="")
        digits, used_bytes = (
            (
                len(sample_prefix),
                Location(self._spark, self._keys.folder(sample_prefix)).size(),
            )
            if sample_prefix
            else (1, 0)
        )
        while (
            used_bytes + num_new_keys * _DIGEST_BYTES / 16**digits
            > self._partition_bytes
        ):
            digits, used_bytes = digits + 1, 0
        return digits


def _partition_prefix(digits: int) -> Column:
    return left(lower(F.hex("key")), lit(digits))
