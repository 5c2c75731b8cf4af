"""Parquet tables appended to in numbered batches, so that an interrupted write can be retried safely.

Batch ``n`` is stored in the partition ``batch=n`` and is committed once its marker exists in ``_done``. Retrying an
uncommitted batch overwrites only that partition, and readers never see a partial batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import to_ddl
from jobloom.sources.files import Location
from jobloom.sources.tables import create_local_df, write_table


class CompletionMarkers:
    """Tracks which numbered steps under a folder have completed. Markers are empty files, so they appear atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_done"

    def __contains__(self, step: int) -> bool:
        return Location(self._spark, f"{self._folder}/{step}").exists()

    def numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in Location(self._spark, self._folder).names()
            if name.isdigit()
        )

    def add(self, step: int) -> None:
        Location(self._spark, f"{self._folder}/{step}").write_text()


class AppendTable:
    """A table that is the union of its committed batches."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._done = CompletionMarkers(spark, path)

    def batches(self) -> list[int]:
        return self._done.numbers()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed, since a committed batch may have active readers."""
        if batch_id not in self._done:
            self.rewrite(df, batch_id)

    def rewrite(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt even if committed, and return the written rows."""
        written_df = write_table(
            df.select(*self._columns), f"{self._path}/batch={batch_id}"
        )
        self._done.add(batch_id)
        return written_df

    def read(self) -> DataFrame:
        return self.scan(self.batches()).drop("batch")

    def scan(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = to_ddl({**self._columns, "batch": "bigint"})
        if not batch_ids:
            return create_local_df(self._spark, [], schema)
        partition_paths = [f"{self._path}/batch={batch_id}" for batch_id in batch_ids]
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*partition_paths)
        )
        return df.select(*self._columns, "batch")
