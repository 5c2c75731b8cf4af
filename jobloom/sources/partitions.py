"""Plain partitioned Parquet tables, where each batch reads and overwrites only the affected partitions."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from jobloom.operators.joins import join_on
from jobloom.schemas import to_ddl
from jobloom.sources.files import Location, read_json, write_json
from jobloom.sources.tables import create_local_df, write_table

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table any Parquet reader can open. Partitions are named by the string value of the first partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        *partition_by: str,
    ):
        self.path = path
        self._spark = spark
        self._columns = columns
        self._partition_by = partition_by

    def partitions(self) -> list[str]:
        prefix = f"{self._partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in Location(self._spark, self.path).names()
            if name.startswith(prefix)
        ]

    def folder(self, partition: str) -> str:
        return f"{self.path}/{self._partition_by[0]}={partition}"

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all of them by default. No other partition folder is opened."""
        existing = set(self.partitions())
        folders = sorted(
            map(
                self.folder,
                existing if partitions is None else existing.intersection(partitions),
            )
        )
        if not folders:
            return create_local_df(self._spark, [], to_ddl(self._columns))
        reader = self._spark.read.schema(to_ddl(self._columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*self._columns)

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that appear in ``df``."""
        partition_value = coalesce(
            col(self._partition_by[0]).cast("string"), lit(_NULL_PARTITION)
        )
        return self.read(
            partition for partition, in df.select(partition_value).distinct().collect()
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that appear in ``df``, leaving all others unchanged."""
        rebalanced = df.select(*self._columns).hint("rebalance", self._partition_by[0])
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self._partition_by).parquet(self.path)

    def update(
        self, compute_partitions: Callable[[], DataFrame], batch_id: int
    ) -> None:
        """Like ``overwrite``, but for rows derived from the table itself. Retrying a batch is idempotent.

        The rows are staged first. A batch that fails during or just after the overwrite is then replayed from the
        staged copy rather than recomputed from a table it has already modified.
        """
        staging_path = f"{self.path}/_update/rows"
        marker_path = f"{self.path}/_update/batch.json"
        if read_json(self._spark, marker_path) != {"batch": batch_id}:
            write_table(compute_partitions().select(*self._columns), staging_path)
            write_json(self._spark, marker_path, {"batch": batch_id})
        self.overwrite(
            self._spark.read.schema(to_ddl(self._columns)).parquet(staging_path)
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Insert rows, replacing existing rows with the same keys. A key must always map to the same partition."""

        def merge_rows() -> DataFrame:
            return join_on(
                self.beside(df), df.select(*keys), keys, "left_anti", nulls_equal=True
            ).unionByName(df)

        self.update(merge_rows, batch_id)
