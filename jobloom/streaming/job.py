"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobloom.schemas import TABLES, to_ddl
from jobloom.session import using_settings
from jobloom.sources.workspace import staging


class StreamJob(ABC):
    """Base job that streams files from ``<inbox>/<table>`` and stores its tables and checkpoint under ``folder``.

    On restart, Spark replays the unfinished batch with the same batch ID and files. Writes are idempotent by batch ID,
    so the replay only completes what is missing and no row is lost or counted twice.
    """

    # Spark settings applied when the query starts and retained for its lifetime.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = inbox
        self.folder = folder
        self._batch_limit = {}

    def in_batches_of(self, size: int) -> Self:
        """Limit each batch to about ``size`` bytes of input to split up a backlog. Takes effect on the next start."""
        self._batch_limit = {"maxBytesPerTrigger": size}
        return self

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def arrivals(self, table_name: str) -> DataFrame:
        """Read an input table as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(to_ddl(TABLES[table_name])).options(
            recursiveFileLookup=True, **self._batch_limit
        )
        return reader.parquet(f"{self.inbox}/{table_name}/*")

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume the job, with a one-minute processing-time trigger by default."""
        writer = (
            self.changes().writeStream.outputMode("update").foreachBatch(self._take)
        )
        writer = writer.trigger(**(trigger_options or {"processingTime": "1 minute"}))
        with using_settings(self.spark, self.settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, batch_id)


class StatefulStreamJob(StreamJob):
    """Base class for jobs whose ``changes`` query uses Spark's state store.

    Spark commits state as a batch is evaluated, so each batch is materialized exactly once into a staging table.
    That table is read with the job's own session, because a stateful stream's session cannot use adaptive query
    execution to handle skew.
    """

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging(batch_df, self.spark) as staged_df:
            self.store(staged_df, batch_id)
