"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from jobloom.functions.text import column
from jobloom.session import get_broadcast_threshold, using_settings
from jobloom.sources.files import TemporaryFolder

_FIELD_OVERHEAD_BYTES = 16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setup_lock = threading.Lock()
_staged_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_staging_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(
                "spark.checkpoint.dir", None
            ) or _create_local_temp_folder(spark)
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return TemporaryFolder(spark, get_staging_folder(spark), prefix).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage."""
    get_staging_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Like ``checkpoint``, but materialize as Parquet. Use for wide rows that are only partly read, and in loops.

    A checkpoint inherits Spark's size estimate. In a loop with joins, that estimate is raised to a power on every
    iteration until query planning stalls on the arithmetic, whereas a Parquet table reports its actual size. Pass
    ``reader`` to read the result in another session.
    """
    folder = TemporaryFolder(
        rows.sparkSession, get_staging_folder(rows.sparkSession), "stage"
    )
    rows.write.parquet(f"{folder.path}/rows")
    staged = (
        (reader or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(f"{folder.path}/rows")
    )
    _staged_folders[staged] = folder
    return staged


def drop_staged(staged: DataFrame) -> None:
    """Delete a table returned by ``stage`` that will not be read again. Loops should call this after each iteration."""
    _staged_folders.pop(staged).remove()


@contextmanager
def staging(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Yield the DataFrame as a staged table that is deleted when the block exits."""
    staged = stage(rows, reader)
    try:
        yield staged
    finally:
        drop_staged(staged)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files when it finishes rather than at a later garbage collection.

    A chain of materialized steps then only needs enough disk space for its largest step, not for all of them.
    """
    return using_settings(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its row count and estimated size. Task retries can only inflate these metrics."""

    rows: DataFrame
    count: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= get_broadcast_threshold(self.rows.sparkSession)

    def hinted(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a similarly sized ``df`` if this table fits, so loops need not measure again."""
        return broadcast(df) if self.fits_broadcast else df


def measure(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizedTable:
    """Materialize the DataFrame and measure its size in the same pass, so callers can choose an execution strategy."""
    observation = Observation()
    row_bytes = sum(map(_estimate_field_bytes, rows.schema), lit(0).cast("bigint"))
    materialized = store(
        rows.observe(
            observation, F.count("*").alias("count"), F.sum(row_bytes).alias("bytes")
        )
    )
    metrics = observation.get
    return SizedTable(materialized, metrics["count"], metrics["bytes"] or 0)


def _create_local_temp_folder(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "jobloom").path


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        content = column(field.name)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        content = column(field.name).cast("string")
    else:
        return _FIELD_OVERHEAD_BYTES
    return coalesce(octet_length(content), lit(0)) + _FIELD_OVERHEAD_BYTES
