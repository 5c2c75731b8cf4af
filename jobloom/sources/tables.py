"""Parquet table I/O, and helpers for moving small datasets to and from the driver."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.functions.dates import month_label
from jobloom.functions.text import column
from jobloom.schemas import TABLES, to_ddl
from jobloom.session import get_broadcast_threshold, using_settings
from jobloom.sources.files import Location

_MAX_OPEN_MONTH_WRITERS = 24


class ArchiveTables(NamedTuple):
    postings: DataFrame
    skills: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema.

    Set ``spread`` before expensive per-row work: a table within the broadcast threshold, which is too small to give
    every core a file split, is then repartitioned across all cores. Larger tables are never shuffled for this.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(to_ddl(TABLES[name])).parquet(path)
    if spread and Location(spark, path).size() <= get_broadcast_threshold(spark):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_archive(spark: SparkSession, data_dir: str) -> ArchiveTables:
    """Read the archived postings and their skills table from ``data_dir``."""
    return ArchiveTables(
        read_table(spark, data_dir, "archive_postings"),
        read_table(spark, data_dir, "archive_skills"),
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite a Parquet table, optionally partitioned by ``partition_by``, and read it back."""
    Location(rows.sparkSession, path).require_replaceable()
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written.select(*map(column, rows.columns)) if partition_by else written


def write_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but partitioned by the ``year_month`` of ``date_posted`` if that column exists."""
    if "date_posted" not in rows.columns:
        return write_table(rows, path)
    written = write_table(
        rows.withColumn("year_month", month_label("date_posted")), path, "year_month"
    )
    if not written.inputFiles():
        # An empty partitioned write produces no data files, which would leave other readers without a schema.
        return write_table(create_local_df(rows.sparkSession, [], rows.schema), path)
    return written if "year_month" in rows.columns else written.drop("year_month")


def concurrent_month_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task keep one file open per month within the block, buffering encoded pages instead of sorting rows.

    A task that sees more than 24 distinct months falls back to sorting its remaining rows.
    """
    return using_settings(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_MONTH_WRITERS)},
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver. Reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(rows: DataFrame, limit: int) -> list[dict[str, Any]] | None:
    """Collect all rows as dictionaries, or return None if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    return [row.asDict() for row in collected] if len(collected) <= limit else None
