"""Helpers for reading all files under a path recursively.

By default, Spark silently skips subfolders that are not partitions, files that sit next to partition folders, and
columns missing from the one Parquet file it uses to infer the schema.
"""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.timeline import numbered
from jobloom.sources.files import Location

# Reader options that prevent a scan from skipping files, regardless of the session config.
STRICT_RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}


def list_files_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-hidden, non-empty file at any depth. A file is opened only if its ``content`` is used."""
    return (
        spark.read.format("binaryFile")
        .options(**STRICT_RECURSIVE_READ_OPTIONS)
        .load(path)
    )


def list_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file_path`` under a path with its zero-based ``file_no`` in path order."""
    return numbered(
        list_files_recursive(spark, path).select("_metadata.file_path"),
        ["file_path"],
        "file_no",
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Detect Parquet from the path's extension, falling back to the magic bytes of one of its files."""
    normalized_path = path.rstrip("/")
    if normalized_path.endswith((".parquet", ".csv")):
        return normalized_path.endswith(".parquet")
    sample_file = list_files_recursive(spark, path).select("path").first()
    return sample_file is not None and Location(spark, sample_file.path).starts_with(
        b"PAR1"
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read all Parquet files under a path, using ``schema`` if given and the merged schema otherwise.

    Top-level ``column=value`` folders are read as partitions. If there are any, a file outside them has no partition
    value and raises ``ValueError``.
    """
    reader = (spark.read.schema(schema) if schema else spark.read).options(
        **STRICT_RECURSIVE_READ_OPTIONS, mergeSchema=True
    )
    if not Location(spark, f"{path}/*=*/*").has_matches():
        return reader.parquet(path)
    partitioned_files = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    )
    unpartitioned_file = (
        list_files_recursive(spark, path)
        .select("_metadata.file_path")
        .subtract(partitioned_files)
        .first()
    )
    if unpartitioned_file:
        raise ValueError(
            f"{unpartitioned_file.file_path} lies outside the partitions of {path} and would not be read"
        )
    return reader.parquet(path, recursiveFileLookup=False)


def validate_output_outside_input(
    spark: SparkSession, input_path: str, output_dir: str
) -> None:
    """Raise ``ValueError`` if the output is inside the input path, where a job would re-ingest its own files."""
    source, target = (
        f"{Location(spark, path).qualified()}/" for path in (input_path, output_dir)
    )
    if target.startswith(source):
        raise ValueError(
            f"the output folder {output_dir} lies within the input {input_path}"
        )
