"""Read raw and curated postings from Parquet or CSV with a header, and publish curated postings."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array

from jobloom.concurrency import run_concurrently
from jobloom.functions.fields import typed_field
from jobloom.operators.joins import join_lookup
from jobloom.schemas import CLEANED_POSTINGS, RAW_POSTINGS
from jobloom.sources.csv_datasets import read_csv, cast_csv_columns, write_csv
from jobloom.sources.csv_records import scan_csv
from jobloom.sources.files import Location
from jobloom.sources.folders import is_parquet, list_numbered_files, read_parquet
from jobloom.sources.releases import ReleaseStore

# Number of ``seq`` values reserved per file: enough for one per byte of a terabyte, and for eight million files.
SEQS_PER_FILE = 1 << 40


class RawInput(NamedTuple):
    """Raw postings and, for CSV input, the record count from the line scan."""

    rows: DataFrame
    scanned: int | None = None


class CuratedPaths(NamedTuple):
    """Paths of the two CSV datasets in a release."""

    postings: str
    skills: str

    @classmethod
    def within(cls, release: str) -> "CuratedPaths":
        return cls(f"{release}/postings.csv", f"{release}/skills.csv")


def scan_raw(spark: SparkSession, path: str) -> RawInput:
    """Read raw postings and cast them to the declared types. Missing columns are not added; unknown ones pass through.

    Folders are read recursively. If the input has no ``seq``, one is derived from the file path order and the row order
    within each file. CSV input that would lose a record raises ``MalformedCsvError``; ``collection.drops`` loads such
    files with a quarantine.
    """
    if is_parquet(spark, path):
        return RawInput(
            _cast_columns(_with_seq(read_parquet(spark, path), path), RAW_POSTINGS)
        )
    scan = scan_csv(spark, path)
    seq_columns = [] if "seq" in scan.header else [_seq_column()]
    return RawInput(
        scan.records.select(
            *seq_columns, *cast_csv_columns(scan, RAW_POSTINGS, typed_field)
        ),
        scan.scanned,
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Like ``scan_raw``, but return only the DataFrame."""
    return scan_raw(spark, path).rows


def read_curated(
    spark: SparkSession, postings_path: str, skills_path: str | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Read the cleaned postings and, if it exists, the skills table, both cast to the declared types.

    Given only a folder written by ``publish_curated``, both are read from its current release. Raises
    ``FileNotFoundError`` if the folder's first release is still incomplete.
    """
    releases = ReleaseStore(spark, postings_path)
    if skills_path is None and (release := releases.current()):
        postings_path, skills_path = CuratedPaths.within(release)
    elif skills_path is None and releases.has_draft():
        raise FileNotFoundError(f"nothing has been published in {postings_path} yet")
    has_skills = skills_path is not None and Location(spark, skills_path).exists()
    postings, skills = run_concurrently(
        spark,
        lambda: _read_typed_table(spark, postings_path),
        lambda: _read_typed_table(spark, skills_path) if has_skills else None,
    )
    return postings, skills


def publish_curated(
    postings: DataFrame, skills: DataFrame, folder: str
) -> CuratedPaths:
    """Atomically publish the two CSV datasets that dashboards load, adding ``skills_list`` to postings if missing.

    They are written as the folder's next release; readers see the previous release until both are complete.
    """
    spark = postings.sparkSession
    if "skills_list" not in postings.columns:
        skill_lists = skills.groupBy("job_id").agg(
            sort_array(collect_list("skill")).alias("skills_list")
        )
        postings = postings.join(skill_lists, "job_id", "left")
        postings = postings.withColumn("skills_list", coalesce("skills_list", array()))
    with ReleaseStore(spark, folder).publishing() as release:
        paths = CuratedPaths.within(release)
        run_concurrently(
            spark,
            lambda: write_csv(postings, paths.postings),
            lambda: write_csv(skills, paths.skills),
        )
    return paths


def _seq_column() -> Column:
    return (col("file_no") * SEQS_PER_FILE + col("place")).alias("seq")


def _with_seq(df: DataFrame, path: str) -> DataFrame:
    if "seq" in df.columns:
        return df
    indexed = df.selectExpr(
        "struct(*) AS row", "_metadata.file_path", "_metadata.row_index AS place"
    )
    return join_lookup(
        indexed, list_numbered_files(df.sparkSession, path), ["file_path"]
    ).select(_seq_column(), "row.*")


def _read_typed_table(spark: SparkSession, path: str) -> DataFrame:
    if is_parquet(spark, path):
        return _cast_columns(read_parquet(spark, path), CLEANED_POSTINGS)
    return read_csv(spark, path, CLEANED_POSTINGS)


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: col(name).try_cast(types[name])
            for name, dtype in df.dtypes
            if types.get(name, dtype) != dtype
        }
    )
