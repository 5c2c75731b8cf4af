"""Helpers for reading a corpus, assigning row keys and applying deduplication results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    xxhash64,
)

from jobloom.operators.joins import find_hot_keys, join_lookup, join_salted
from jobloom.operators.ranking import first_per_key
from jobloom.sources.files import Location
from jobloom.sources.tables import table_path
from jobloom.sources.workspace import measure, stage

# Key columns that ``KeyedTexts`` uses to identify and order documents.
KEY_COLUMNS = ("doc", "variant")

_MIN_SPLIT_BYTES = 4 << 20
_MAX_ID = (1 << 63) - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give each core a file split."""
    path = table_path(data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    return (
        docs.repartition(num_cores)
        if Location(spark, path).size() < num_cores * _MIN_SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: 0/1 ``toxic`` and ``quality`` labels for a subset of ``doc_id`` values."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: a ``label`` and an ``embedding`` for each ``vec_id``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces for speed."""
    return regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


def text_key() -> Column:
    """Return a content hash that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_key")


class KeyedTexts:
    """Documents with join keys: ``rows`` holds ``doc_id``, the two non-null ``KEY_COLUMNS`` and ``text``.

    Rows with the same id and text share a key. If all ids are unique, ``variant`` is a constant with negligible shuffle
    cost and is omitted from ``key``, the columns to group and join on.
    """

    def __init__(self, docs: DataFrame):
        doc_key = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("doc")
        has_unique_ids = docs.groupBy(doc_key).count().filter("count > 1").isEmpty()
        variant = lit(0).cast("bigint") if has_unique_ids else text_key()
        self.rows = docs.select(
            "doc_id", doc_key, variant.alias("variant"), text_or_empty()
        )
        self.key = KEY_COLUMNS[:1] if has_unique_ids else KEY_COLUMNS
        self._hot = None if has_unique_ids else find_hot_keys(self.rows, KEY_COLUMNS)

    def attach(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join these documents' rows to a lookup table with at most one row per ``key``. Hot keys are salted."""
        return join_salted(df, lookup_df, self.key, self._hot, how)


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialise the result, so the numbers stay stable if an executor is lost."""
    return stage(df.withColumn("row_no", monotonically_increasing_id()))


def seniority() -> Column:
    """Return the sort key for choosing which numbered row of a group to keep: smallest id first, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "row_no"
    )


def select_retained_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``dedup_results``, with all their columns.

    At most one row is returned for each combination of id and text.
    """
    join_keys = ["doc_id", "text_key"]
    grouped_df = dedup_results.groupBy(*join_keys).agg(
        F.max("kept").alias("kept"), count("*").alias("count")
    )
    retained_keys = measure(grouped_df.filter("kept").drop("kept"), stage)
    keyed_df = docs.select("doc_id", text_key(), struct("*").alias("row"))
    retained_df = join_lookup(
        keyed_df, retained_keys, join_keys, nulls_equal=True, key_counts=grouped_df
    )
    if not retained_keys.rows.filter("count > 1").isEmpty():
        deduplicated_df = first_per_key(
            retained_df.filter("count > 1"),
            join_keys,
            xxhash64(col("row").cast("string")),
        )
        retained_df = retained_df.filter("count = 1").unionByName(deduplicated_df)
    return retained_df.select("row.*")
