"""Deduplication of postings. Keys are compared without normalisation, and the row with the lowest ``seq`` is kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, sha2, to_json, unhex

from jobloom.operators.ranking import first_per_key
from jobloom.schemas import LISTING_COLUMNS


def dedup_by_id(postings: DataFrame) -> DataFrame:
    """Keep the first row per ``job_id``. All null ids are treated as the same key."""
    return first_per_key(postings, ["job_id"], "seq")


def dedup_by_listing(postings: DataFrame) -> DataFrame:
    """Keep the first row per listing, since job boards often publish the same listing under several ids."""
    keys = [name for name in LISTING_COLUMNS if name in postings.columns]
    return first_per_key(postings, keys, "seq") if keys else postings


def deduplicate(postings: DataFrame) -> DataFrame:
    """Deduplicate by id, then by listing. Rows dropped in the first pass do not affect the second."""
    return dedup_by_listing(dedup_by_id(postings))


def deduplicate_wide(postings: DataFrame) -> DataFrame:
    """Like ``deduplicate``, but for rows with large text columns: deduplicate only the keys, then semi join back."""
    keys = [
        name for name in ("seq", "job_id", *LISTING_COLUMNS) if name in postings.columns
    ]
    return postings.join(
        deduplicate(postings.select(keys)).select("seq"), "seq", "left_semi"
    )


def hash_key_columns(columns: Sequence[str]) -> Column:
    """Return a SHA-256 digest of the columns for use as a stored key. Null hashes differently from any string."""
    return unhex(
        sha2(to_json(array([col(name).cast("string") for name in columns])), 256)
    )
