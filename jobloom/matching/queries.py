"""Entry points that run the matching jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.cleaning.duplicates import deduplicate_wide
from jobloom.matching import clusters, comparables, listings, reposts
from jobloom.sources.tables import read_archive, read_table


def match_cards_to_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scraped card with the role and skills of its listing's latest full posting as of the scrape time."""
    return listings.match_cards_to_postings(
        read_table(spark, data_dir, "scraped_cards"), _raw(spark, data_dir)
    )


def cross_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings shared by each pair of sources, and how often each source had them first."""
    return listings.cross_source_overlap(_raw(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the raw postings of each vacancy by shared job IDs and listings."""
    return clusters.duplicate_clusters(_raw(spark, data_dir))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a company name to one canonical name."""
    return clusters.company_name_clusters(_raw(spark, data_dir))


def reworded_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deduplicated postings that are near-duplicates of an earlier one with the same company and location."""
    return reposts.reworded_reposts(deduplicate_wide(_raw(spark, data_dir)))


def comparable_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five salaried postings with similar skills for each archived posting without a salary."""
    return comparables.comparable_postings(*read_archive(spark, data_dir))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_postings")
