"""Cluster duplicate postings and company name variants using connected components.

Rows that share a key are linked to one representative instead of pairwise, so the edge count is linear in the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    min_by,
    nullif,
    regexp_replace,
    struct,
)

from jobloom.functions.text import tidy, words
from jobloom.matching.listings import standardize_listings
from jobloom.operators.components import connected_components
from jobloom.operators.edits import with_edit_patterns
from jobloom.operators.joins import join_lookup
from jobloom.schemas import LISTING_COLUMNS
from jobloom.sources.workspace import checkpoint, stage

# Legal entity suffixes, ignored when comparing company names.
LEGAL_SUFFIXES = ("inc", "llc", "ltd")


def duplicate_clusters(raw: DataFrame) -> DataFrame:
    """Cluster rows by shared job ID or listing, and return each row with its cluster's minimum ``seq`` and size."""
    sightings = standardize_listings(raw, "seq", "job_id")
    node_id = coalesce(concat(lit("id "), "job_id"), concat(lit("row "), "seq"))
    nodes = stage(sightings.select("seq", node_id.alias("node"), *LISTING_COLUMNS))

    shared_listings = (
        nodes.dropna()
        .groupBy(*LISTING_COLUMNS)
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub != last")
        .drop("last")
    )
    components = connected_components(
        join_lookup(nodes, shared_listings, LISTING_COLUMNS).select("node", "hub")
    )
    labeled_nodes = join_lookup(
        nodes.select("seq", "node"), components, ["node"], "left"
    )
    members = checkpoint(
        labeled_nodes.select("seq", coalesce("root", "node").alias("cluster"))
    )

    clusters = members.groupBy("cluster").agg(
        F.min("seq").alias("first"), count("*").alias("size")
    )
    return join_lookup(
        members, clusters.filter("size > 1"), ["cluster"], "left"
    ).select(
        "seq",
        coalesce("first", "seq").alias("cluster_seq"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def company_name_clusters(raw: DataFrame, min_typo_length: int = 8) -> DataFrame:
    """Map each company name to its most frequent variant.

    Names are variants if their normalized forms are equal, or are at least ``min_typo_length`` long and one edit apart.
    """
    name_counts = (
        raw.groupBy(tidy("company").alias("company"))
        .agg(count("*").alias("postings"))
        .dropna()
    )
    names = checkpoint(
        name_counts.withColumn("node", _normalize_company_name(col("company")))
    )

    long_names = (
        names.select("node").filter(length("node") >= min_typo_length).distinct()
    )
    edges = with_edit_patterns(long_names, "node").select(
        "node", F.min("node").over(Window.partitionBy("pattern"))
    )
    # A name without letters or digits normalizes to "". Fall back to the name, which cannot equal a normalized one.
    cluster_id = coalesce("root", nullif("node", lit("")), "company")
    members = join_lookup(
        names, connected_components(edges), ["node"], "left"
    ).withColumn("cluster", cluster_id)

    clusters = members.groupBy("cluster").agg(
        min_by("company", struct(-col("postings"), "company")).alias(
            "standard_company"
        ),
        count("*").alias("cluster_names"),
    )
    return join_lookup(members, clusters, ["cluster"]).drop("node", "root", "cluster")


def _normalize_company_name(company: Column) -> Column:
    """Lowercase a name, keep only letters and digits, and strip a trailing legal suffix unless it is the only word."""
    joined_words = array_join(words(company), " ")
    return regexp_replace(joined_words, rf" (?:(?:{'|'.join(LEGAL_SUFFIXES)})\z)?", "")
