"""Build one master record per vacancy from its sightings (raw rows) across job IDs, sources and company name variants.

Deduplication keeps only the first sighting, so it loses a salary that appears in a later one or skills listed only on
another job board. The master record preserves them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    max_by,
    sort_array,
    struct,
    when,
)

from jobloom.cleaning.salaries import clean_salaries
from jobloom.cleaning.skill_lists import SkillRules, parse_skills
from jobloom.cleaning.standardize import standardize
from jobloom.collection.cards import as_raw_postings
from jobloom.matching.clusters import company_name_clusters, duplicate_clusters
from jobloom.operators.joins import join_lookup
from jobloom.rules import SKILL_RULES
from jobloom.sources.workspace import stage

_LATEST_COLUMNS = (
    "job_id",
    "title",
    "company",
    "location",
    "role_category",
    "seniority",
    "remote_type",
    "salary_midpoint",
)


def standardize_sightings(raw: DataFrame, rules: SkillRules = SKILL_RULES) -> DataFrame:
    """Clean every raw row, canonicalize its company name and stage the result. Missing columns are treated as null."""
    conformed = as_raw_postings(raw, "seq")
    selected = conformed.select(
        "seq", *_LATEST_COLUMNS, "date_posted", "scraped_at", "skills", "source"
    )
    company_mapping = (
        company_name_clusters(selected)
        .filter("company != standard_company")
        .select("company", "standard_company")
    )
    cleaned = join_lookup(
        parse_skills(clean_salaries(standardize(selected)), rules),
        company_mapping,
        ["company"],
        "left",
    )
    canonicalized = cleaned.withColumn(
        "company", coalesce("standard_company", "company")
    )
    return stage(canonicalized.select(*selected.drop("skills").columns, "skills_list"))


def vacancy_members(sightings: DataFrame) -> DataFrame:
    """Map each sighting's ``seq`` to its ``vacancy_seq``, the minimum ``seq`` in its duplicate cluster."""
    return duplicate_clusters(sightings).select(
        "seq", col("cluster_seq").alias("vacancy_seq")
    )


def build_master_records(sightings: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate each vacancy's latest non-null values, first and last scrape times, and distinct skills and sources.

    All aggregates use partial aggregation before the shuffle, so a vacancy can have any number of sightings.
    """
    clustered = sightings.join(members.filter("seq != vacancy_seq"), "seq", "left")
    clustered = clustered.withColumn("vacancy_seq", coalesce("vacancy_seq", "seq"))
    summary = clustered.groupBy("vacancy_seq").agg(
        *map(_latest_non_null, _LATEST_COLUMNS),
        F.min("date_posted").alias("date_posted"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        count("*").alias("sightings"),
    )
    distinct_values = (
        clustered.withColumn("skill", explode_outer("skills_list"))
        .groupBy("vacancy_seq")
        .agg(
            sort_array(collect_set("skill")).alias("skills_list"),
            sort_array(collect_set("source")).alias("sources"),
            count_distinct("job_id").alias("job_ids"),
        )
    )
    return summary.join(distinct_values, "vacancy_seq").select(
        *summary.drop("sightings").columns,
        "skills_list",
        "sources",
        "sightings",
        "job_ids",
    )


def _latest_non_null(name: str) -> Column:
    """Return the column's latest non-null value. Rows with a null ``scraped_at`` count as the earliest."""
    return max_by(name, when(isnotnull(name), struct("scraped_at", "seq"))).alias(name)
