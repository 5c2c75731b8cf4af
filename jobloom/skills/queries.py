"""Entry points that run the skill analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.skills import bundles, communities, network, postings, spellings, walks
from jobloom.sources.tables import read_table


def skill_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank skills by the growth in their share of postings."""
    return postings.skill_growth_ranking(
        read_table(spark, data_dir, "archive_postings"), _skills(spark, data_dir)
    )


def skill_pair_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequently co-occurring skill pairs, with their lift and Jaccard index."""
    return network.skill_pair_network(_skills(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of skills that are listed together."""
    return bundles.frequent_skill_sets(_skills(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's PageRank centrality in the co-occurrence network."""
    return walks.skill_centrality(network.build_skill_edges(_skills(spark, data_dir)))


def skill_hops_from_llm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest learning path from the AI and LLM skills to every skill reachable over high-lift edges."""
    return walks.compute_skill_hops(_skills(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related skills in the co-occurrence network."""
    return communities.skill_communities(
        network.build_skill_edges(_skills(spark, data_dir))
    )


def suggest_skill_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for rare spellings that are within one edit of a much more frequent skill."""
    return spellings.suggest_skill_aliases(
        _skills(spark, data_dir), read_table(spark, data_dir, "skill_rules")
    )


def skills_from_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known skills that are mentioned in a raw posting's description but missing from its skill list."""
    raw_postings = read_table(spark, data_dir, "raw_postings", spread=True)
    return spellings.skills_from_descriptions(
        raw_postings, read_table(spark, data_dir, "skill_rules")
    )


def _skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_skills")
