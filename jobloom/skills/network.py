"""The skill co-occurrence network. A job is a distinct ``job_id`` in the skills table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
)

from jobloom.operators.cooccurrence import count_cooccurrences
from jobloom.operators.joins import join_lookup
from jobloom.rules import MIN_SKILL_POSTINGS
from jobloom.sources.workspace import SizedTable, measure


def get_frequent_skills(skills: DataFrame, min_jobs: int) -> SizedTable:
    """Return the skills listed by at least ``min_jobs`` jobs, with their job ``count``."""
    return measure(skills.groupBy("skill").count().filter(col("count") >= min_jobs))


def build_skill_lists(skills: DataFrame, frequent_skills: SizedTable) -> DataFrame:
    """Collect each job's frequent skills into a sorted ``items`` array, omitting jobs that have none."""
    job_skills = join_lookup(
        skills.select("job_id", "skill"), frequent_skills, ["skill"], "left_semi"
    )
    return job_skills.groupBy("job_id").agg(
        sort_array(collect_set("skill")).alias("items")
    )


def build_skill_edges(
    skills: DataFrame, min_shared: int = MIN_SKILL_POSTINGS
) -> DataFrame:
    """Return pairs ``skill_a`` < ``skill_b`` that co-occur in at least ``min_shared`` jobs, with ``shared_jobs``."""
    return _count_cooccurrences(
        skills, get_frequent_skills(skills, min_shared), min_shared
    )


def skill_pair_network(
    skills: DataFrame, min_shared: int = MIN_SKILL_POSTINGS
) -> DataFrame:
    """Return the co-occurrence edges with each skill's job count and the pair's lift and Jaccard index."""
    frequent_skills = get_frequent_skills(skills, min_shared)
    pairs = _count_cooccurrences(skills, frequent_skills, min_shared)
    for side in ("a", "b"):
        pairs = pairs.join(
            frequent_skills.hinted(
                frequent_skills.rows.toDF(f"skill_{side}", f"jobs_{side}")
            ),
            f"skill_{side}",
        )
    shared_jobs, jobs_a, jobs_b = (
        col(name).cast("double") for name in ("shared_jobs", "jobs_a", "jobs_b")
    )
    return pairs.select(
        "skill_a",
        "skill_b",
        "shared_jobs",
        "jobs_a",
        "jobs_b",
        (shared_jobs * job_count(skills) / (jobs_a * jobs_b)).alias("lift"),
        (shared_jobs / (jobs_a + jobs_b - shared_jobs)).alias("jaccard"),
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed rows of ``node``, ``neighbour`` and ``weight``."""
    endpoints = [("skill_a", "skill_b"), ("skill_b", "skill_a")]
    directions = array(
        [
            struct(col(src).alias("node"), col(dst).alias("neighbour"))
            for src, dst in endpoints
        ]
    )
    return edges.select(inline(directions), col("shared_jobs").alias("weight"))


def job_count(skills: DataFrame) -> Column:
    """Return the number of distinct jobs as a scalar subquery."""
    return skills.select(count_distinct("job_id")).scalar()


def _count_cooccurrences(
    skills: DataFrame, frequent_skills: SizedTable, min_shared: int
) -> DataFrame:
    """Count the jobs per skill pair. Infrequent skills cannot reach ``min_shared``, so they are pruned first."""
    pairs = count_cooccurrences(
        build_skill_lists(skills, frequent_skills).withColumn("weight", lit(1))
    )
    return pairs.filter(col("weight") >= min_shared).toDF(
        "skill_a", "skill_b", "shared_jobs"
    )
