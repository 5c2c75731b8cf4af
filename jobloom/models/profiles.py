"""Cluster postings into job profiles by their required skills, regardless of stated role."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
)

from jobloom.operators.joins import join_lookup
from jobloom.operators.ranking import top
from jobloom.rules import MIN_SKILL_POSTINGS
from jobloom.skills.network import get_frequent_skills, build_skill_lists
from jobloom.sources.tables import create_local_df
from jobloom.sources.workspace import checkpoint


class SkillProfiles:
    """K-means clustering of jobs as binary vectors of the skills that appear in at least ``min_jobs`` jobs.

    Training hashes the skills into ``dimensions`` features, so centroid size is independent of vocabulary size.
    Means and distances are then computed exactly, as DataFrames, over the unhashed skills.
    """

    def __init__(
        self,
        skills: DataFrame,
        k: int = 8,
        min_jobs: int = MIN_SKILL_POSTINGS,
        seed: int = 1,
        dimensions: int = 65_536,
    ):
        frequent_skills = get_frequent_skills(skills, min_jobs)
        jobs = checkpoint(build_skill_lists(skills, frequent_skills))
        if frequent_skills.count:
            vectors = HashingTF(
                inputCol="items", outputCol="features", numFeatures=dimensions
            ).transform(jobs)
            model = KMeans(
                k=k, seed=seed, maxIter=30, tol=0.005, predictionCol="cluster"
            ).fit(vectors)
            self._jobs = checkpoint(model.transform(vectors).drop("features"))
        else:
            self._jobs = create_local_df(
                skills.sparkSession,
                [],
                "job_id string, items array<string>, cluster int",
            )

        # K-means reassigns jobs after its last centroid update, so recompute the means from the final assignments.
        cluster_sizes = self._jobs.groupBy("cluster").agg(count("*").alias("jobs"))
        skill_counts = (
            self._mentions()
            .groupBy("cluster", "skill")
            .count()
            .join(cluster_sizes, "cluster")
        )
        self._means = checkpoint(
            skill_counts.withColumn("share", col("count") / col("jobs"))
        )

    def assignments(self) -> DataFrame:
        """Return each job's ``cluster`` and its ``squared_distance`` from the cluster mean."""
        dot_products = (
            join_lookup(
                self._mentions(),
                self._means.select("cluster", "skill", "share"),
                ["cluster", "skill"],
            )
            .groupBy("job_id", "cluster")
            .agg(
                count("*").cast("int").alias("skill_count"),
                F.sum("share").alias("overlap"),
            )
        )
        squared_norms = self._means.groupBy("cluster").agg(
            F.sum(col("share") ** 2).alias("norm")
        )
        distance = greatest(
            col("skill_count") - 2 * col("overlap") + col("norm"), lit(0.0)
        )
        return join_lookup(dot_products, squared_norms, ["cluster"]).select(
            "job_id", "skill_count", "cluster", distance.alias("squared_distance")
        )

    def summary(self, top_n: int = 10) -> DataFrame:
        """Return each cluster's number of ``jobs`` and its ``leading_skills``, with the share of jobs listing each."""
        return (
            top(self._means, top_n, desc("count"), "skill", by=["cluster"])
            .groupBy("cluster", "jobs")
            .agg(
                sort_array(collect_list(struct("rank", "skill", "share"))).alias(
                    "leading_skills"
                )
            )
        )

    def _mentions(self) -> DataFrame:
        return self._jobs.select("job_id", "cluster", explode("items").alias("skill"))
