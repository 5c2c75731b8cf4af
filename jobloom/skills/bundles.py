"""Level-wise frequent itemset mining (Apriori) over job skills.

Jobs with identical skill lists are grouped. At each level, their staged frequent itemsets are extended with the
remaining skills and aggregated map-side, so only counts are shuffled. FP-growth would instead build a tree of all
jobs that share a skill in a single task's memory.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, count, posexplode, size

from jobloom.operators.joins import join_lookup
from jobloom.rules import MIN_SKILL_POSTINGS
from jobloom.skills.network import get_frequent_skills, build_skill_lists
from jobloom.sources.workspace import drop_staged, measure, stage


def frequent_skill_sets(
    skills: DataFrame, min_jobs: int = MIN_SKILL_POSTINGS, support_divisor: int = 200
) -> DataFrame:
    """Return all sets of two or more skills with at least ``min_jobs`` jobs and support >= ``1 / support_divisor``."""
    total_jobs = skills.select("job_id").distinct().count()
    min_count = max(min_jobs, -(-total_jobs // support_divisor))
    baskets = (
        build_skill_lists(skills, get_frequent_skills(skills, min_count))
        .groupBy("items")
        .agg(count("*").alias("jobs"))
    )

    # Each row of ``prefixes`` has a frequent itemset, the skills after it in a basket, and that basket's job count.
    prefixes = stage(
        _extend_itemsets(baskets.withColumn("skills", array().cast("array<string>")))
    )
    levels = []
    while True:
        candidates = _extend_itemsets(prefixes)
        counts = candidates.groupBy("skills").agg(F.sum("jobs").alias("count"))
        levels.append(measure(counts.filter(col("count") >= min_count), stage))
        if not levels[-1].count:
            break
        extendable = candidates.filter(size("items") > 0)
        previous_prefixes = prefixes
        prefixes = stage(join_lookup(extendable, levels[-1], ["skills"], "left_semi"))
        drop_staged(previous_prefixes)

    return reduce(DataFrame.union, [level.rows for level in levels]).select(
        "skills",
        size("skills").alias("set_size"),
        col("count").alias("job_count"),
        (col("count") / total_jobs).alias("support"),
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Emit one row per element of ``items``, appending it to ``skills`` and keeping only the items after it."""
    exploded = prefixes.select("*", posexplode("items").alias("position", "skill"))
    suffix = F.slice("items", col("position") + 2, size("items"))
    return exploded.select(
        array_append("skills", col("skill")).alias("skills"),
        suffix.alias("items"),
        "jobs",
    )
