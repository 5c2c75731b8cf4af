"""Integer encoding of skills, used to represent the skills of a job or an employer as a compact set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, sort_array

from jobloom.operators.joins import join_lookup
from jobloom.operators.timeline import numbered
from jobloom.sources.workspace import SizedTable, measure


def build_skill_vocabulary(skills: DataFrame, min_rows: int = 1) -> SizedTable:
    """Assign a zero-based ``code`` to each ``skill`` with at least ``min_rows`` rows.

    Codes are assigned by descending frequency, with ties broken in code-point order.
    """
    counts = (
        skills.groupBy("skill")
        .count()
        .filter(col("count") >= min_rows)
        .withColumn("rarity", -col("count"))
    )
    return measure(
        numbered(counts, ["rarity", "skill"], "code").select(
            "skill", col("code").cast("int")
        )
    )


def encode_skill_sets(
    skills: DataFrame, vocabulary: SizedTable, key_col: str
) -> DataFrame:
    """Return, per ``key_col`` value, the skill set's ``size`` and its in-vocabulary ``codes``, rarest first."""
    encoded = join_lookup(
        skills.select(key_col, "skill"), vocabulary, ["skill"], "left"
    )
    codes = sort_array(collect_set("code"), asc=False)
    return encoded.groupBy(key_col).agg(codes.alias("codes"), count("*").alias("size"))
