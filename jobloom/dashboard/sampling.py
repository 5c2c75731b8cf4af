"""Stratified sampling that covers every filter combination while staying small enough for a browser."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from jobloom.operators.joins import join_on
from jobloom.operators.ranking import top
from jobloom.schemas import FACETS


def stratified_sample(
    postings: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` postings from each combination of facet values and add a sampling ``weight``.

    Rows are selected by a hash of ``job_id``, so selection is independent of other column values and of row order.
    """
    sample = top(
        postings, per_stratum, xxhash64("job_id", lit(seed)), "job_id", by=list(FACETS)
    ).drop("rank")
    stratum_sizes = postings.groupBy(*FACETS).agg(count("*").alias("stratum_postings"))
    weight = col("stratum_postings") / least("stratum_postings", lit(per_stratum))
    return join_on(sample, stratum_sizes, list(FACETS), nulls_equal=True).withColumn(
        "weight", weight
    )
