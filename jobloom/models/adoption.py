"""Recommend the skills an employer is likely to require next, using item-based collaborative filtering.

Each company with a skill contributes a total weight of 1, split evenly across its other skills. The *lead* from one
skill to another measures how far their weighted co-occurrence exceeds what the target's popularity predicts. An excess
within one standard error is treated as noise, so a lead needs at least two companies, regardless of their size, and the
model stays sparse. A skill's score is its popularity plus the leads from the company's existing skills.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    sqrt,
)

from jobloom.models.lead_sums import top_skills_by_lead
from jobloom.operators.cooccurrence import count_cooccurrences
from jobloom.operators.joins import join_lookup
from jobloom.operators.ranking import top
from jobloom.skills.postings import join_posting_columns
from jobloom.skills.vocabulary import encode_skill_sets, build_skill_vocabulary
from jobloom.sources.workspace import checkpoint, measure

# Smoothing prior: shrink a skill's leads as if this many more companies had it and followed overall popularity.
_PRIOR_COMPANIES = 10


def employer_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return the distinct ``company`` and ``skill`` pairs across all postings."""
    return (
        join_posting_columns(skills, postings, "company")
        .select("company", "skill")
        .distinct()
    )


class SkillRecommender:
    """Recommend ``k`` skills to each company in ``employer_skills``, excluding those it already has."""

    def __init__(self, company_skills: DataFrame, k: int = 5):
        company_skills = checkpoint(company_skills)
        vocabulary = build_skill_vocabulary(company_skills)
        skill_counts = company_skills.groupBy("skill").agg(count("*").alias("holders"))
        popularity = col("holders") / max(company_skills.count(), 1)
        self._skills = measure(
            vocabulary.rows.join(skill_counts, "skill").withColumn(
                "popularity", popularity
            )
        )
        self._companies = checkpoint(
            encode_skill_sets(company_skills, vocabulary, "company")
        )
        self._k = k

    def recommend(self, lead_weight: float = 8.0) -> DataFrame:
        """Return recommendations as ``company``, ``rank``, ``skill`` and ``score``, ranked by descending score."""
        lead_candidates = top_skills_by_lead(
            self._companies, self._leads(), lead_weight, self._k
        )
        # If a popular skill's lead was pruned above, ``k`` other skills outrank it with or without that lead.
        candidates = lead_candidates.union(self._widespread_offers()).repartition(
            "company"
        )
        return self._best(
            candidates.groupBy("company", "code").agg(F.sum("lead").alias("lead"))
        )

    def most_widespread(self) -> DataFrame:
        """Return the popularity baseline: the most common skills that each company lacks."""
        return self._best(self._widespread_offers())

    def _leads(self) -> DataFrame:
        """Return the ``strength`` of each lead from ``source`` to ``code``: its normalised excess co-occurrence."""
        baskets = self._companies.filter("size > 1").selectExpr(
            "codes AS items", "1 / (size - 1) AS weight"
        )
        pairs = count_cooccurrences(
            baskets, F.sum(col("weight") * col("weight")).alias("variance")
        )
        edges = pairs.selectExpr(
            "stack(2, first, second, second, first) AS (source, code)",
            "weight",
            "variance",
        )
        sources = self._skills.rows.select(
            col("code").alias("source"), col("holders").alias("voters")
        )
        enriched = join_lookup(
            join_lookup(edges, sources, ["source"]), self._skills, ["code"]
        )
        expected = col("voters") * col("popularity")
        excess = col("weight") - expected - sqrt("variance")
        strength = excess / (col("voters") + _PRIOR_COMPANIES)
        return enriched.filter(excess > 0).select(
            "source", "code", strength.alias("strength"), "popularity"
        )

    def _widespread_offers(self) -> DataFrame:
        """Return the ``k`` most popular skills each company lacks. No other skill without a lead can score higher."""
        missing_codes = array_except(sequence(lit(0), size("codes") + self._k), "codes")
        code = explode(F.slice(missing_codes, 1, self._k))
        return self._companies.select(
            "company", code.alias("code"), lit(0.0).alias("lead")
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        scored = join_lookup(candidates, self._skills, ["code"]).withColumn(
            "score", col("popularity") + col("lead")
        )
        top_k = top(scored, self._k, desc("score"), "code", by=["company"])
        return top_k.select("company", "rank", "skill", "score")
