"""Model salary from posting features. Effects are multiplicative, so the model is linear in log salary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

from jobloom.cleaning.features import compute_role_medians
from jobloom.insights.pay import market_median
from jobloom.models.ridge import fit_ridge
from jobloom.operators.joins import join_lookup
from jobloom.rules import MAX_SALARY, MIN_SALARY, MIN_SKILL_POSTINGS
from jobloom.skills.postings import join_posting_columns
from jobloom.sources.tables import create_local_df
from jobloom.sources.workspace import checkpoint, measure

PAY_ATTRIBUTES = (
    "role_category",
    "seniority",
    "company_tier",
    "location",
    "remote_type",
)

_FEATURE_KEYS = ["kind", "value"]
# Smoothing prior: shrink an employer's effect as if it had this many more postings with zero residual.
_EMPLOYER_PRIOR = 8


def fit_feature_effects(
    postings: DataFrame, skills: DataFrame, min_postings: int = MIN_SKILL_POSTINGS
) -> DataFrame:
    """Return the log-salary ``weight`` and salaried ``job_count`` of each attribute value and frequent skill.

    A feature is keyed by ``kind`` and ``value``, with null as its own category. The kind ``base`` holds the intercept.
    """
    job_features = checkpoint(
        _extract_features(
            postings.dropna(subset="salary_midpoint"), skills, PAY_ATTRIBUTES
        )
    )
    feature_counts = job_features.groupBy(*_FEATURE_KEYS).agg(
        count("*").alias("job_count")
    )
    selected_features = feature_counts.filter(
        (col("kind") != "skill") | (col("job_count") >= min_postings)
    )
    features = measure(
        selected_features.withColumn("feature", xxhash64(*_FEATURE_KEYS))
    )
    fit = fit_ridge(
        join_lookup(job_features, features, _FEATURE_KEYS, nulls_equal=True)
        .groupBy("job_id")
        .agg(
            collect_set("feature").alias("features"),
            log(F.max("salary_midpoint")).alias("label"),
        )
    )
    effects = features.rows.join(fit.weights, "feature").drop("feature")
    intercept_df = create_local_df(
        postings.sparkSession, [("base", fit.intercept)], "kind string, weight double"
    )
    return effects.unionByName(intercept_df, allowMissingColumns=True)


def adjusted_skill_premium(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Return each skill's salary multiplier, controlling for ``PAY_ATTRIBUTES`` and the other skills."""
    effects = fit_feature_effects(postings, skills).filter("kind = 'skill'")
    return effects.select(
        col("value").alias("skill"), "job_count", exp("weight").alias("pay_factor")
    )


def train_salary_model(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Train the model and return it as a table of feature effects and each employer's smoothed mean residual.

    The number of employers grows with the data, so their effects are aggregated rather than fitted in the regression.
    """
    effects = checkpoint(fit_feature_effects(postings, skills))
    salaried = postings.dropna(subset="salary_midpoint")
    residual_sum = F.sum(log("salary_midpoint") - col("log_salary"))
    employer_effects = (
        _predict_log_salaries(effects, salaried, skills)
        .join(salaried.select("job_id", "company"), "job_id")
        .groupBy(col("company").alias("value"))
        .agg(
            count("*").alias("job_count"),
            (residual_sum / (count("*") + _EMPLOYER_PRIOR)).alias("weight"),
        )
    )
    return effects.unionByName(employer_effects.withColumn("kind", lit("company")))


def predict_salaries(
    model: DataFrame, postings: DataFrame, skills: DataFrame
) -> DataFrame:
    """Return each posting's stated salary and ``predicted_salary``. Features missing from the model are ignored."""
    clamped = least(greatest(exp("log_salary"), lit(MIN_SALARY)), lit(MAX_SALARY))
    return (
        _predict_log_salaries(model, postings, skills)
        .withColumn("predicted_salary", clamped)
        .drop("log_salary")
    )


def salary_errors(
    predictions: DataFrame, postings: DataFrame, training: DataFrame
) -> DataFrame:
    """Return the mean absolute error of the predictions and of the baseline (each role's training median)."""
    labelled = predictions.dropna(subset="salary_midpoint").join(
        postings.select("job_id", "role_category"), "job_id"
    )
    with_baseline = join_lookup(
        labelled, compute_role_medians(training), ["role_category"], "left"
    ).withColumn("guess", coalesce("role_median", market_median(training).scalar()))
    return with_baseline.agg(
        count("*").alias("judged_postings"),
        avg(F.abs(col("predicted_salary") - col("salary_midpoint"))).alias(
            "model_error"
        ),
        avg(F.abs(col("guess") - col("salary_midpoint"))).alias("baseline_error"),
    )


def _extract_features(
    postings: DataFrame, skills: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    attribute_features = postings.unpivot(
        ["job_id", "salary_midpoint"], list(attributes), *_FEATURE_KEYS
    )
    skill_features = join_posting_columns(skills, postings, "salary_midpoint")
    return attribute_features.union(
        skill_features.select("job_id", "salary_midpoint", lit("skill"), "skill")
    )


def _predict_log_salaries(
    model: DataFrame, postings: DataFrame, skills: DataFrame
) -> DataFrame:
    with_intercept = postings.withColumn("base", lit(None).cast("string"))
    job_features = _extract_features(
        with_intercept, skills, ("base", *PAY_ATTRIBUTES, "company")
    )
    weighted = join_lookup(
        job_features,
        model.select(*_FEATURE_KEYS, "weight"),
        _FEATURE_KEYS,
        nulls_equal=True,
    )
    return weighted.groupBy("job_id", "salary_midpoint").agg(
        F.sum("weight").alias("log_salary")
    )
