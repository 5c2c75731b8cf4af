"""Jobs that train a model on postings before a split date, score the rest and report evaluation metrics."""

from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from jobloom.concurrency import run_concurrently
from jobloom.functions.dates import date_literal
from jobloom.models import salary
from jobloom.models.adoption import SkillRecommender, employer_skills
from jobloom.models.forecast import forecast_errors, hiring_forecast
from jobloom.models.titles import TitleClassifier
from jobloom.sources.files import write_json
from jobloom.sources.tables import create_local_df, write_table
from jobloom.sources.workspace import checkpoint

MODEL_FOLDER = "model"
PREDICTIONS_TABLE = "predictions"
QUALITY_FILE = "quality.json"


class ModelRun(NamedTuple):
    """The saved predictions and the test set metrics written alongside them."""

    predictions: DataFrame
    quality: dict[str, Any]


def run_salary_model(
    postings: DataFrame, skills: DataFrame, split_date: date, output_dir: str
) -> ModelRun:
    """Train and save a salary model, then use the saved model to score postings on or after ``split_date``."""
    train_df, test_df = _split(postings, split_date)
    if train_df.dropna(subset="salary_midpoint").isEmpty():
        test_df = test_df.filter(lit(False))
    model = write_table(
        salary.train_salary_model(train_df, skills), f"{output_dir}/{MODEL_FOLDER}"
    )
    predictions = _write_predictions(
        salary.predict_salaries(model, test_df, skills), output_dir
    )
    return _write_quality_report(
        predictions,
        salary.salary_errors(predictions, test_df, train_df).first().asDict(),
        output_dir,
    )


def run_role_classifier(
    postings: DataFrame, cards: DataFrame, split_date: date, output_dir: str
) -> ModelRun:
    """Train and save a role classifier, then use the saved model to label each title in the cards and the test set."""
    spark = postings.sparkSession
    train_df, test_df = _split(postings, split_date)
    classifier = TitleClassifier.train(train_df, "role_category")
    if classifier is None:
        labelled = create_local_df(
            spark, [], "title string, cards bigint, predicted string, confidence double"
        )
    else:
        classifier.save(f"{output_dir}/{MODEL_FOLDER}")
        title_rows = cards.select("title", lit(1).alias("cards")).union(
            test_df.select("title", lit(0))
        )
        titles = title_rows.groupBy("title").agg(F.sum("cards").alias("cards"))
        labelled = TitleClassifier.load(spark, f"{output_dir}/{MODEL_FOLDER}").predict(
            titles
        )
    predictions = _write_predictions(
        labelled.withColumnRenamed("predicted", "predicted_role"), output_dir
    )

    eval_df = (
        test_df.groupBy("title", "role_category").count().join(predictions, "title")
    )
    correct = F.sum(
        when(col("role_category") == col("predicted_role"), col("count")).otherwise(0)
    )
    metrics = eval_df.agg(
        F.sum("count").alias("held_out_postings"),
        (correct / F.sum("count")).alias("accuracy"),
    )
    return _write_quality_report(predictions, metrics.first().asDict(), output_dir)


def run_skill_recommendations(
    postings: DataFrame, skills: DataFrame, split_date: date, output_dir: str
) -> ModelRun:
    """Recommend skills to each employer and count hits: recommended skills it lists on or after ``split_date``."""
    train_df, test_df = _split(postings, split_date)
    model = SkillRecommender(employer_skills(train_df, skills))
    predictions = _write_predictions(model.recommend(), output_dir)
    actual_skills = checkpoint(employer_skills(test_df, skills))
    count_tasks = [
        df.join(actual_skills, ["company", "skill"]).count
        for df in (predictions, model.most_widespread())
    ]
    metrics = dict(
        zip(
            ("model_hits", "baseline_hits"),
            run_concurrently(postings.sparkSession, *count_tasks),
        )
    )
    return _write_quality_report(predictions, metrics, output_dir)


def run_hiring_forecast(
    postings: DataFrame, split_date: date, output_dir: str
) -> ModelRun:
    """Forecast posting counts per role for the two weeks starting at ``split_date``."""
    predictions = _write_predictions(hiring_forecast(postings, split_date), output_dir)
    return _write_quality_report(
        predictions, forecast_errors(predictions).first().asDict(), output_dir
    )


def _split(postings: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    is_train = col("date_posted") < date_literal(split_date)
    return postings.filter(is_train), postings.filter(~is_train)


def _write_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    return write_table(predictions, f"{output_dir}/{PREDICTIONS_TABLE}")


def _write_quality_report(
    predictions: DataFrame, metrics: dict[str, Any], output_dir: str
) -> ModelRun:
    write_json(predictions.sparkSession, f"{output_dir}/{QUALITY_FILE}", metrics)
    return ModelRun(predictions, metrics)
