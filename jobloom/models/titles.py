"""Predict a posting's role, or any other label, from its title alone."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    get,
    lit,
    min_by,
    regexp_extract_all,
    struct,
)

from jobloom.concurrency import run_concurrently
from jobloom.functions.text import squash, string_array
from jobloom.sources.tables import write_table
from jobloom.sources.workspace import checkpoint

_NGRAM_LENGTH = 4
_NUM_HASHED_FEATURES = 1 << 14


@dataclass(frozen=True)
class TitleClassifier:
    """Predict the most frequent training label for known titles, falling back to naive Bayes for unseen ones.

    Scraped cards change the case of titles and concatenate words, so both paths normalise titles to lowercase without
    whitespace, and naive Bayes uses character 4-grams.
    """

    known: DataFrame
    bayes: PipelineModel

    @classmethod
    def train(cls, postings: DataFrame, label_col: str) -> "TitleClassifier | None":
        """Train on ``label_col`` using counts per distinct title. Return None if no posting is labelled."""
        examples = postings.select(
            squash("title").alias("letters"), col(label_col).alias("label")
        ).dropna()
        counts = checkpoint(examples.groupBy("letters", "label").count())
        if counts.isEmpty():
            return None
        known_titles = counts.groupBy("letters").agg(
            min_by("label", struct(-col("count"), "label")).alias("known_label"),
            (F.max("count") / (F.sum("count") + 1)).alias("known_share"),
        )
        stages = [
            StringIndexer(
                inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="grams",
                outputCol="features",
                numFeatures=_NUM_HASHED_FEATURES,
                binary=True,
            ),
            NaiveBayes(labelCol="label_no", weightCol="count", smoothing=0.1),
        ]
        return cls(
            known_titles,
            Pipeline(stages=stages).fit(counts.withColumn("grams", _char_ngrams())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TitleClassifier":
        return cls(
            spark.read.parquet(f"{path}/known_titles"),
            PipelineModel.load(f"{path}/naive_bayes"),
        )

    def save(self, path: str) -> None:
        run_concurrently(
            self.known.sparkSession,
            lambda: write_table(self.known, f"{path}/known_titles"),
            lambda: self.bayes.write().overwrite().save(f"{path}/naive_bayes"),
        )

    def predict(self, titles: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence`` columns to a DataFrame with one row per ``title``."""
        scored = self.bayes.transform(
            titles.withColumn("letters", squash("title")).withColumn(
                "grams", _char_ngrams()
            )
        )
        bayes_label = get(
            string_array(self.bayes.stages[0].labels), col("prediction").cast("int")
        )
        return scored.join(self.known, "letters", "left").select(
            *titles.columns,
            coalesce("known_label", bayes_label).alias("predicted"),
            coalesce("known_share", array_max(vector_to_array("probability"))).alias(
                "confidence"
            ),
        )


def _char_ngrams() -> Column:
    padded = concat(lit(" "), "letters", lit(" "))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"), 1)
