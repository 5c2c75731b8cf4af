"""Corpus pipeline: filter toxic documents, deduplicate, redact secrets, then tokenise and pack into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. All stages except the last preserve the columns of ``docs``. Null text is treated as empty, null or
duplicate ``doc_id`` values are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from jobloom.llm.corpus import read_documents, read_labels
from jobloom.llm.exact_dedup import drop_exact_duplicates
from jobloom.llm.packing import pack_documents
from jobloom.llm.secret_scan import redact_secrets
from jobloom.llm.simhash import drop_near_duplicates
from jobloom.llm.tokenizer import ByteLevelBpe
from jobloom.llm.toxicity import drop_toxic, train_toxicity
from jobloom.sources.workspace import drop_staged, stage


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the rows it flags."""
    return drop_toxic(
        docs, train_toxicity(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping one row with the smallest id per group."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates with SimHash, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret in the text with ``[SECRET]``. No rows are dropped."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence."""
    return pack_documents(docs, ByteLevelBpe()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet on shared storage."""
    docs = source_docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            drop_staged(previous_docs)
    return docs
