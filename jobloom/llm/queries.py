"""Named queries that run each operator with its production settings on a directory's full ``documents`` table.

Texts, ids and spans are reported as digests, so results are cheap to compare across runs or systems.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from jobloom.llm.bpe import decode, encode
from jobloom.llm.corpus import in_fold, read_documents, read_labels, collapse_whitespace
from jobloom.llm.exact_dedup import find_exact_duplicates
from jobloom.llm.language_id import identify_languages, train_language_references
from jobloom.llm.lm_scoring import score_corpus
from jobloom.llm.packing import chunk_documents, assign_chunks_to_sequences
from jobloom.llm.quality import evaluate_quality
from jobloom.llm.secret_scan import PATTERNS, RANDOM_KIND, scan_secrets
from jobloom.llm.sharding import assign_shards
from jobloom.llm.simhash import find_near_duplicates
from jobloom.llm.substring_dedup import remove_duplicate_substrings
from jobloom.llm.tokenizer import ByteLevelBpe
from jobloom.llm.toxicity import score_toxicity, train_toxicity


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier passages of 20+ words; return each document's word counts and a digest of what remains."""
    normalized_text = trim(collapse_whitespace(col("text")))
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    return score_corpus(read_documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions_df = identify_languages(
        docs, train_language_references(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its comma-separated token ids and its decoded text."""
    tokenizer = ByteLevelBpe()
    encoded_df = encode(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        "ids",
    )
    return (
        decode(encoded_df, tokenizer)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language's histograms, and ``kept`` flag."""
    return evaluate_quality(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those spans, and all spans including random strings."""

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(items, ",")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and retained document of each document's exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_key")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks_df = chunk_documents(read_documents(spark, data_dir), ByteLevelBpe())
    return assign_chunks_to_sequences(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a fifth of the documents are ``held_out`` to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard.

    ``law`` names the quantity being balanced. Adding a shard shifts every shard boundary, so ``grown_shard`` is null.
    """
    sharded_df = assign_shards(read_documents(spark, data_dir), 8)
    return sharded_df.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    ).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
