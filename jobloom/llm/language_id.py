"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text. The number of phrases
times the logarithm of the reference's length estimates the bits needed to encode the text in that language, and the
language with the lowest cost is predicted.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, octet_length, struct, when

from jobloom.llm.arrays import (
    BATCH_BYTES,
    list_array,
    counts_to_parent_indices,
    make_text_udf,
    concat_ranges,
    to_bytes_and_offsets,
    iter_slices,
    struct_array,
)
from jobloom.llm.corpus import text_key, text_or_empty
from jobloom.llm.suffix_automaton import (
    PADDING,
    Automaton,
    build_automaton,
    count_phrases,
)
from jobloom.llm.words import LETTERS, split_lowercased
from jobloom.operators.joins import join_lookup
from jobloom.sources.workspace import measure, stage

UNDETERMINED = "und"

# Texts are split into fixed-size chunks so that parsing can be vectorised. A phrase may span any number of chunks.
_CHUNK_BYTES = 512
_SIGN_BIT = -1 << 63
_AUTOMATON_SIZE_FACTOR = 36


class LanguageReference(NamedTuple):
    automaton: Automaton
    size: int


def train_language_references(
    labelled: DataFrame,
    *,
    reference_bytes: int = 65_536,
    sample_texts: int = 1000,
    model_bytes: int = 512 << 20,
) -> dict[str, LanguageReference]:
    """Build a suffix automaton for each ``lang`` from a bounded sample of its ``text``.

    The sample has at most ``sample_texts`` distinct texts and ``reference_bytes`` bytes, which bounds a language's
    automaton at 36 times that size. Texts are sampled by hash, short ones first so that no single text dominates. Rows
    with a null language or no letters are ignored, and texts are deduplicated.

    All automata are sent to every task. If there are so many languages that they might exceed ``model_bytes``, for
    example when ``lang`` holds free text, a ``ValueError`` is raised before any is built.
    """
    valid_rows = (
        labelled.select(col("lang").cast("string"), text_or_empty())
        .filter("lang IS NOT NULL")
        .filter(_has_letter())
    )
    rows = valid_rows.select("lang", text_key(), "text")
    sample_keys = measure(
        _sample_training_texts(rows, reference_bytes, sample_texts), stage
    )
    n_languages = sample_keys.rows.select("lang").distinct().count()
    if n_languages * reference_bytes * _AUTOMATON_SIZE_FACTOR > model_bytes:
        raise ValueError(
            f"{n_languages} languages may not fit model_bytes; raise it or lower reference_bytes"
        )
    sample = join_lookup(rows, sample_keys, ["lang", "text_key"]).distinct()

    def build_reference(texts: pa.Table) -> pa.Table:
        reference = _normalise_texts(texts.sort_by("rank")["text"].combine_chunks())[0][
            :reference_bytes
        ].tobytes()
        edges = {
            name: [values]
            for name, values in build_automaton(reference)._asdict().items()
        }
        return pa.table({"lang": texts["lang"][:1], "size": [len(reference)], **edges})

    schema = "lang string, size bigint, sources array<int>, letters array<int>, targets array<int>"
    automata = (
        sample.groupBy("lang")
        .applyInArrow(build_reference, schema)
        .toArrow()
        .sort_by("lang")
    )
    return {
        lang.as_py(): LanguageReference(
            Automaton(*(field.values.to_numpy() for field in edges)), size.as_py()
        )
        for lang, size, *edges in zip(*automata.columns)
    }


def identify_languages(
    docs: DataFrame, references: Mapping[str, LanguageReference]
) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's softmax weight, from 0 to 1: each extra phrase that a language needs over the
    best one divides its weight by e. Ties go to the first language. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if ``references`` is empty.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    prediction = undetermined
    if references:
        predict_udf = make_text_udf(
            partial(_predict_languages, references=dict(references)),
            "lang_pred string, score double",
            BATCH_BYTES,
        )
        prediction = when(_has_letter(), predict_udf("text")).otherwise(undetermined)
    return (
        docs.select("doc_id", text_or_empty())
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def _sample_training_texts(
    rows: DataFrame, reference_bytes: int, sample_texts: int
) -> DataFrame:
    """Return ``lang``, ``text_key`` and ``rank`` for each language's first texts, ordered by length bucket and hash.

    Texts are first counted in hash bands, each twice as wide as the previous one. Only the bands needed to fill the
    sample are ranked, so each language's task receives about twice the sample size, regardless of the number of rows
    and partitions.
    """

    def take_within_budget(df: DataFrame, *order_cols: str) -> DataFrame:
        window = Window.partitionBy("lang").orderBy(*order_cols)
        running_totals = df.withColumns(
            {"rank": F.sum("texts").over(window), "end": F.sum("size").over(window)}
        )
        preceding_texts = col("rank") - col("texts")
        preceding_bytes = col("end") - col("size")
        return running_totals.filter(
            (preceding_texts < sample_texts) & (preceding_bytes < reference_bytes)
        )

    text_sizes = rows.select(
        "lang", "text_key", octet_length("text").cast("bigint").alias("size")
    ).distinct()
    length_bucket = floor(col("size") * 32 / reference_bytes)
    hash_bits = length(F.bin(col("text_key").bitwiseXOR(_SIGN_BIT)))
    banded = stage(
        text_sizes.withColumns(
            {"band": 64 * length_bucket + hash_bits, "texts": lit(1)}
        )
    )
    band_totals = banded.groupBy("lang", "band").agg(
        F.sum("texts").alias("texts"), F.sum("size").alias("size")
    )
    candidates = join_lookup(
        banded,
        take_within_budget(band_totals, "band").select("lang", "band"),
        ["lang", "band"],
        "left_semi",
    )
    return take_within_budget(candidates, "band", "text_key").select(
        "lang", "text_key", "rank"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lower-case words separated by single spaces, returning their bytes and offsets.

    Digits and punctuation are dropped because they carry little information about the language.
    """
    tokenised = (
        split_lowercased(texts[row_slice], LETTERS) for row_slice in iter_slices(texts)
    )
    return to_bytes_and_offsets(
        pa.concat_arrays(
            [pc.binary_join(list_array(w.strings(), w.offsets), " ") for w in tokenised]
        )
    )


def _predict_languages(
    texts: pa.Array, references: dict[str, LanguageReference]
) -> pa.Array:
    data, offsets = _normalise_texts(texts)
    chunk_counts = -(-np.diff(offsets) // _CHUNK_BYTES)
    text_indices = counts_to_parent_indices(chunk_counts)
    starts = offsets[text_indices] + _CHUNK_BYTES * concat_ranges(0, chunk_counts)
    padded = np.append(data, np.full(_CHUNK_BYTES, PADDING, np.uint8))
    chunks = np.lib.stride_tricks.sliding_window_view(padded, _CHUNK_BYTES)[starts]
    chunks[np.arange(_CHUNK_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]] = (
        PADDING
    )
    columns = np.ascontiguousarray(chunks.T)
    is_continuation = starts > offsets[text_indices]

    automata, sizes = zip(*references.values())
    phrase_counts = [
        np.bincount(
            text_indices, count_phrases(automaton, columns, is_continuation), len(texts)
        )
        for automaton in automata
    ]
    # Each phrase is encoded as either a position in the reference or one of 256 literal bytes.
    bits_per_phrase = np.log2(np.add(sizes, 256))
    costs = np.column_stack(phrase_counts) * (bits_per_phrase / bits_per_phrase.max())
    weights = np.exp(costs.min(axis=1, keepdims=True) - costs)
    return struct_array(
        lang_pred=pa.array(list(references)).take(costs.argmin(axis=1)),
        score=1 / weights.sum(1),
    )
