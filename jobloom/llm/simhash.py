"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from jobloom.llm.arrays import (
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    make_text_udf,
    concat_ranges,
)
from jobloom.llm.corpus import (
    select_retained_documents,
    seniority,
    text_key,
    text_or_empty,
    with_row_numbers,
)
from jobloom.llm.gray_index import find_hamming_edges
from jobloom.llm.words import split_words
from jobloom.operators.components import connected_components
from jobloom.operators.joins import join_lookup
from jobloom.sources.workspace import measure, stage

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 32_768,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns, per input row: ``doc_id``; ``fingerprint``, as defined by ``simhash``; ``component_id``, the component's
    smallest id; ``kept``; and ``text_key``. Fingerprints are deduplicated before indexing, so exact duplicates add no
    indexing cost. ``block_size`` limits how much a task indexes at once and does not affect the result.

    Null and blank texts have fingerprint zero and are linked like any other. Exactly one row per component is kept,
    even if several share its smallest id; a row with a null id is kept only if every id in its component is null.
    """
    fingerprints_df = with_row_numbers(
        docs.select(
            "doc_id", text_key(), simhash(text_or_empty(), shingle_words).alias("code")
        )
    )
    distinct_codes = measure(
        fingerprints_df.groupBy("code").agg(
            F.min(seniority()).alias("keeper"), count("*").alias("count")
        ),
        stage,
    )
    components_df = connected_components(
        find_hamming_edges(distinct_codes, max_distance, block_size)
    ).toDF("code", "root")
    duplicates_df = join_lookup(
        distinct_codes.rows, components_df, ["code"], "left"
    ).filter("root IS NOT NULL OR count > 1")
    clustered_df = stage(duplicates_df.withColumn("root", coalesce("root", "code")))
    canonical_df = clustered_df.groupBy("root").agg(F.min("keeper").alias("keeper"))
    canonical_by_code_df = join_lookup(
        clustered_df.select("code", "root"), canonical_df, ["root"]
    ).drop("root")
    canonical_row = coalesce("keeper", seniority())
    return join_lookup(
        fingerprints_df, canonical_by_code_df, ["code"], "left", key_counts=clustered_df
    ).select(
        "doc_id",
        col("code").alias("fingerprint"),
        canonical_row["doc_id"].alias("component_id"),
        (canonical_row["row_no"] == col("row_no")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each component, with all its columns."""
    return select_retained_documents(docs, find_near_duplicates(docs, **options))


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its shingles' XXH64 hashes (seed 42).

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words joined
    by a single space, and duplicates count. A shorter text is one shingle; a text with no words has fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, size=shingle_words), "bigint")(
        text
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    joined_bytes = (
        pc.binary_join(list_array(words.strings(), words.offsets[[0, -1]]), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    byte_offsets = counts_to_offsets(words.ends - words.starts + 1)
    shingle_counts = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    text_indices = counts_to_parent_indices(shingle_counts)
    starts = byte_offsets[first_words]
    ends = byte_offsets[first_words + np.minimum(word_counts, size)[text_indices]] - 1
    shingles = map(
        joined_bytes.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )
    # Building a histogram per byte and converting it to bit counts is much cheaper than counting 64 bits per hash.
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
