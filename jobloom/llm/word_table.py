"""The broadcast part of the distinct-word table: lookup tables of a corpus's common words, each tokenized once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from jobloom.llm.arrays import (
    BATCH_BYTES,
    flat_map_texts,
    list_sizes,
    counts_to_offsets,
    make_text_udf,
    concat_ranges,
    iter_slices,
)
from jobloom.llm.corpus import text_or_empty
from jobloom.llm.tokenizer import ByteLevelBpe
from jobloom.llm.words import count_words, hash_strings
from jobloom.sources.workspace import stage

# Sentinel slot for words that are not in the table.
RARE_SLOT = 0

_BYTES_PER_ENTRY = 4


class WordSlotIndex:
    """Maps each word to its slot, which is its 1-based frequency rank."""

    def __init__(self, words: pa.Array):
        self._words = pa.concat_arrays([pa.array([""]), words])
        self._hashes = self._slots = None

    def of(self, words: pa.Array) -> np.ndarray:
        """Look up slots by hash. Matches are checked for equality, so a hash collision can only yield ``RARE_SLOT``."""
        if self._slots is None:
            self._hashes = np.concatenate(
                [hash_strings(self._words[chunk]) for chunk in iter_slices(self._words)]
            )
            self._slots = np.argsort(self._hashes, kind="stable").astype(np.int32)
            self._hashes.sort()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        slots = np.empty(len(words), np.int32)
        slots[order] = self._slots.take(
            self._hashes.searchsorted(hashes[order]), mode="clip"
        )
        return np.where(
            pc.equal(self._words.take(slots), words).to_numpy(zero_copy_only=False),
            slots,
            RARE_SLOT,
        )


class SlotTokenTable:
    """Maps slots to token ids."""

    def __init__(self, ids: pa.Array):
        self._offsets = counts_to_offsets(np.append(0, list_sizes(ids))).astype(
            np.int32
        )
        padded = np.append(ids.flatten().to_numpy(), np.int32(0))
        self._ids = padded.astype(np.min_scalar_type(padded.max()))

    def of(
        self, slots: np.ndarray, rare_ids: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots' flattened token ids and offsets. ``rare_ids`` has one list per ``RARE_SLOT``, in order."""
        starts = self._offsets[slots]
        sizes = self._offsets[slots + 1] - starts
        rare_indices = np.flatnonzero(slots == RARE_SLOT)
        sizes[rare_indices] = list_sizes(rare_ids)
        ids = self._ids.take(concat_ranges(starts, sizes), mode="clip").astype(np.int32)
        offsets = counts_to_offsets(sizes)
        ids[concat_ranges(offsets[rare_indices], sizes[rare_indices])] = (
            rare_ids.flatten().to_numpy()
        )
        return ids, offsets


def build_common_word_tables(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    *,
    sample_documents: int = 40_000,
    table_bytes: int = 16 << 20,
) -> tuple[WordSlotIndex, SlotTokenTable]:
    """Build slot and token id lookups for the most frequent words in a random sample, up to ``table_bytes`` in size.

    The sample only determines which words are looked up locally and which take the slow path; it never affects results.
    Any word frequent enough to be a hot key is almost certain to be included. Words that occur only once in the sample
    are excluded even if there is room: they double the table size, and few of them ever occur again.
    """
    sample = docs.select(text_or_empty()).sample(
        min(1.0, sample_documents / max(docs.count(), 1)), seed=0
    )

    def count_batch_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return count_words(batch["text"], lambda texts: tokenizer.split(texts)[0])

    partial_counts = flat_map_texts(
        sample, count_batch_words, "word string, count bigint", BATCH_BYTES
    )
    word_counts = stage(
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    common_words = word_counts.filter(
        col("count") > _find_count_cutoff(word_counts, table_bytes)
    )
    table = (
        with_token_ids(common_words, tokenizer)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return WordSlotIndex(
        table["word"].combine_chunks().cast(pa.string())
    ), SlotTokenTable(table["ids"].combine_chunks())


def with_token_ids(words: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``word``."""
    return words.withColumn(
        "ids", make_text_udf(tokenizer.encode_words, "array<int>")("word")
    )


def _find_count_cutoff(words: DataFrame, table_bytes: int) -> int:
    """Return the lowest cutoff such that all words with a higher count fit in ``table_bytes``.

    N word occurrences have fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect.
    """
    histogram = (
        words.groupBy("count")
        .agg(F.sum(octet_length("word") + _BYTES_PER_ENTRY))
        .collect()
    )
    for count, size in sorted(histogram, reverse=True):
        table_bytes -= size
        if table_bytes < 0:
            return count
    return 0
