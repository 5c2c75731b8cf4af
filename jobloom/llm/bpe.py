"""BPE encoding via a lookup table of distinct words, and decoding via a join from token id to piece.

Texts are split into words and each distinct word is tokenised once. The lookup table has two parts. Common words,
which would be hot keys, are broadcast. Occurrences of all other words are shuffled by word, joined to their token ids
and collected in position order. Until then, each document is held as its *outline*: the varint-encoded slots (lookup
table indices) of its words, about a third of the size of the text.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from jobloom.llm.arrays import (
    binary_array,
    flat_map_texts,
    list_array,
    list_sizes,
    counts_to_offsets,
    make_text_udf,
    to_bytes_and_offsets,
)
from jobloom.llm.corpus import KEY_COLUMNS, KeyedTexts
from jobloom.llm.tokenizer import ByteLevelBpe
from jobloom.llm.word_table import (
    RARE_SLOT,
    SlotTokenTable,
    WordSlotIndex,
    build_common_word_tables,
    with_token_ids,
)
from jobloom.sources.workspace import drop_staged, eager_shuffle_cleanup, stage

_SLICE_BYTES = 2 << 20


def encode(docs: DataFrame, tokenizer: ByteLevelBpe, **table_options: int) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, identical to tokenising the full text without adding special tokens.

    Null or empty text yields an empty list. Duplicate rows and rows with a null ``doc_id`` are preserved.
    ``table_options`` are passed to ``build_common_word_tables`` and affect only performance.
    """
    texts = KeyedTexts(docs)
    with eager_shuffle_cleanup(docs.sparkSession):
        slots, slot_ids = build_common_word_tables(docs, tokenizer, **table_options)
        occurrences = _encode_rare_words(texts.rows.drop("doc_id"), tokenizer, slots)
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids = occurrences.groupBy(*texts.key).agg(ordered_ids.alias("rare_ids"))

    encode_slots_udf = make_text_udf(
        partial(_encode_slot_varints, tokenizer=tokenizer, slots=slots),
        "binary",
        _SLICE_BYTES,
    )
    slot_varints_df = texts.rows.select(
        "doc_id", *KEY_COLUMNS, encode_slots_udf("text").alias("outline")
    )
    # Sort-merge join even with few rare words: a broadcast would chain two Python workers per task, both holding memory.
    joined_df = texts.attach(slot_varints_df, rare_ids.hint("merge"), "left")
    expand_slots_udf = make_text_udf(
        partial(_expand_slots_to_token_ids, slot_ids=slot_ids), "array<int>"
    )
    return joined_df.select(
        "doc_id", expand_slots_udf("outline", "rare_ids").alias("ids")
    )


def decode(encoded_df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens. Other columns are preserved.

    The vocabulary is bounded by the size of the tokenizer file, so it is broadcast and joined map-side, batch by batch.
    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD, matching the
    tokenizer's own decoder.
    """
    decode_udf = make_text_udf(
        partial(_decode_token_ids, pieces=tokenizer.pieces()), "string"
    )
    return encoded_df.withColumn("text", decode_udf("ids")).drop("ids")


def encode_in_place(
    texts: pa.Array,
    tokenizer: ByteLevelBpe,
    slots: WordSlotIndex,
    slot_ids: SlotTokenTable,
) -> pa.Array:
    """Encode texts within a task, tokenising rare words locally. Avoids a shuffle at the cost of some repeated work."""
    words, offsets, word_slots = _look_up_word_slots(texts, tokenizer, slots)
    ids, id_offsets = slot_ids.of(
        word_slots, tokenizer.encode_words(words.filter(word_slots == RARE_SLOT))
    )
    return list_array(ids, id_offsets[offsets])


def _encode_rare_words(
    texts: DataFrame, tokenizer: ByteLevelBpe, slots: WordSlotIndex
) -> DataFrame:
    """Return the ``position`` and token ``ids`` of each rare word occurrence, via a join to the distinct rare words."""
    schema = "doc bigint, variant bigint, position int, word string"
    rare_words_df = stage(
        flat_map_texts(
            texts,
            partial(_extract_rare_words, tokenizer=tokenizer, slots=slots),
            schema,
            _SLICE_BYTES,
        )
    )
    lookup_df = stage(
        with_token_ids(rare_words_df.select("word").distinct(), tokenizer)
    )
    encoded_df = stage(rare_words_df.join(lookup_df, "word").drop("word"))
    drop_staged(rare_words_df)
    drop_staged(lookup_df)
    return encoded_df


def _look_up_word_slots(
    texts: pa.Array, tokenizer: ByteLevelBpe, slots: WordSlotIndex
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split the texts and return the flattened words, the per-text offsets and each word's slot."""
    words, offsets = tokenizer.split(texts)
    dict_encoded = words.dictionary_encode()
    return (
        words,
        offsets,
        slots.of(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()],
    )


def _extract_rare_words(
    batch: pa.RecordBatch, tokenizer: ByteLevelBpe, slots: WordSlotIndex
) -> pa.RecordBatch:
    words, offsets, word_slots = _look_up_word_slots(batch["text"], tokenizer, slots)
    rare_indices = np.flatnonzero(word_slots == RARE_SLOT)
    doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
    keys = {name: batch[name].take(doc_indices) for name in KEY_COLUMNS}
    return pa.record_batch(
        {
            **keys,
            "position": (rare_indices - offsets[doc_indices]).astype(np.int32),
            "word": words.take(rare_indices),
        }
    )


def _encode_slot_varints(
    texts: pa.Array, tokenizer: ByteLevelBpe, slots: WordSlotIndex
) -> pa.Array:
    """Encode each text's slots as LEB128 varints: seven bits per byte, lowest first, with a high continuation bit."""
    _, offsets, remaining = _look_up_word_slots(texts, tokenizer, slots)
    byte_offsets = counts_to_offsets(
        1 + sum((remaining >= 1 << bits).view(np.int8) for bits in range(7, 32, 7))
    )
    packed = np.empty(byte_offsets[-1], np.uint8)
    write_positions = byte_offsets[:-1]
    while len(remaining):
        pending = np.flatnonzero(remaining > 127)
        packed[write_positions] = remaining & 127
        packed[write_positions[pending]] |= 128
        remaining, write_positions = (
            remaining[pending] >> 7,
            write_positions[pending] + 1,
        )
    return binary_array(packed, byte_offsets[offsets])


def _expand_slots_to_token_ids(
    outlines: pa.Array, rare_ids: pa.Array, slot_ids: SlotTokenTable
) -> pa.Array:
    packed, byte_offsets = to_bytes_and_offsets(outlines)
    varint_ends = np.flatnonzero(packed < 128)
    word_slots = packed[varint_ends].astype(np.int32)
    pending = np.arange(len(varint_ends))
    lookback = 1
    while len(pending := pending[packed[varint_ends[pending] - lookback] > 127]):
        word_slots[pending] = (
            word_slots[pending] << 7 | packed[varint_ends[pending] - lookback] & 127
        )
        lookback += 1
    ids, id_offsets = slot_ids.of(word_slots, rare_ids.flatten())
    return list_array(ids, id_offsets[varint_ends.searchsorted(byte_offsets)])


def _decode_token_ids(ids: pa.Array, pieces: pa.RecordBatch) -> pa.Array:
    piece_indices = pc.index_in(ids.flatten(), pieces["id"])
    data, offsets = to_bytes_and_offsets(pieces["piece"].take(piece_indices))
    byte_strings = binary_array(
        data, offsets[counts_to_offsets(list_sizes(ids))]
    ).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )
