"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobloom.llm.arrays import (
    binary_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    to_bytes_and_offsets,
    iter_slices,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def build_byte_class_table(
    chars_by_class: dict[int, str], other_ascii: int, non_ascii: int
) -> bytes:
    """Build a ``classify_bytes`` table that maps the listed ASCII characters to their class and others to a default."""
    class_by_byte = {
        ord(char): class_id
        for class_id, chars in chars_by_class.items()
        for char in chars
    }
    return bytes(
        class_by_byte.get(byte, other_ascii if byte < 128 else non_ascii)
        for byte in range(256)
    )


# Byte class tables for splitting: a word is a run of bytes with the same non-zero class.
NON_WHITESPACE = build_byte_class_table(
    {0: string.whitespace}, other_ascii=1, non_ascii=1
)
LETTERS = build_byte_class_table({1: string.ascii_letters}, other_ascii=0, non_ascii=1)
TERMS = build_byte_class_table(
    {1: string.ascii_letters + string.digits}, other_ascii=0, non_ascii=1
)
TERMS_AND_PUNCTUATION = build_byte_class_table(
    {0: string.whitespace, 1: string.ascii_letters + string.digits},
    other_ascii=2,
    non_ascii=1,
)


class Words(NamedTuple):
    """The words of a batch of texts, stored as spans of their UTF-8 bytes.

    Text ``i`` covers bytes ``bounds[i]:bounds[i + 1]`` and words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return counts_to_parent_indices(self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        words_and_gaps = binary_array(
            self.data,
            np.append(np.column_stack((self.starts, self.ends)), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).view(
            pa.string()
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts() - size + 1, 0))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    return _split(*to_bytes_and_offsets(texts), NON_WHITESPACE)


def split_lowercased(texts: pa.Array, class_table: bytes) -> Words:
    """Lowercase texts and split them into words, treating typographic quotes, dashes and spaces as whitespace."""
    data, bounds = to_bytes_and_offsets(pc.utf8_lower(texts))
    data = data.copy()
    # In UTF-8, Latin-1 symbols start with C2 and the General Punctuation block with E2 80.
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    punct_starts = e2_starts[data[e2_starts + 1] == 0x80]
    data[
        np.concatenate(
            (c2_starts, c2_starts + 1, punct_starts, punct_starts + 1, punct_starts + 2)
        )
    ] = ord(" ")
    return _split(data, bounds, class_table)


def count_words(
    texts: pa.Array, split: Callable[[pa.Array], pa.Array]
) -> pa.RecordBatch:
    """Return each distinct ``word`` that ``split`` finds in the texts, with its ``count``."""
    word_counts = pc.value_counts(
        pa.chunked_array([split(texts[chunk]) for chunk in iter_slices(texts)])
    )
    return pa.record_batch(word_counts.flatten(), ["word", "count"])


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in a small ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8).reshape(
        data.shape
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= factor
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span, reading them in 8-byte blocks."""
    block_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = mix64(
        block_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    block_sizes = np.minimum(
        np.repeat(sizes[long_spans], tail_block_counts) - block_offsets, 8
    )
    tail_blocks = (
        block_view[np.repeat(starts[long_spans], tail_block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[block_sizes]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(block_offsets)),
        counts_to_offsets(tail_block_counts)[:-1],
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string, consistently with ``Words.hashes``."""
    data, offsets = to_bytes_and_offsets(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, size):
        combined *= _GOLDEN
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def _split(data: np.ndarray, bounds: np.ndarray, class_table: bytes) -> Words:
    byte_classes = classify_bytes(data, class_table)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[bounds] = True
    in_word = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))
