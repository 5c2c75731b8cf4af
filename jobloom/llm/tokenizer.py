"""A byte-level BPE tokenizer wrapper that splits text at boundaries that do not change its tokenization."""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from jobloom.llm.arrays import binary_array, to_bytes_and_offsets
from jobloom.llm.words import build_byte_class_table, classify_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_SPACE, _LETTER, _STOP, _OTHER, _NON_ASCII = range(5)
_WORD_BATCH_SIZE = 4096


class ByteLevelBpe:
    """Wraps a ``tokenizers`` file. It is read once and serialised with the tasks, so executors need no local copy."""

    def __init__(self, path: str | None = None):
        """Read the file at ``path``, defaulting to ``DEFAULT_TOKENIZER_FILE`` in the ``TOKENIZER_DIR`` directory."""
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        self._loaded = None
        config = json.loads(self._definition)
        if not _splits_on_word_boundaries(config):
            raise ValueError(
                "only byte-level BPE with the standard word pattern and no normaliser is supported"
            )
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        punctuation = "".join(
            char for char in ".,;:!?" if char not in added_token_chars
        )
        chars_by_class = {
            _SPACE: string.whitespace,
            _LETTER: string.ascii_letters,
            _STOP: punctuation,
        }
        self._classes = build_byte_class_table(chars_by_class, _OTHER, _NON_ASCII)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts losslessly into words, and return the words and each text's offset into them.

        No token crosses from a non-whitespace character into whitespace, or from a letter into punctuation, and the
        tokenizer's regex has no lookbehind. Concatenating the words' tokens therefore gives the tokens of the text.
        """
        data, text_offsets = to_bytes_and_offsets(texts)
        byte_classes = classify_bytes(data, self._classes)
        prev_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((next_class == _SPACE) & (prev_class != _SPACE)) | (
            (next_class == _STOP) & (prev_class == _LETTER)
        )
        # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3. Skipping a boundary is always safe.
        ambiguous_offsets = (
            np.flatnonzero((next_class == _SPACE) & (prev_class == _NON_ASCII)) + 1
        )
        is_boundary[ambiguous_offsets] = (
            data[ambiguous_offsets - 2] != 0xC2
        ) & ~np.isin(data[ambiguous_offsets - 3], (0xE1, 0xE2, 0xE3))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, without adding special tokens, truncating or padding."""
        if self._loaded is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        batches = (
            words[start : start + _WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        )
        token_ids = [
            encoding.ids
            for batch in batches
            for encoding in self._loaded.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    def pieces(self) -> pa.RecordBatch:
        """Return each token ``id`` with its UTF-8 bytes as ``piece``, which may be a partial character."""
        # The vocabulary maps printable Latin-1 bytes (except space) to themselves, and the rest to code points from 256.
        printable_bytes = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        remapped_bytes = [byte for byte in range(256) if byte not in printable_bytes]
        char_to_byte = {chr(byte): byte for byte in printable_bytes} | {
            chr(256 + n): byte for n, byte in enumerate(remapped_bytes)
        }
        vocab = Tokenizer.from_str(self._definition).get_vocab(with_added_tokens=True)
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in vocab
        ]
        return pa.record_batch(
            {"id": pa.array(vocab.values(), pa.int32()), "piece": pieces}
        )


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    crosses_word_boundary = [
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    ]
    return (
        config["normalizer"] is None
        and (model.get("type"), model.get("dropout")) == ("BPE", None)
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(crosses_word_boundary)
    )
