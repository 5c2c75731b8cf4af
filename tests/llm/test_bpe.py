import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import queries
from jobloom.llm.bpe import decode, encode
from jobloom.llm.tokenizer import ByteLevelBpe
from jobloom.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, values

TEXT_FRAGMENTS = [
    *"aZé1 \n\t.,!'s\x1c\x85\xa0  　数😀à",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=3
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, library_tokenizer, texts
):
    words, offsets = tokenizer.split(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        per_word_ids = [
            token
            for word in words[start:end].to_pylist()
            for token in library_tokenizer.encode(word).ids
        ]
        assert per_word_ids == library_tokenizer.encode(text).ids


def test_query_matches_library_tokenizer(spark, small_dir, library_tokenizer):
    expected = []
    for doc_id, text, _ in read_document_rows(small_dir):
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        )
    assert_same_rows(values(queries.bpe_round_trip(spark, small_dir)), expected)


@pytest.mark.parametrize("table_bytes", [0, 2000, 1 << 20])
def test_encodes_edge_case_rows_for_any_common_word_table_size(
    odd_docs, tokenizer, library_tokenizer, table_bytes
):
    expected = [
        (row[0], library_tokenizer.encode(row[1] or "").ids) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        values(encode(odd_docs, tokenizer, table_bytes=table_bytes)), expected
    )


def test_round_trip_with_many_distinct_words_and_special_tokens(spark, tokenizer):
    rows = [
        (0, " ".join(map(str, range(20_000)))),
        (1, "a <|endoftext|>b"),
        (2, generate_text(0, 90_000)),
        (3, "end"),
    ]
    assert values(decode(encode(documents(spark, rows), tokenizer), tokenizer)) == rows


def test_decoding_arbitrary_ids_matches_library_tokenizer(
    spark, tokenizer, library_tokenizer
):
    rng = random.Random(0)
    id_lists = [
        [],
        [50_256, 99_999, 13],
        *([rng.randrange(300) for _ in range(20)] for _ in range(100)),
    ]
    encoded_df = create_local_df(
        spark, [*enumerate(id_lists), (None, None)], "position bigint, ids array<int>"
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert values(decode(encoded_df, tokenizer)) == [(None, ""), *enumerate(expected)]


def test_empty_input(no_docs, tokenizer):
    assert decode(encode(no_docs, tokenizer), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
