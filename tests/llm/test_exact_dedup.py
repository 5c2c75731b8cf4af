import hashlib
import re

import pytest
from pyspark.sql.functions import col, length

from jobloom.llm import queries, sql
from jobloom.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.brute_force import group_by
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_matches_documents_sql,
    documents,
    generate_text,
    read_document_rows,
)
from tests.support import assert_same_rows, low_size_thresholds, values


def brute_force_dedup(rows):
    expected = []
    for text, group in group_by(
        rows, lambda row: re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")
    ).items():
        ids = sorted(
            (row[0] for row in group), key=lambda doc_id: (doc_id is None, doc_id or 0)
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return expected


def compute_chunks(spark, texts):
    chunks_col = content_defined_chunks(col("text").cast("binary"), 64, 1024)
    return [
        row[1] for row in values(documents(spark, texts).select("doc_id", chunks_col))
    ]


def test_query_matches_sql_and_brute_force(spark, medium_dir):
    result_df = queries.exact_dedup(spark, medium_dir)
    assert_matches_documents_sql(result_df, sql.EXACT_DEDUP, medium_dir)
    assert_same_rows(
        values(result_df), brute_force_dedup(read_document_rows(medium_dir))
    )


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        values(find_exact_duplicates(odd_docs).drop("text_key")),
        brute_force_dedup(EDGE_CASE_ROWS),
    )


def test_chunks_are_compared_by_bytes_under_hash_collisions_and_skew(spark):
    text = generate_text(0, 40)
    variants = [
        text.replace(" ", "\t \n"),
        f" {text}",
        text.upper(),
        text.replace(" ", "\N{NO-BREAK SPACE}", 1),
    ]
    rows = list(
        enumerate(
            [
                *[text] * 50,
                *variants,
                text[:-1],
                "a" * 30 + "b" * 30,
                "b" * 30 + "a" * 30,
                None,
                "",
            ]
        )
    )
    with low_size_thresholds(spark):
        result_df = find_exact_duplicates(
            documents(spark, rows),
            min_chunk_bytes=2,
            max_chunk_bytes=30,
            chunk_hash=length,
        )
        assert_same_rows(values(result_df.drop("text_key")), brute_force_dedup(rows))


def test_chunks_respect_size_bounds_and_concatenate_to_original_text(spark):
    for text, chunks in zip(
        EDGE_CASE_TEXTS[1:], compute_chunks(spark, EDGE_CASE_TEXTS[1:]), strict=True
    ):
        assert "".join(chunks).encode("latin-1") == text.encode()
        assert all(len(chunk) <= 1024 for chunk in chunks) and all(
            len(chunk) >= 64 for chunk in chunks[:-1]
        )


@pytest.mark.parametrize("lang", ["en", "ru"])
def test_insertion_changes_only_nearby_chunks(spark, lang):
    text = generate_text(0, 8000, lang)
    before, after = compute_chunks(spark, [text, f"Inserted {text}"])
    assert len(set(before) & set(after)) >= 0.8 * len(before) > 10


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "a  b"),
        (2, "a  b"),
        (2, "other"),
        (None, "a b"),
        (None, "alone"),
        (None, "alone"),
    ]
    assert values(drop_exact_duplicates(documents(spark, rows)), "doc_id", "text") == [
        (None, "alone"),
        (2, "a  b"),
        (2, "other"),
    ]


def test_empty_input(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
