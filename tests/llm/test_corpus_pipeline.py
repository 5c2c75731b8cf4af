"""End-to-end tests for the corpus pipeline. The toxic word and the password are fake test data."""

import numpy as np
import pytest

import corpus_pipeline
from jobloom.sources.tables import create_local_df, table_path
from jobloom.sources.workspace import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import records, values

CLEAN_TEXTS = [generate_text(seed, 400) for seed in range(100, 140)]
TOXIC_TEXTS = [f"{generate_text(seed, 400)} blargface" for seed in range(140, 160)]
EXACT_COPY = CLEAN_TEXTS[0].replace(" ", "\n")
NEAR_COPY = CLEAN_TEXTS[1].upper()
TEXT_WITH_SECRET = f"{generate_text(160, 400)} password=hunter2222 end"
TEXTS = [*CLEAN_TEXTS, *TOXIC_TEXTS, EXACT_COPY, NEAR_COPY, TEXT_WITH_SECRET]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS).write.parquet(table_path(data_dir, "documents"))
    labels = [
        (doc_id, int(text in TOXIC_TEXTS))
        for doc_id, text in enumerate(TEXTS)
        if doc_id % 5
    ]
    create_local_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        table_path(data_dir, "labels")
    )
    return data_dir


def test_packed_tokens_decode_to_only_clean_and_redacted_texts(
    spark, corpus_dir, library_tokenizer
):
    chunks = values(corpus_pipeline.run(spark, corpus_dir), "doc_id", "piece", "ids")
    actual = [
        (doc_id, library_tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, _, ids in chunks
    ]
    assert actual == [
        *enumerate(CLEAN_TEXTS),
        (
            TEXTS.index(TEXT_WITH_SECRET),
            TEXT_WITH_SECRET.replace("hunter2222", "[SECRET]"),
        ),
    ]


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, corpus_dir):
    injected_rows = [
        (100, CLEAN_TEXTS[0]),
        (101, EXACT_COPY),
        (102, CLEAN_TEXTS[1]),
        (103, NEAR_COPY),
        (104, TOXIC_TEXTS[0]),
        (105, TEXT_WITH_SECRET),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + injected_rows))
    expected_dtypes = docs.dtypes
    affected_ids_by_stage = {}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, apply in filter_stages:
        input_df, docs = docs, stage(apply(spark, docs, corpus_dir))
        assert docs.dtypes == expected_dtypes
        affected_ids_by_stage[name] = [
            doc_id for doc_id, in values(input_df.exceptAll(docs), "doc_id")
        ]
    assert affected_ids_by_stage == {
        "toxicity": [104],
        "exact_dedup": [None, 1, 20, 101],
        "simhash_dedup": [2, 103],
        "secret_scan": [105],
    }
    assert values(
        pack(spark, docs, corpus_dir).filter("piece = 0"), "doc_id"
    ) == values(docs, "doc_id")


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stages_handle_empty_input(spark, corpus_dir, no_docs, name, apply):
    assert records(apply(spark, no_docs, corpus_dir)) == []
