"""Small corpora and helpers for the LLM tests. All text is synthetic."""

import random
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jobloom.sources.tables import create_local_df, table_path
from tests.support import assert_same_rows, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "kept",
    "score",
    "text_key",
    "row_no",
    "secrets",
    "masked",
    "doc",
    "length",
    "a.b",
)

_SYLLABLES = {
    "en": ["th", "er", "on", "ing", "wh", "sh", "ea", "ly"],
    "de": ["sch", "ung", "keit", "ü", "ß", "pf", "ei", "zu"],
    "ru": ["ст", "ов", "ни", "ра", "ко", "щё", "ть", "вы"],
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, lang="en"):
    """Generate sentences of synthetic words, in which short words are the most frequent."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def documents(spark, rows):
    """Create a multi-partition documents DataFrame from texts or ``(doc_id, text[, lang, ...])`` tuples."""
    normalized_rows = [
        (i, row, "en") if isinstance(row, str | None) else (*row, "en")[:3]
        for i, row in enumerate(rows)
    ]
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in normalized_rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def read_document_rows(data_dir):
    table = pq.read_table(
        table_path(data_dir, "documents"), columns=["doc_id", "text", "lang"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def read_document_labels(data_dir, label_column):
    return {
        row["doc_id"]: row[label_column]
        for row in pq.read_table(table_path(data_dir, "labels")).to_pylist()
    }


def copy_with_modified_labels(
    data_dir, output_dir, table_name, label_column, transform, fold, folds
):
    """Copy the documents and labels tables, applying ``transform`` to the labels in one fold of one table."""
    for name in ("documents", "labels"):
        source_table = pq.read_table(table_path(data_dir, name))
        rows = source_table.to_pylist()
        for row in rows:
            if (
                name == table_name
                and zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
            ):
                row[label_column] = transform(row[label_column])
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            table_path(output_dir, name),
        )
    return str(output_dir)


def assert_matches_documents_sql(df, query, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(table_path(data_dir, "documents"))
        )
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(values(df), expected.fetchall())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "12 345 -- !!!",
    "\N{ZERO WIDTH NO-BREAK SPACE}Ünï\N{NO-BREAK SPACE}cöde 😀 İß\N{LINE SEPARATOR} 数字\x00 \x1f\x85 “quoted” it's",
    "x" * 30_000,
    "la " * 300,
    generate_text(1, 30_000),
]

# The edge-case texts, plus a duplicate row, an ID with two different texts, null IDs and null languages.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(2, 60)),
    (20, generate_text(2, 60)),
    (21, generate_text(3, 60), None),
    (21, generate_text(4, 60), None),
    (None, generate_text(5, 60)),
    (None, None, None),
    (-7, generate_text(6, 60)),
]
