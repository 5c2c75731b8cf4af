"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Each text is split at content-defined boundaries, and each chunk gets an id that is checked for hash collisions. Two
texts are equal if and only if their manifests (ordered lists of chunk ids) are equal. Text is shuffled only once, as
distinct chunks of bounded size; later stages shuffle only ids.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    decode,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from jobloom.llm.corpus import (
    select_retained_documents,
    seniority,
    collapse_whitespace,
    text_key,
    text_or_empty,
    with_row_numbers,
)
from jobloom.operators.joins import join_lookup
from jobloom.sources.workspace import measure, stage

# A chunk may end after bytes whose least significant bits match this pattern, about once every 256 bytes. A dot is a
# wildcard: the window is wide so that it spans several characters in any script.
_BOUNDARY_BITS = "1..0..1..1..0..0..1..0"


def find_exact_duplicates(
    docs: DataFrame,
    *,
    min_chunk_bytes: int = 1024,
    max_chunk_bytes: int = 8192,
    chunk_hash: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns, per input row: ``doc_id``; ``keep_id``, the group's smallest id; ``group_size``; ``kept``;
    ``text_sha256`` of the normalised text; and ``text_key``. The chunk sizes and hash function affect only performance.

    Null and empty texts form one group. Duplicate rows all count towards ``group_size``, and exactly one row per group
    is kept even if several share the smallest id. A row with a null id is kept only if all ids in its group are null.
    """
    normalised_df = docs.select(
        "doc_id",
        text_key(),
        collapse_whitespace(text_or_empty()).cast("binary").alias("bytes"),
    )
    chunks = content_defined_chunks(col("bytes"), min_chunk_bytes, max_chunk_bytes)
    chunked_df = with_row_numbers(
        normalised_df.select(
            "doc_id",
            "text_key",
            sha2("bytes", 256).alias("text_sha256"),
            chunks.alias("chunks"),
        )
    )
    manifests_df = stage(_build_chunk_manifests(chunked_df, chunk_hash))
    groups_df = manifests_df.groupBy("recipe").agg(
        F.min(seniority()).alias("keeper"), count("*").alias("count")
    )
    duplicate_groups = measure(groups_df.filter("count > 1"), stage)
    canonical_row = coalesce("keeper", seniority())
    return join_lookup(
        manifests_df,
        duplicate_groups,
        ["recipe"],
        "left",
        key_counts=duplicate_groups.rows,
    ).select(
        "doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (canonical_row["row_no"] == col("row_no")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each group, with all columns and the original text."""
    return select_retained_documents(docs, find_exact_duplicates(docs))


def content_defined_chunks(data: Column, min_bytes: int, max_bytes: int) -> Column:
    """Split binary data losslessly into chunks, each a string with one Latin-1 character per byte.

    A chunk ends at the first boundary pattern after ``min_bytes``, or at ``max_bytes`` if there is none.
    """
    max_scan_bytes = max_bytes - min_bytes - len(_BOUNDARY_BITS)
    if min_bytes < 1 or max_scan_bytes < 0:
        raise ValueError(
            f"chunks need a positive least size and a largest size {len(_BOUNDARY_BITS)} bytes above it"
        )
    bytes_by_low_bit = {
        bit: "".join(rf"\x{byte:02x}" for byte in range(int(bit), 256, 2))
        for bit in "01"
    }
    boundary_pattern = "".join(
        f"[{bytes_by_low_bit[bit]}]" if bit in bytes_by_low_bit else "."
        for bit in _BOUNDARY_BITS
    )
    chunk_pattern = rf"(?s).{{1,{min_bytes}}}+(?:.{{0,{max_scan_bytes}}}?{boundary_pattern}|.{{0,{max_bytes - min_bytes}}}+)"
    return regexp_extract_all(decode(data, "ISO-8859-1"), lit(chunk_pattern), 0)


def _build_chunk_manifests(
    chunked_df: DataFrame, chunk_hash: Callable[[Column], Column]
) -> DataFrame:
    """Replace each row's ``chunks`` with its manifest, the ordered list of chunk ids, in the ``recipe`` column."""
    group_keys = [name for name in chunked_df.columns if name != "chunks"]
    chunks_df = chunked_df.select(
        *group_keys, posexplode_outer("chunks").alias("position", "chunk")
    ).fillna({"chunk": ""})
    chunk_ids_df = _with_collision_ordinals(
        chunks_df.withColumn("hash", chunk_hash(col("chunk")))
    )
    sorted_entries = sort_array(collect_list(struct("position", "hash", "ordinal")))
    manifest = transform(sorted_entries, lambda entry: entry.dropFields("position"))
    return chunk_ids_df.groupBy(*group_keys).agg(manifest.alias("recipe"))


def _with_collision_ordinals(chunks_df: DataFrame) -> DataFrame:
    """Add an ``ordinal`` that numbers the distinct chunks sharing a ``hash``, so the pair is a collision-free chunk id.

    Chunks are deduplicated by content, map-side first, so a passage shared by millions of documents causes no skew.
    """
    distinct_df = chunks_df.select("hash", "chunk").distinct()
    colliding_hashes = measure(
        distinct_df.groupBy("hash").count().filter("count > 1").select("hash"), stage
    )
    if not colliding_hashes.count:
        return chunks_df.withColumn("ordinal", lit(1))
    collisions_df = join_lookup(
        chunks_df.select("hash", "chunk"), colliding_hashes, ["hash"]
    ).distinct()
    ordinals_df = collisions_df.withColumn(
        "ordinal", row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    )
    return join_lookup(chunks_df, ordinals_df, ["hash", "chunk"], "left").fillna(
        {"ordinal": 1}
    )
