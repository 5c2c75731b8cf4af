"""Hard negative mining for contrastive training: rows with a different label that score almost as high as a positive.

Vectors are quantised, so scores are integers and ties are exact. Candidates are hash-partitioned into blocks and
anchors into batches, both of bounded size. Each task searches one block for one batch with the threshold algorithm, and
Spark merges the per-block top-k results. Positives are searched first, within the anchor's label, because they define
the score windows for the negative search. Heavily duplicated vectors, whose ties would prevent early termination, are
first reduced to the few copies that can appear in the results.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from jobloom.llm.arrays import list_sizes, counts_to_parent_indices, concat_ranges
from jobloom.llm.threshold_search import ScoreWindow, SortedLists
from jobloom.operators.joins import join_lookup
from jobloom.operators.ranking import first_per_key, top
from jobloom.session import get_shuffle_partitions
from jobloom.sources.workspace import drop_staged, measure, eager_shuffle_cleanup, stage

_LARGEST_SCORE = (1 << 63) - 1
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")

# Candidates are replicated for each batch of anchors. This caps the number of copies on disk at a time.
_BATCHES_PER_WAVE = 4


@dataclass(frozen=True)
class _SearchConfig:
    """Settings for a top-``k`` search: for positives by default, or for negatives given a percentage ``band``."""

    width: int
    kind: type
    k: int
    band: tuple[int, int] | None = None

    def windows(self, positives: list[dict] | None) -> dict[tuple, ScoreWindow]:
        """Return an anchor's score windows, keyed by the id and score of the corresponding positive."""
        if self.band is None:
            return {(None, None): ScoreWindow(self.k, -_LARGEST_SCORE, _LARGEST_SCORE)}
        min_pct, max_pct = self.band
        return {
            (vec_id, score): ScoreWindow(
                self.k, -(-min_pct * score // 100), max_pct * score // 100
            )
            for vec_id, score in map(dict.values, positives)
        }


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_cells: int = 1 << 19,
) -> DataFrame:
    """Mine triplets from a table of ``vec_id``, ``label`` and ``embedding`` for the rows matching ``is_anchor``.

    Each component x is quantised to ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then ascending id. An anchor's positives are the top ``positives`` other rows with
    the same label. For each positive, the result holds the top ``negatives`` rows with a different label whose score
    lies within ``band``, as a percentage of the positive's score. The band's upper bound excludes mislabelled
    positives. The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. ``block_cells``, the number of components per block or batch, affects
    only performance.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the first by label and vector. Short and empty vectors are zero-padded. A positive with a negative score
    has an empty band, empty input returns no rows, and other columns are read only by ``is_anchor``. Raises
    ``OverflowError`` if components are large enough for a score to overflow 64 bits.
    """
    if min(positives, negatives) < 1:
        raise ValueError("at least one positive and one negative must be asked for")
    rows = stage(
        _drop_excess_duplicates(
            _quantise_embeddings(embeddings, is_anchor, scale),
            max(positives, negatives),
        )
    )
    width, dtype = _matrix_layout(rows)
    rows_per_block = max(block_cells // width, 1)
    row_counts = {"blocks": F.count("*"), "batches": count_if("is_anchor")}
    grid_aggs = [
        ceil(count / rows_per_block).alias(name) for name, count in row_counts.items()
    ]

    label_stats = measure(
        rows.groupBy("label").agg(F.count("*").alias("count"), *grid_aggs), stage
    )
    label_scoped = join_lookup(
        rows, label_stats, ["label"], key_counts=label_stats.rows
    ).withColumn("scope", col("label"))
    anchors = label_scoped.filter("is_anchor").withColumn(
        "positives", lit(None).cast("int")
    )
    positive_hits = _find_top_hits(
        anchors, label_scoped, _SearchConfig(width, dtype, positives)
    )

    positive_lists = positive_hits.groupBy("anchor_id").agg(
        collect_list(struct("vec_id", "score")).alias("positives")
    )
    global_grid = {**rows.agg(*grid_aggs).first().asDict(), "scope": 0}
    candidates = rows.withColumns(
        {name: lit(value) for name, value in global_grid.items()}
    )
    anchors = candidates.filter("is_anchor").join(
        positive_lists.withColumnRenamed("anchor_id", "vec_id"), "vec_id"
    )
    triplets = _find_top_hits(
        anchors, candidates, _SearchConfig(width, dtype, negatives, band)
    )
    drop_staged(rows)
    return triplets.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda component: F.abs(component) < math.inf)
    rows = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & is_finite
    ).select(
        col("vec_id").cast("bigint"),
        "label",
        transform(components, lambda component: floor(scale * component)).alias(
            "vector"
        ),
        is_anchor.alias("is_anchor"),
    )
    return first_per_key(rows, ["vec_id"], "label", "vector", desc("is_anchor"))


def _drop_excess_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep all anchors, plus the first ``max_copies`` other rows by id for each label and vector.

    Duplicates tie on score, so later ones can never be hits.
    """
    keyed = rows.withColumn("anchor_id", when(col("is_anchor"), col("vec_id")))
    return top(keyed, max_copies, "vec_id", by=["anchor_id", "label", "vector"]).select(
        rows.columns
    )


def _matrix_layout(rows: DataFrame) -> tuple[int, type]:
    """Return the maximum vector length and the narrowest integer dtype that can hold any score."""
    abs_component = greatest(
        array_max("vector").cast("double"), -array_min("vector").cast("double")
    )
    width, max_abs = (
        stat or 1
        for stat in rows.agg(F.max(size("vector")), F.max(abs_component)).first()
    )
    for dtype in (np.int32, np.int64):
        if width * int(max_abs) ** 2 <= np.iinfo(dtype).max:
            return width, dtype
    raise OverflowError(
        "the scores may not fit 64 bits; normalise the vectors or lower the scale"
    )


def _find_top_hits(
    anchors: DataFrame, rows: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Return the ranked hits for each anchor's score windows among the rows in the same ``scope``.

    Both inputs carry the number of ``batches`` and ``blocks`` per scope. A cell is one (batch, block) pair.
    """
    batch, block = (
        pmod(xxhash64("vec_id"), col(count_col)).cast("int")
        for count_col in ("batches", "blocks")
    )

    def group_by_cell(df: DataFrame, *extra_cols: str) -> GroupedData:
        cell_keys = ("scope", "batch", "block")
        projected = df.select(
            [
                col(name).alias(name)
                for name in (*cell_keys, "vec_id", "label", "vector", *extra_cols)
            ]
        )
        # Cells are compute-heavy for their size, so repartition explicitly to stop AQE coalescing small partitions.
        return projected.repartition(
            get_shuffle_partitions(rows.sparkSession), *cell_keys
        ).groupBy(*cell_keys)

    def explode_range(start: int, end: Column) -> Column:
        return explode(sequence(lit(start), end.cast("int") - 1))

    def search_batch_range(start: int) -> DataFrame:
        end = least(lit(start + _BATCHES_PER_WAVE), col("batches"))
        queries = anchors.filter(batch.between(start, end - 1))
        queries = queries.withColumns(
            {"batch": batch, "block": explode_range(0, col("blocks"))}
        )
        candidates = rows.filter(end > start).withColumns(
            {"batch": explode_range(start, end), "block": block}
        )
        hits = (
            group_by_cell(queries, "positives")
            .cogroup(group_by_cell(candidates))
            .applyInArrow(
                lambda anchor_batch, candidate_block: _search_block(
                    anchor_batch, candidate_block, config
                ),
                ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
            )
        )
        return stage(
            top(
                hits, config.k, desc("score"), "vec_id", by=["anchor_id", "positive_id"]
            )
        )

    n_batches = rows.agg(F.max("batches")).first()[0] or 1
    with eager_shuffle_cleanup(rows.sparkSession):
        return reduce(
            DataFrame.union,
            map(search_batch_range, range(0, n_batches, _BATCHES_PER_WAVE)),
        )


def _search_block(batch: pa.Table, block: pa.Table, config: _SearchConfig) -> pa.Table:
    """Return the hits for one batch of anchors within one block of candidates."""
    ids = block["vec_id"].to_numpy()
    block_labels = pc.unique(block["label"])
    labels, anchor_labels = (
        pc.index_in(side["label"], block_labels).fill_null(-1).to_numpy()
        for side in (block, batch)
    )
    vectors, anchor_vectors = (
        _to_matrix(side, config.width, config.kind) for side in (block, batch)
    )
    index, hits = SortedLists(ids, vectors), []
    anchors = zip(
        batch["vec_id"].to_pylist(),
        anchor_labels,
        anchor_vectors,
        batch["positives"].to_pylist(),
    )
    for anchor_id, label, vector, positives in anchors:
        windows = config.windows(positives)
        index.search(
            vector,
            labels != label if config.band else ids != anchor_id,
            list(windows.values()),
        )
        for positive, window in windows.items():
            hits.extend(
                (anchor_id, *positive, vec_id, score) for score, vec_id in window.best
            )
    return pa.table(
        {
            name: pa.array([hit[i] for hit in hits], pa.int64())
            for i, name in enumerate(_HIT_COLUMNS)
        }
    )


def _to_matrix(rows: pa.Table, width: int, kind: type) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(rows), width), kind)
    matrix[counts_to_parent_indices(sizes), concat_ranges(0, sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
