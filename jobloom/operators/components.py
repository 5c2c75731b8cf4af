"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from jobloom.operators.joins import join_lookup
from jobloom.session import get_max_group_rows
from jobloom.shipping import register_pickle_by_value
from jobloom.sources.workspace import SizedTable, drop_staged, measure, stage

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another in a two-column edge list to the ``root`` of its component.

    Each iteration contracts every node into the member of its neighbourhood with the lowest hash. This removes a
    constant fraction of the nodes regardless of graph shape, so even long chains need only O(log n) iterations.
    Once the remaining edges fit in a single task, they are resolved with union-find.
    """
    graph = _deduplicate_edges(edges.toDF("a", "b"))
    contractions: list[SizedTable] = []
    while graph.count > get_max_group_rows(edges.sparkSession):
        contractions.append(
            measure(_find_min_neighbours(graph.rows, seed=len(contractions)))
        )
        relabelled = graph.rows
        for endpoint in ("a", "b"):
            joined = join_lookup(
                relabelled.withColumnRenamed(endpoint, "node"),
                contractions[-1],
                ["node"],
            )
            relabelled = joined.drop("node").withColumnRenamed("parent", endpoint)
        previous = graph
        graph = _deduplicate_edges(relabelled)
        drop_staged(previous.rows)

    node_type = graph.rows.dtypes[0][1]
    roots = graph.rows.coalesce(1).mapInPandas(
        _union_find, f"node {node_type}, root {node_type}"
    )
    for contraction in reversed(contractions):
        with_roots = join_lookup(
            contraction.rows,
            roots.withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
        )
        roots = stage(
            with_roots.select("node", coalesce("root", "parent").alias("root"))
        )
    return roots


def _deduplicate_edges(edges: DataFrame) -> SizedTable:
    ordered = edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return measure(ordered.distinct(), stage)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(col, lit(seed)).alias("hash"), F.col(col).alias("node"))
        for col in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower")
    )
    return candidates.groupBy("node").agg(F.min("lower")["node"].alias("parent"))


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            parent[find(a)] = find(b)
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "root": [find(node) for node in parent]}
        )
