"""Community detection on the skill co-occurrence graph, using a parallel variant of the Louvain method.

Modularity gains are stored as integers, scaled by half the squared sum of all degrees. Results therefore don't
depend on floating-point summation order, and the same edges always produce the same communities.
"""

from dataclasses import dataclass
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jobloom.operators.components import connected_components
from jobloom.operators.joins import join_lookup
from jobloom.skills.network import symmetrize_edges
from jobloom.sources.workspace import checkpoint, measure, stage

_INTEGER_DECIMAL_TYPE = "decimal(17, 0)"

# Maximum probability that a node moves in an iteration, and the share of total degree above which it is reduced.
_BEST_MOVE_PROBABILITY = 0.8
_HEAVY_NODE_SHARE = 0.02

# Keep iterating while the total gain exceeds this multiple of the tolerance, so that low-degree nodes converge too.
_TOTAL_SLACK = 3


def skill_communities(skill_edges: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Assign each skill in the graph to one connected ``community``, named after its first member in sort order.

    In the result, neither moving a skill nor merging two communities raises modularity by more than ``tolerance``.
    """
    graph = _WeightedGraph(symmetrize_edges(skill_edges))
    labels, converged = graph.singletons(), False
    while not converged:
        labels, _ = graph.settle(labels, tolerance)
        labels, was_split = graph.split_disconnected(labels)
        coarse_graph = _WeightedGraph(graph.between_communities(labels))
        merged_labels, any_merged = coarse_graph.settle(
            coarse_graph.singletons(), tolerance
        )
        if any_merged:
            labels = graph.renamed(labels, merged_labels.select("node", "community"))
        converged = not (was_split or any_merged)

    communities = labels.groupBy("community").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    assignments = labels.join(graph.nodes.hinted(communities), "community").select(
        "node", "name", "size"
    )
    return assignments.toDF("skill", "community", "community_size")


@dataclass(frozen=True)
class _PartitionEvaluation:
    """A graph partition with each node's best move.

    ``quality`` increases monotonically with modularity, and ``keenest`` is the node with the largest gain.
    """

    moves: DataFrame
    quality: Decimal
    total_gain: Decimal
    best_gain: Decimal
    keenest: str | None


class _WeightedGraph:
    """A weighted graph with symmetric edges. Labels are DataFrames of ``node``, ``degree`` and ``community``."""

    def __init__(self, edges: DataFrame):
        edges = checkpoint(edges)
        self.nodes = measure(edges.groupBy("node").agg(F.sum("weight").alias("degree")))
        self.volume = self.nodes.rows.agg(F.sum("degree")).first()[0] or 0
        # A zero-weight self-loop links each node to its own community, even when it is the only member.
        with_self_loops = edges.union(self.nodes.rows.select("node", "node", lit(0)))
        self.edges = checkpoint(
            join_lookup(with_self_loops, self.nodes, ["node"]).hint("rebalance")
        )

    def singletons(self) -> DataFrame:
        return self.nodes.rows.withColumn("community", col("node"))

    def settle(self, labels: DataFrame, tolerance: float) -> tuple[DataFrame, bool]:
        """Run the local moving phase to convergence, and return the labels and whether any node moved.

        The phase converges when no move gains more than ``tolerance`` and the total gain is at most ``_TOTAL_SLACK``
        times that. Simultaneous moves can cancel out, especially for high-degree nodes, so each iteration moves a
        random sample of nodes, with a lower probability for high-degree ones. An iteration that doesn't improve
        modularity is discarded and the probability is halved, down to the single best move, which always improves it.
        """
        initial = current = self._assess(labels)
        gain_threshold = tolerance * self.volume**2 / 2
        move_probability = _BEST_MOVE_PROBABILITY
        for iteration in count():
            if (
                current.best_gain <= gain_threshold
                and current.total_gain <= _TOTAL_SLACK * gain_threshold
            ):
                break
            degree_penalty = greatest(
                col("degree") / (_HEAVY_NODE_SHARE * self.volume), lit(1.0)
            )
            is_sampled = (
                F.abs(xxhash64("node", lit(iteration)) / 2.0**63) * degree_penalty
                < move_probability
            )
            should_move = (col("gain") > 0) & (
                is_sampled | (col("node") == current.keenest)
            )
            community = when(should_move, col("target")).otherwise(col("community"))
            candidate = self._assess(current.moves.withColumn("community", community))
            if candidate.quality > current.quality:
                current = candidate
                move_probability = min(2 * move_probability, _BEST_MOVE_PROBABILITY)
            else:
                move_probability /= 2
        return (
            current.moves.select("node", "degree", "community"),
            current is not initial,
        )

    def split_disconnected(self, labels: DataFrame) -> tuple[DataFrame, bool]:
        """Split communities into their connected components, and return the labels and whether any was split.

        Splitting a disconnected community never lowers modularity.
        """
        internal_edges = (
            self._labelled_edges(labels)
            .filter("community = target")
            .select("node", "neighbour")
        )
        components = labels.join(connected_components(internal_edges), "node", "left")
        components = stage(components.withColumn("root", coalesce("root", "node")))
        was_split = components.select(
            count_distinct("root") > count_distinct("community")
        ).first()[0]
        if not was_split:
            return labels, False
        root_labels = components.withColumn("community", col("root")).drop("root")
        return (
            self.renamed(
                root_labels, root_labels.groupBy("community").agg(F.min("node"))
            ),
            True,
        )

    def renamed(self, labels: DataFrame, name_mapping: DataFrame) -> DataFrame:
        """Return the labels with communities renamed according to a two-column mapping of old to new names."""
        renames = self.nodes.hinted(name_mapping.toDF("community", "name"))
        return stage(
            labels.join(renames, "community").select(
                "node", "degree", col("name").alias("community")
            )
        )

    def between_communities(self, labels: DataFrame) -> DataFrame:
        """Return the edges of the coarsened graph, in which each community is a single node."""
        community_edges = (
            self._labelled_edges(labels)
            .groupBy("community", "target")
            .agg(F.sum("weight"))
        )
        return community_edges.toDF("node", "neighbour", "weight")

    def _labelled_edges(self, labels: DataFrame) -> DataFrame:
        node_labels = self.nodes.hinted(labels.select("node", "community"))
        return self.edges.join(node_labels, "node").join(
            node_labels.toDF("neighbour", "target"), "neighbour"
        )

    def _assess(self, labels: DataFrame) -> _PartitionEvaluation:
        hinted = self.nodes.hinted
        volumes = labels.groupBy(col("community").alias("target")).agg(
            F.sum("degree").alias("volume")
        )
        is_self = col("node") == col("neighbour")
        community_weights = (
            self.edges.join(
                hinted(labels.select("node", "community").toDF("neighbour", "target")),
                "neighbour",
            )
            .groupBy("node", "degree", "target")
            .agg(
                F.sum(when(is_self, 0).otherwise(col("weight"))).alias("weight"),
                F.max(is_self).alias("is_home"),
            )
        )
        other_volume = col("volume") - when(col("is_home"), col("degree")).otherwise(0)
        score = col("weight").cast(
            _INTEGER_DECIMAL_TYPE
        ) * self.volume - other_volume.cast(_INTEGER_DECIMAL_TYPE) * col("degree")
        best = F.max(struct(score.alias("pull"), "target"))
        current_score = F.max(when(col("is_home"), score))
        moves = (
            community_weights.join(hinted(volumes), "target")
            .groupBy("node", "degree")
            .agg(
                max_by("target", "is_home").alias("community"),
                current_score.alias("home"),
                best["target"].alias("target"),
                (best["pull"] - current_score).alias("gain"),
            )
        )
        # Collect the metrics in the final write stage, whose tasks Spark counts exactly once.
        metrics = Observation()
        staged_moves = stage(
            moves.observe(
                metrics,
                zeroifnull(F.sum("home")).alias("quality"),
                zeroifnull(F.sum("gain")).alias("total_gain"),
                zeroifnull(F.max("gain")).alias("best_gain"),
                max_by("node", struct("gain", "node")).alias("keenest"),
            )
        )
        return _PartitionEvaluation(staged_moves, **metrics.get)
