"""Graph algorithms on the skill network: PageRank centrality and breadth-first search from the AI skills."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from jobloom.operators.joins import join_lookup
from jobloom.rules import AI_SKILLS
from jobloom.skills.network import symmetrize_edges, job_count, skill_pair_network
from jobloom.sources.workspace import checkpoint, measure, stage

_WALK_STATE_COLUMNS = ("score", "earlier_score", "stride")
_STEPS_PER_PLAN = 2


def skill_centrality(
    skill_edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the number of ``neighbours`` and the weighted PageRank ``score`` of each skill in the graph.

    The graph is undirected, so the eigenvalues of a PageRank step are real and within ``damping`` of zero.
    Chebyshev acceleration therefore reaches the tolerance in a known number of iterations, a third of what power
    iteration may need, and requires no convergence checks.
    """
    edges = checkpoint(symmetrize_edges(skill_edges))
    nodes = measure(
        edges.groupBy("node").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("total")
        )
    )
    uniform_score = 1 / max(nodes.rows.count(), 1)
    transitions = join_lookup(edges, nodes, ["node"]).select(
        "node", "neighbour", (col("weight") / col("total")).alias("share")
    )
    # A zero-weight self-loop carries each node's state into the next iteration.
    transitions = checkpoint(
        transitions.union(nodes.rows.select("node", "node", lit(0.0))).hint("rebalance")
    )
    is_self = col("node") == col("neighbour")
    score, prev_score, step_size = (
        F.max(when(is_self, col(name))) for name in _WALK_STATE_COLUMNS
    )
    power_step = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    initial_update = [power_step, score, lit(1 / (1 - damping**2 / 2))]
    chebyshev_update = [
        prev_score + step_size * (power_step - prev_score),
        score,
        1 / (1 - damping**2 * step_size / 4),
    ]

    state = nodes.rows.select(
        "node", *[lit(uniform_score).alias(name) for name in _WALK_STATE_COLUMNS]
    )
    for step in range(math.ceil(math.acosh(1 / tolerance) / math.acosh(1 / damping))):
        contributions = transitions.join(nodes.hinted(state), "node").groupBy(
            "neighbour"
        )
        state = contributions.agg(*(chebyshev_update if step else initial_update)).toDF(
            "node", *_WALK_STATE_COLUMNS
        )
        if (step + 1) % _STEPS_PER_PLAN == 0:
            state = checkpoint(state)
    return nodes.rows.join(state, "node").select(
        col("node").alias("skill"), "neighbours", "score"
    )


def compute_skill_hops(
    skills: DataFrame,
    seeds: Sequence[str] = AI_SKILLS,
    min_shared: int = 5,
    min_lift: int = 2,
) -> DataFrame:
    """Run a breadth-first search from ``seeds`` over edges that meet ``min_shared`` and ``min_lift``.

    Return each reachable skill with its ``hops`` from the nearest seed and its predecessor, ``via_skill``.
    """
    pairs = skill_pair_network(skills, min_shared)
    shared_jobs, jobs_a = (
        col(name).cast("decimal(16, 0)") for name in ("shared_jobs", "jobs_a")
    )
    edges = stage(
        symmetrize_edges(
            pairs.filter(
                shared_jobs * job_count(skills) >= jobs_a * col("jobs_b") * min_lift
            )
        )
    )

    seed_nodes = (
        skills.filter(col("skill").isin(*seeds))
        .select(col("skill").alias("node"))
        .distinct()
    )
    frontier = measure(
        seed_nodes.withColumns({"hops": lit(0), "via_skill": lit(None).cast("string")})
    )
    layers = [frontier.rows]
    while frontier.count:
        candidates = (
            join_lookup(edges, frontier, ["node"])
            .groupBy("neighbour")
            .agg(lit(len(layers)), min_by("node", struct(-col("weight"), "node")))
            .toDF("node", "hops", "via_skill")
        )
        frontier = measure(
            candidates.join(reduce(DataFrame.union, layers), "node", "left_anti"), stage
        )
        layers.append(frontier.rows)
    return reduce(DataFrame.union, layers).withColumnRenamed("node", "skill")
