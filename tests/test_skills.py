import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobloom.rules import AI_SKILLS
from jobloom.skills import queries
from jobloom.skills.communities import skill_communities
from jobloom.skills.spellings import find_phrase_mentions
from jobloom.skills.walks import skill_centrality
from jobloom.sources.tables import create_local_df
from tests import brute_force
from tests.odd_tables import read_rows
from tests.support import assert_same_rows, values


def make_edges_df(spark, edges):
    rows = [(*pair, weight) for pair, weight in edges.items()]
    return create_local_df(
        spark, rows, "skill_a string, skill_b string, shared_jobs bigint"
    )


def build_adjacency_matrix(edges):
    nodes = sorted({skill for pair in edges for skill in pair})
    matrix = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in edges.items():
        matrix[nodes.index(src), nodes.index(dst)] = matrix[
            nodes.index(dst), nodes.index(src)
        ] = weight
    return nodes, matrix


def assert_matches_pagerank(result, edges):
    nodes, matrix = build_adjacency_matrix(edges)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = 0.15 / len(nodes) + 0.85 * (matrix / matrix.sum(axis=0)) @ scores
    actual = values(result)
    assert [row[:2] for row in actual] == list(zip(nodes, (matrix > 0).sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(scores.tolist(), rel=1e-7)


def assert_locally_optimal_communities(result, edges):
    """Check community labels, connectivity and that no node move or merge improves modularity; return the modularity."""
    nodes, matrix = build_adjacency_matrix(edges)
    actual = values(result)
    community = {skill: label for skill, label, _ in actual}
    components = brute_force.connected_components(
        nodes, [pair for pair in edges if community[pair[0]] == community[pair[1]]]
    )
    assert actual == [
        (skill, min(components[skill]), len(components[skill])) for skill in nodes
    ]

    normalised = matrix / matrix.sum()
    modularity_matrix = normalised - np.outer(
        normalised.sum(axis=0), normalised.sum(axis=0)
    )
    membership = np.array(
        [
            [community[skill] == label for label in set(community.values())]
            for skill in nodes
        ],
        float,
    )
    node_gains = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    community_modularity = membership.T @ modularity_matrix @ membership
    assert (2 * (node_gains - (node_gains * membership).sum(axis=1, keepdims=True)))[
        matrix @ membership > 0
    ].max() <= 0.001
    assert (
        2 * (community_modularity - np.diag(np.diag(community_modularity))).max()
        <= 0.001
    )
    return np.trace(community_modularity)


def test_centrality_matches_pagerank_on_sample_data(spark, medium_dir):
    edges = brute_force.count_skill_pairs(read_rows(medium_dir, "archive_skills"), 15)
    assert_matches_pagerank(queries.skill_centrality(spark, medium_dir), edges)


def test_centrality_converges_on_slowly_mixing_graph(spark, any_limits):
    chain = {(f"chain {n:02}", f"chain {n + 1:02}"): 15 + 40 * n for n in range(30)}
    edges = chain | {("hub", f"leaf {n}"): 15 for n in range(40)} | {("x", "y"): 10**9}
    assert_matches_pagerank(skill_centrality(make_edges_df(spark, edges)), edges)


def test_communities_are_locally_optimal_on_sample_data(spark, medium_dir):
    edges = brute_force.count_skill_pairs(read_rows(medium_dir, "archive_skills"), 15)
    assert (
        assert_locally_optimal_communities(
            queries.skill_communities(spark, medium_dir), edges
        )
        >= 0.05
    )


def test_recovers_planted_communities(spark, any_limits):
    rng = random.Random(5)
    edges = {
        pair: rng.randrange(50, 90)
        for group in "abc"
        for pair in combinations([f"{group}{n}" for n in range(6)], 2)
    }
    edges |= {("a0", "b0"): 15, ("b1", "c1"): 15, ("x", "y"): 15}
    result = skill_communities(make_edges_df(spark, edges).repartition(3))
    assert_locally_optimal_communities(result, edges)
    assert set(values(result, "community", "community_size")) == {
        ("a0", 6),
        ("b0", 6),
        ("c0", 6),
        ("x", 2),
    }


def test_hops_match_breadth_first_search(spark, data_dir):
    rows = read_rows(data_dir, "archive_skills")
    num_jobs = len(brute_force.get_skill_sets(rows))
    counts = Counter(row["skill"] for row in rows)
    edges = [
        (src, dst, weight)
        for (skill_a, skill_b), weight in brute_force.count_skill_pairs(rows, 5).items()
        if weight * num_jobs >= 2 * counts[skill_a] * counts[skill_b]
        for src, dst in [(skill_a, skill_b), (skill_b, skill_a)]
    ]
    visited = {skill: (0, None) for skill in AI_SKILLS if skill in counts}
    while frontier_edges := sorted(
        (-weight, src, dst)
        for src, dst, weight in edges
        if src in visited and dst not in visited
    ):
        for _, src, dst in frontier_edges:
            visited.setdefault(dst, (visited[src][0] + 1, src))
    assert max(hops for hops, _ in visited.values()) >= 2
    assert_same_rows(
        values(queries.skill_hops_from_llm(spark, data_dir)),
        [(skill, *hops_and_parent) for skill, hops_and_parent in visited.items()],
    )


def test_frequent_itemsets_match_levelwise_search(spark, data_dir):
    rows = read_rows(data_dir, "archive_skills")
    jobs_by_skill = {
        skill: {row["job_id"] for row in group}
        for skill, group in brute_force.group_by(rows, lambda row: row["skill"]).items()
    }
    num_jobs = len(brute_force.get_skill_sets(rows))
    min_support = max(15, num_jobs / 200)
    itemsets = singletons = [
        ([skill], job_ids)
        for skill, job_ids in jobs_by_skill.items()
        if len(job_ids) >= min_support
    ]
    expected = []
    while itemsets:
        candidates = [
            (skills + extension, job_ids & extension_job_ids)
            for skills, job_ids in itemsets
            for extension, extension_job_ids in singletons
            if extension > skills[-1:]
        ]
        itemsets = [
            (skills, job_ids)
            for skills, job_ids in candidates
            if len(job_ids) >= min_support
        ]
        expected += [
            (skills, len(skills), len(job_ids), len(job_ids) / num_jobs)
            for skills, job_ids in itemsets
        ]
    assert_same_rows(values(queries.frequent_skill_sets(spark, data_dir)), expected)


def test_alias_suggestions_match_all_pairs_comparison(spark, data_dir):
    counts = Counter(row["skill"] for row in read_rows(data_dir, "archive_skills"))
    known_spellings = {rule["spelling"] for rule in read_rows(data_dir, "skill_rules")}
    expected = []
    for skill, count in counts.items():
        candidates = [
            (-other_count, other)
            for other, other_count in counts.items()
            if other_count >= 10 * count
            and brute_force.within_one_edit(skill.lower(), other.lower())
        ]
        if candidates and len(skill) >= 4 and skill.lower() not in known_spellings:
            best = min(candidates)[1]
            expected.append(
                (skill, best, count, counts[best], int(skill.lower() != best.lower()))
            )
    assert expected
    assert_same_rows(values(queries.suggest_skill_aliases(spark, data_dir)), expected)


def test_mentions_respect_word_boundaries(spark):
    rules = {
        "c++": "Cpp",
        ".net": "Dotnet",
        "++": "Plus",
        "google cloud": "GCP",
        "cloud": "Cloud",
        "": "Nothing",
    }
    cases = {
        "C++, .NET": {"c++", ".net"},
        "asp.net and c++17": set(),
        "a ++ b": {"++"},
        "(Google Cloud)": {"google cloud", "cloud"},
        "google  cloud": {"cloud"},
        "\N{MATHEMATICAL BOLD SMALL A}cloud écloud cloud\N{ARABIC-INDIC DIGIT THREE} _gcp_": {
            "gcp"
        },
    }
    phrase_rows = [
        (phrase.lower(), skill)
        for rule, skill in rules.items()
        if skill
        for phrase in (rule, skill)
    ]
    phrases_df = create_local_df(spark, phrase_rows, "phrase string, skill string")
    actual = values(
        find_phrase_mentions(
            create_local_df(spark, zip(cases), "text string"), "text", phrases_df
        ),
        "text",
        "phrase",
    )
    assert set(actual) == {
        (text, phrase) for text, phrases in cases.items() for phrase in phrases
    }
