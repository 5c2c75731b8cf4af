import random
from collections import Counter
from itertools import combinations

import pytest

from jobloom.cleaning.sql import STANDARDIZE_POSTINGS
from jobloom.matching import comparables, queries, reposts
from jobloom.matching.comparables import comparable_postings
from jobloom.matching.reposts import reworded_reposts
from jobloom.schemas import ARCHIVE_POSTINGS, ARCHIVE_SKILLS, RAW_POSTINGS
from jobloom.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests import brute_force
from tests.brute_force import group_by, jaccard, clean_text
from tests.odd_tables import read_rows
from tests.support import assert_same_rows, connect_duckdb, settings, make_df, values


def assert_reposts_detected(result_df, postings, exact):
    documents = {}
    for row in postings:
        words = brute_force.words(row["description_snippet"] or "")
        blocking_key = (clean_text(row["company"]), clean_text(row["location"]))
        if None not in blocking_key and len(words) >= 3:
            documents[row["seq"]] = blocking_key, set(zip(words, words[1:], words[2:]))
    similar_pairs = {
        (later, earlier): similarity
        for group in group_by(sorted(documents), lambda seq: documents[seq][0]).values()
        for earlier, later in combinations(group, 2)
        if (similarity := jaccard(documents[earlier][1], documents[later][1])) >= 0.7
    }
    actual = values(result_df)
    assert all(
        similar_pairs[seq, earlier] == pytest.approx(similarity)
        for seq, earlier, similarity in actual
    )
    expected_count = len({later for later, _ in similar_pairs})
    assert (
        len({seq for seq, _, _ in actual})
        == len(actual)
        >= (expected_count if exact else 0.95 * expected_count)
        > 0
    )


def assert_comparables_quality(result_df, postings, skill_rows, quality):
    skills = brute_force.get_skill_sets(skill_rows)
    eligible = [
        row
        for row in postings
        if row["job_id"] in skills and row["seniority"] is not None
    ]
    actual = group_by(values(result_df), lambda row: row[0])
    actual_total = 0
    best_total = 0
    for market in group_by(
        eligible, lambda row: (row["role_category"], row["seniority"])
    ).values():
        salaries = {
            row["job_id"]: row["salary_midpoint"]
            for row in market
            if row["salary_midpoint"]
        }
        for query_id in (row["job_id"] for row in market if not row["salary_midpoint"]):
            scores = {
                other: jaccard(skills[query_id], skills[other]) for other in salaries
            }
            matches = sorted(actual.pop(query_id, []), key=lambda row: row[4])
            top_ids = sorted(
                {row[1] for row in matches if scores[row[1]]},
                key=lambda other: (-scores[other], other),
            )[:5]
            assert matches == [
                (query_id, other, scores[other], salaries[other], rank)
                for rank, other in enumerate(top_ids, 1)
            ]
            actual_total += sum(scores[other] for other in top_ids)
            best_total += sum(sorted(scores.values(), reverse=True)[:5])
    assert not actual and actual_total >= quality * best_total > 0


def test_duplicate_clusters_match_connected_components(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        columns = (
            "seq, job_id, date_posted, lower(title), lower(company), lower(location)"
        )
        rows = connection.sql(
            f"SELECT {columns} FROM ({STANDARDIZE_POSTINGS})"
        ).fetchall()
    clusters = brute_force.cluster_postings(rows)
    expected = [(seq, min(cluster), len(cluster)) for seq, cluster in clusters.items()]
    assert_same_rows(values(queries.duplicate_clusters(spark, data_dir)), expected)


def test_company_name_clusters_match_brute_force(spark, data_dir):
    counts = Counter(
        filter(
            None,
            (clean_text(row["company"]) for row in read_rows(data_dir, "raw_postings")),
        )
    )
    clusters = brute_force.cluster_names(counts)
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda other: (-counts[other], other)),
            len(cluster),
        )
        for name, cluster in clusters.items()
    ]
    assert_same_rows(values(queries.company_name_clusters(spark, data_dir)), expected)


def test_reposts_match_brute_force(spark, data_dir):
    postings = brute_force.deduplicate_keep_first(read_rows(data_dir, "raw_postings"))
    assert_reposts_detected(
        queries.reworded_reposts(spark, data_dir), postings, exact=False
    )
    assert_reposts_detected(
        reworded_reposts(make_df(spark, RAW_POSTINGS, postings), exact=True),
        postings,
        True,
    )


def make_same_site_postings(texts):
    site = {"company": "Bigfold", "location": "Oakby"}
    return [
        site | {"seq": seq, "description_snippet": " ".join(words)}
        for seq, words in enumerate(texts)
    ]


def test_repost_recall_at_similarity_threshold(spark):
    # Synthetic posting pairs that share 70 of their 100 distinct shingles.
    texts = [
        [f"p{pair}w{word}" for word in range(start, start + 87)]
        for pair in range(600)
        for start in (0, 15)
    ]
    actual = values(
        reworded_reposts(make_df(spark, RAW_POSTINGS, make_same_site_postings(texts)))
    )
    assert len(actual) >= 0.95 * 600 and all(
        row == (row[0] | 1, row[0] - 1, 0.7) for row in actual
    )


def test_candidate_pairs_scale_linearly_for_templated_postings(spark, monkeypatch):
    # Synthetic postings built from 10 of 24 sentences; every tenth is a near-duplicate of the previous one.
    rng = random.Random(0)
    pair_counts = spy_on_row_counts(monkeypatch, reposts, "_verified")
    totals = []
    texts = [
        [
            f"s{line}w{n}"
            for line in sorted(rng.sample(range(24), 10))
            for n in range(12)
        ]
        for _ in range(1200)
    ]
    texts[9::10] = [[*words[:-5], "apply", "today"] for words in texts[8::10]]
    for count in (600, 1200):
        postings = make_same_site_postings(texts[:count])
        assert_reposts_detected(
            reworded_reposts(make_df(spark, RAW_POSTINGS, postings)),
            postings,
            exact=False,
        )
        totals.append(sum(pair_counts) - sum(totals))
    assert totals[1] <= min(2.5 * totals[0], 1200), totals


def spy_on_row_counts(monkeypatch, module, function_name):
    """Patch the function and return a list that records the input row count of each call."""
    original = getattr(module, function_name)
    counts = []

    def spy(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return counts


@pytest.mark.parametrize(
    "adverts, own_words, exact",
    [(300, 10, True), (600, 10, True), (600, 3, True), (600, 3, False)],
)
def test_candidate_pairs_are_bounded_for_boilerplate_and_large_clusters(
    spark, monkeypatch, adverts, own_words, exact
):
    # Synthetic postings: all share 40 words, and each of the last 100 is a near-duplicate of one of the first 100.
    boilerplate = [f"word{n}" for n in range(40)]
    texts = [
        boilerplate + [f"own{advert}x{n}" for n in range(own_words)]
        for advert in range(adverts - 100)
    ]
    texts += [
        words[:-7] + [f"new{advert}x{n}" for n in range(7)]
        for advert, words in enumerate(texts[:100])
    ]
    postings = make_same_site_postings(texts)
    pair_counts = spy_on_row_counts(monkeypatch, reposts, "_verified")
    assert_reposts_detected(
        reworded_reposts(make_df(spark, RAW_POSTINGS, postings), exact=exact),
        postings,
        exact,
    )
    assert sum(pair_counts) <= (2 if exact else 10) * adverts


def test_lsh_bands_are_shuffled_only_for_oversized_sites_with_same_results(
    spark, monkeypatch
):
    # Synthetic postings in clusters of 2 to 40, each with a few unique words; the last ten are exact duplicates.
    rng = random.Random(1)
    cluster_ids = [
        cluster for cluster, size in enumerate([40, 12, 5, 2, 2]) for _ in range(size)
    ]
    texts = [
        [
            f"f{cluster}w{n}" if rng.random() > 0.03 else str(rng.random())
            for n in range(60)
        ]
        for cluster in cluster_ids
    ]
    postings = make_same_site_postings(texts + texts[:10])
    postings += [
        row | {"seq": row["seq"] + 1000, "location": "Elmby"} for row in postings[30:60]
    ]
    df = make_df(spark, RAW_POSTINGS, postings)
    banded_counts = spy_on_row_counts(monkeypatch, reposts, "_banded")
    result_df = reworded_reposts(df)
    assert_reposts_detected(result_df, postings, exact=False)
    assert banded_counts == []
    with settings(spark, {GROUP_ROWS_KEY: "50"}):
        assert values(reworded_reposts(df)) == values(result_df)
    assert banded_counts == [len(set(map(tuple, texts)))]


def test_approximate_comparables_meet_quality_target(spark, data_dir):
    tables = [
        read_rows(data_dir, name) for name in ("archive_postings", "archive_skills")
    ]
    assert_comparables_quality(
        queries.comparable_postings(spark, data_dir), *tables, quality=0.9
    )


def test_exact_comparables_in_single_large_market_with_long_skill_lists(spark):
    rng = random.Random(6)
    postings = [
        {
            "job_id": f"job-{n}",
            "role_category": "Data",
            "seniority": "Senior",
            "salary_midpoint": 5e4 + n if n % 9 else None,
        }
        for n in range(900)
    ]
    skills = [
        {"job_id": f"job-{n}", "skill": f"skill {skill}"}
        for n in range(900)
        for skill in (
            rng.sample(range(40), 25)
            if n % 20 == 0
            else rng.sample(range(12), rng.randrange(1, 7))
        )
    ]
    tables = make_df(spark, ARCHIVE_POSTINGS, postings), make_df(
        spark, ARCHIVE_SKILLS, skills
    )
    assert_comparables_quality(
        comparable_postings(*tables, quality=1.0), postings, skills, quality=1 - 1e-12
    )


def test_candidate_count_is_bounded_for_long_skill_lists_in_single_market(
    spark, monkeypatch
):
    rng = random.Random(7)
    size = 2000
    market = {"role_category": "Data", "seniority": "Senior"}
    postings = [
        market | {"job_id": f"job-{n}", "salary_midpoint": 5e4 + n if n % 5 else None}
        for n in range(size)
    ]
    skills = [
        {"job_id": f"job-{n}", "skill": f"skill {s}"}
        for n in range(size)
        for s in rng.sample(range(200), 20)
    ]
    exact_search_counts = spy_on_row_counts(monkeypatch, comparables, "_search_exactly")
    candidate_counts = spy_on_row_counts(monkeypatch, comparables, "_merge")
    tables = make_df(spark, ARCHIVE_POSTINGS, postings), make_df(
        spark, ARCHIVE_SKILLS, skills
    )
    assert_comparables_quality(
        comparable_postings(*tables), postings, skills, quality=0.9
    )
    assert exact_search_counts == [64] and sum(candidate_counts) <= 12 * size


def test_candidates_are_not_shuffled_when_visited_nodes_exceed_broadcast_limit(
    spark, monkeypatch
):
    rng = random.Random(8)
    original = comparables.join_lookup
    broadcast_flags = []
    markets = [
        {"role_category": role, "seniority": "Senior"}
        for role in ("Data", "Data", "Web")
    ]
    postings = [
        markets[n % 3]
        | {"job_id": f"j{n}", "salary_midpoint": 5e4 + n if n % 5 else None}
        for n in range(600)
    ]
    skills = [
        {"job_id": f"j{n}", "skill": f"skill {s}"}
        for n in range(600)
        for s in rng.sample(range(15), 3)
    ]
    tables = make_df(spark, ARCHIVE_POSTINGS, postings), make_df(
        spark, ARCHIVE_SKILLS, skills
    )
    expected = values(comparable_postings(*tables))

    def spy(facts, lookup, *args):
        broadcast_flags.append(getattr(lookup, "fits_broadcast", False))
        return original(facts, lookup, *args)

    monkeypatch.setattr(comparables, "join_lookup", spy)
    level_counts = spy_on_row_counts(monkeypatch, comparables, "_descend")
    with settings(spark, {BROADCAST_BYTES_KEY: "1500"}):
        result_df = comparable_postings(*tables)
    assert (
        values(result_df) == expected
        and all(broadcast_flags)
        and len(broadcast_flags) > len(level_counts)
    )
    assert_comparables_quality(result_df, postings, skills, quality=0.9)
