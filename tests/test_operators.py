import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from jobloom.operators import joins, quantiles
from jobloom.operators.components import connected_components
from jobloom.operators.cooccurrence import count_cooccurrences
from jobloom.operators.edits import with_edit_patterns
from jobloom.operators.joins import join_lookup, join_skewed, unseen
from jobloom.operators.timeline import Timeline, numbered
from jobloom.sources.tables import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, settings, low_size_thresholds, values

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_skewed_keys(count):
    rng = random.Random(count)
    return [
        rng.choice(["hot", "hot", None, f"key {rng.randrange(30)}"])
        for _ in range(count)
    ]


def largest_partition_share(df):
    sizes = [size for _, size in values(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_quantiles_match_numpy(spark, any_limits):
    rng = random.Random(2)
    groups = {
        "wide": [
            (rng.uniform(-5, 5) * 10 ** rng.randrange(9), rng.randrange(1, 4))
            for _ in range(300)
        ],
        "dense": [(100_000 + rng.random() / 1000, 1) for _ in range(200)],
        None: [(1.0, 5), (2.0, 5), (None, 3)],
        "single": [(7.0, 1)],
    }
    rows = [
        (key, value, weight) for key, group in groups.items() for value, weight in group
    ] + [("none", None, 2)]
    df = create_local_df(spark, rows, "key string, value double, weight bigint")
    probabilities = {"low": 0.0, "p10": 0.1, "median": 0.5, "high": 1.0}

    expected = [("none", None, None, None, None, 0, 2)]
    for key, group in groups.items():
        repeated = [
            value for value, weight in group if value is not None for _ in range(weight)
        ]
        total = sum(weight for _, weight in group)
        expected.append(
            (
                key,
                *np.quantile(repeated, list(probabilities.values())).tolist(),
                len(repeated),
                total,
            )
        )
    result = quantiles.exact_quantiles(
        df, ["key"], "value", probabilities, weight="weight", totals=["weight"]
    )
    assert_same_rows(values(result), expected)


def test_large_group_is_pruned_before_computing_median(spark, monkeypatch):
    sizes, original = [], quantiles.measure
    monkeypatch.setattr(
        quantiles, "measure", lambda *args: sizes.append(original(*args)) or sizes[-1]
    )
    salaries = spark.range(200_001).select(
        (30_000 + col("id") * 2.5).cast("double").alias("salary")
    )
    assert values(
        quantiles.exact_quantiles(salaries, [], "salary", {"median": 0.5})
    ) == [(280_000.0, 200_001)]
    assert sizes[-1].count < 2_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_limits, how):
    facts = create_local_df(
        spark, enumerate(generate_skewed_keys(200)), "id int, key string"
    )
    lookup = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("key 1", 4), ("unused", 5)],
        "key string, value int",
    )
    expected_df = facts.join(lookup, facts["key"].eqNullSafe(lookup["key"]), how).drop(
        lookup["key"]
    )
    assert values(join_lookup(facts, lookup, ["key"], how, nulls_equal=True)) == values(
        expected_df
    )


def test_key_skewed_on_both_sides_is_spread_across_partitions(spark):
    left = create_local_df(
        spark, enumerate(generate_skewed_keys(300)), "left_id int, key string"
    )
    right = create_local_df(
        spark, enumerate(generate_skewed_keys(200)), "right_id int, key string"
    )
    with low_size_thresholds(spark), settings(spark, NO_COALESCE_SETTINGS):
        salted_df = join_skewed(left, right, ["key"])
        unsalted_df = left.join(right, "key")
        assert values(salted_df, "left_id", "right_id") == values(
            unsalted_df, "left_id", "right_id"
        )
        assert (
            largest_partition_share(salted_df)
            < 0.35
            < 0.95
            < largest_partition_share(unsalted_df)
        )


def test_salting_spreads_duplicate_rows_evenly_and_is_order_independent(spark):
    def count_salts(df):
        return Counter(values(joins._salt(df, df, ["key"], hot_keys, "salt")[0]))

    df = spark.range(0, 80, 1, 8).selectExpr(
        "if(id < 80, 'hot', 'cold') AS key", "int(id % 10 = 0) AS odd_one"
    )
    with low_size_thresholds(spark):
        hot_keys = joins.find_hot_keys(df, ["key"])
    assert [count_salts(df)["hot", 0, salt] for salt in range(4)] == [18] * 4
    assert count_salts(df.sortWithinPartitions("odd_one")) == count_salts(df)


def test_unseen_treats_nulls_as_equal(spark, any_limits):
    schema = "a string, b string"
    df = create_local_df(
        spark, [("x", None), (None, "x"), (None, None), ("", "")], schema
    )
    history = create_local_df(spark, [("x", None), (None, None), (None, None)], schema)
    assert values(unseen(df, history, ["a", "b"])) == [(None, "x"), ("", "")]


def test_timeline_matches_brute_force(spark, any_limits):
    rng = random.Random(3)
    rows = [
        (key, time, rng.choice([time, *[None] * 15]))
        for time, key in enumerate(generate_skewed_keys(300))
    ]
    expected = []
    for group in brute_force.group_by(rows, lambda row: row[0]).values():
        for index, row in enumerate(group):
            preceding = [value for _, _, value in group[:index] if value is not None]
            next_time = group[index + 1][1] if index + 1 < len(group) else None
            expected.append(
                (*row, preceding[-1] if preceding else None, next_time, sum(preceding))
            )

    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key string, time int, mark int"
    )
    timeline = (
        Timeline.of(df, ["key"], ["time"])
        .with_previous("previous", col("mark"))
        .with_next("next", col("time"))
        .with_total_before("total", col("mark"))
    )
    assert_same_rows(values(timeline.rows), expected)


def test_with_lowest_adds_per_key_minimum_to_every_row(spark, any_limits):
    rows = [
        (key, time, abs(time - 150) if time % 9 == 0 else None)
        for time, key in enumerate(generate_skewed_keys(300))
    ]
    expected = [
        (*row, min((value for _, _, value in group if value is not None), default=None))
        for group in brute_force.group_by(rows, lambda row: row[0]).values()
        for row in group
    ]
    timeline = Timeline.of(
        create_local_df(spark, rows, "key string, time int, mark int"),
        ["key"],
        ["time"],
    )
    assert_same_rows(values(timeline.with_lowest("lowest", col("mark")).rows), expected)


def test_row_numbering_of_large_table_uses_multiple_partitions(spark):
    with low_size_thresholds(spark), settings(spark, NO_COALESCE_SETTINGS):
        result = numbered(spark.range(1000).repartition(4), ["id"], "number")
        assert values(result) == [(number, number) for number in range(1000)]
        assert largest_partition_share(result) <= 0.5


def test_connected_components_of_chains_stars_and_pairs(spark, any_limits):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(500, n) for n in range(501, 560)]
        + [(900, 901), (901, 900), (999, 999)]
    )
    roots = values(
        connected_components(create_local_df(spark, edges, "one bigint, other bigint"))
    )
    components = [
        [node for node, _ in group]
        for group in brute_force.group_by(roots, lambda row: row[1]).values()
    ]
    assert components == [list(range(121)), list(range(500, 560)), [900, 901]]


def test_texts_share_edit_pattern_iff_within_one_edit(spark):
    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product("a😀:", repeat=length)
    ]
    texts += ["x" * 62 + text for text in texts]
    patterns = values(
        with_edit_patterns(create_local_df(spark, zip(texts), "text string"), "text")
    )
    groups = brute_force.group_by(patterns, lambda row: row[1]).values()
    matched_pairs = {
        pair
        for group in groups
        for pair in combinations(sorted({text for text, _ in group}), 2)
    }
    assert matched_pairs == {
        pair
        for pair in combinations(sorted(texts), 2)
        if brute_force.within_one_edit(*pair)
    }


def test_cooccurrences_are_counted_across_tiles_of_long_arrays(spark):
    rows = [
        (list(range(520)), 2),
        (list(range(0, 514, 2)), 1),
        ([3, 300], 5),
        ([7], 1),
        ([], 1),
    ]
    expected = Counter()
    for items, weight in rows:
        expected.update(dict.fromkeys(combinations(items, 2), weight))
    actual = values(
        count_cooccurrences(
            create_local_df(spark, rows, "items array<int>, weight int")
        )
    )
    assert {(first, second): weight for first, second, weight in actual} == expected
