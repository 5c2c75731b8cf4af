"""Top-k search for salaried postings whose skills are similar to those of a posting without a salary.

An all-pairs comparison within each role and seniority (a *market*) is too expensive, so this is a branch-and-bound
search over shared skills. A *node* is a market plus a few skills, ordered rarest first; its candidates are the
salaried postings that have those skills. A *query* (or seeker) is a posting without a salary. It scores only the
candidates with the fewest skills in each node it visits. Any other candidate in the node can only score higher by
sharing an additional skill, so it reappears in the child node for that skill. Branches that cannot improve the
query's results are pruned.

Queries with long skill lists have too many branches and use MinHash LSH instead. Bands are added until an exact
search on a fixed random sample of those queries shows that the target quality has been reached.
"""

from dataclasses import replace
from functools import reduce
from itertools import count
from statistics import fmean, stdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from jobloom.operators.joins import find_hot_keys, join_lookup, join_salted, join_skewed
from jobloom.operators.projection import with_computed
from jobloom.operators.ranking import top
from jobloom.session import get_broadcast_threshold, get_max_group_rows, using_settings
from jobloom.skills.vocabulary import encode_skill_sets, build_skill_vocabulary
from jobloom.sources.workspace import (
    SizedTable,
    checkpoint,
    drop_staged,
    measure,
    stage,
)

_SCORED_PER_NODE = 16

# Queries with more skills than this have too many branches. If they need refining, they fall back to MinHash LSH.
_LONGEST_BRANCHING = 16
_FIRST_BANDS = 8
_PANEL_SEEKERS = 64

# Visited nodes are broadcast in up to this many chunks; beyond that, the join shuffles the candidates.
_MOST_BROADCASTS = 64
# Staged candidates grow to over ten times their stored size when sorted, so read them in small splits.
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

# ``size`` counts all of a posting's skills; ``codes`` lists only those shared with at least one other job.
_PROFILE = ("job_id", "market", "codes", "size")
_SEEKER = ("job_id", "market")
_MATCHES = "array<struct<distance: double, comparable_job_id: string, comparable_salary: double>>"


def comparable_postings(
    postings: DataFrame, skills: DataFrame, k: int = 5, quality: float = 0.9
) -> DataFrame:
    """For each posting without a salary, return up to ``k`` salaried postings of the same role and seniority.

    Matches are ranked by the Jaccard similarity of their skills. The search stops once its bounds prove that the total
    similarity found is at least ``quality`` times the optimum. For long skill lists, this is estimated from a sample
    with a margin of three standard errors. A quality of 1 gives the exact top matches.
    """
    profiles = stage(
        postings.dropna(subset=["role_category", "seniority"])
        .select(
            "job_id",
            "salary_midpoint",
            xxhash64("role_category", "seniority").alias("market"),
        )
        .join(
            encode_skill_sets(
                skills, build_skill_vocabulary(skills, min_rows=2), "job_id"
            ),
            "job_id",
        )
    )
    candidates = top(
        profiles.dropna(subset="salary_midpoint"),
        k,
        "job_id",
        by=["market", "codes", "size"],
    ).drop("rank")
    root_columns = {"node": col("market"), "used": lit(0)}
    chunks = [
        stage(
            _colocate_candidates(candidates, profiles.count()).withColumns(root_columns)
        )
    ]
    queries = (
        profiles.filter(isnull("salary_midpoint")).distinct().withColumns(root_columns)
    )
    queries = queries.withColumns(
        {"best": array().cast(_MATCHES), "branches": _child_nodes(size("codes"))}
    )

    has_branches = size("branches") > 0
    is_active = has_branches & _can_branch()
    inactive_dfs: list[DataFrame] = []
    for depth in count(1):
        nodes = _aggregate_node_visits(queries, k)
        parent_chunks = chunks
        chunks = _descend(reduce(DataFrame.union, chunks), nodes)
        for chunk in parent_chunks:
            drop_staged(chunk)
        with using_settings(postings.sparkSession, _SMALL_SPLITS):
            level_results = stage(
                _search_level(queries, reduce(DataFrame.union, chunks), nodes, depth, k)
            )
        all_queries = reduce(DataFrame.union, [*inactive_dfs, level_results])
        total_similarity, max_gain, num_active = all_queries.agg(
            *_progress_metrics(k), count_if(is_active)
        ).first()
        if total_similarity >= quality * (total_similarity + max_gain):
            return _explode_ranked_matches(all_queries)
        if not num_active:
            completed = all_queries.filter(~has_branches)
            refined = _refine_to_quality(
                all_queries.filter(has_branches),
                candidates,
                k,
                quality,
                _total_similarity(completed, k),
            )
            return _explode_ranked_matches(completed).union(
                _explode_ranked_matches(refined)
            )
        inactive_dfs.append(level_results.filter(~is_active))
        queries = level_results.filter(is_active)


def _can_branch() -> Column:
    return size("codes") <= _LONGEST_BRANCHING


def _kth_best_similarity(k: int) -> Column:
    return coalesce(-get("best", k - 1)["distance"], lit(0.0))


def _remaining_skill_codes(limit: Column) -> Column:
    """Return up to ``limit`` skill codes after the prefix that was ``used`` to reach the row's node."""
    return F.slice("codes", col("used") + 1, limit)


def _child_node(code: Column, skipped: Column) -> list[Column]:
    """Return the columns of the child node reached by adding ``code`` after skipping ``skipped`` remaining skills."""
    return [
        xxhash64("node", code).alias("node"),
        (col("used") + skipped + 1).alias("used"),
    ]


def _child_nodes(limit: Column) -> Column:
    return transform(
        _remaining_skill_codes(limit),
        lambda code, skipped: struct(*_child_node(code, skipped)),
    )


def _colocate_candidates(candidates: DataFrame, max_rows: int) -> DataFrame:
    """Range-partition and sort candidates by market and skills, so tasks can shortlist each node before a shuffle."""
    spark = candidates.sparkSession
    num_partitions = max(
        max_rows // get_max_group_rows(spark) + 1, spark.sparkContext.defaultParallelism
    )
    return candidates.repartitionByRange(
        num_partitions, "market", "codes"
    ).sortWithinPartitions("market", "codes")


def _aggregate_node_visits(queries: DataFrame, k: int) -> SizedTable:
    """Return each ``node`` in the queries' branches with its visit ``count`` and minimum ``strictness``."""
    visits = queries.select(
        "market",
        (_kth_best_similarity(k) / size("codes")).alias("strictness"),
        inline("branches"),
    )
    aggregates = F.min("strictness").alias("strictness"), F.count("*").alias("count")
    return measure(
        visits.groupBy("node").agg(F.min("market").alias("market"), *aggregates)
    )


def _descend(candidates: DataFrame, nodes: SizedTable) -> list[DataFrame]:
    """Expand candidates into the visited child nodes, pruning those with too many skills to improve a result.

    Candidates far outnumber nodes, so the nodes are broadcast to avoid a shuffle. If they exceed the broadcast
    threshold, they are broadcast one range of markets at a time, and each range produces a staged table.
    """

    def stage_children(parents: DataFrame, visited_nodes: SizedTable) -> DataFrame:
        exploded = parents.select(
            "*",
            posexplode(_remaining_skill_codes(size("codes"))).alias("skipped", "code"),
        )
        children = exploded.select(
            *_PROFILE, "salary_midpoint", *_child_node(col("code"), col("skipped"))
        )
        node_limits = replace(
            visited_nodes, rows=visited_nodes.rows.select("node", "strictness")
        )
        return stage(
            join_lookup(children, node_limits, ["node"])
            .filter("size * strictness <= 1")
            .drop("strictness")
        )

    broadcast_threshold = get_broadcast_threshold(candidates.sparkSession)
    if not broadcast_threshold < nodes.bytes <= _MOST_BROADCASTS * broadcast_threshold:
        return [stage_children(candidates, nodes)]
    num_chunks = -(-nodes.bytes // broadcast_threshold)
    chunked_nodes = checkpoint(
        nodes.rows.repartitionByRange(num_chunks, "market", "node").withColumn(
            "part", spark_partition_id()
        )
    )
    return [
        stage_children(
            candidates.filter(col("market").between(min_market, max_market)),
            SizedTable(
                chunked_nodes.filter(col("part") == chunk_id),
                row_count,
                nodes.bytes // num_chunks,
            ),
        )
        for chunk_id, min_market, max_market, row_count in chunked_nodes.groupBy("part")
        .agg(F.min("market"), F.max("market"), F.count("*"))
        .collect()
    ]


def _search_level(
    queries: DataFrame, candidates: DataFrame, nodes: SizedTable, depth: int, k: int
) -> DataFrame:
    """Search one level and return one row per query with its ``best`` matches so far and its unpruned ``branches``.

    Each node visit carries only the query's k-th best match and returns only the results that could displace it.
    """

    def with_upper_bound(branch: Column) -> Column:
        max_shared = depth + 1 + size("codes") - branch["used"]
        min_unshared = greatest(col("largest_scored") - max_shared, lit(0))
        return branch.withField("bound", max_shared / (col("size") + min_unshared))

    shortlist_size = max(_SCORED_PER_NODE, k)
    shortlists = (
        top(candidates, shortlist_size, "size", "job_id", by=["node"])
        .groupBy("node")
        .agg(
            collect_list(_candidate_struct()).alias("shortlist"),
            F.max("size").alias("largest_scored"),
        )
    )
    # A query that cannot branch keeps only each node's first branch, which has the highest bound.
    children = _child_nodes(when(_can_branch(), _LONGEST_BRANCHING).otherwise(1))
    child_branches = when(
        size("shortlist") == shortlist_size, transform(children, with_upper_bound)
    )
    visits = queries.select(
        *_PROFILE, get("best", k - 1).alias("last"), inline("branches")
    )
    joined = join_salted(
        visits,
        shortlists,
        ["node"],
        find_hot_keys(nodes.rows, ["node"], weight="count"),
    )
    better_matches = F.filter(
        _score_shortlist(),
        lambda match: (match["distance"] < 0)
        & (isnull("last") | (match < col("last"))),
    )
    viable_branches = F.filter(
        child_branches,
        lambda branch: branch["bound"] > zeroifnull(-col("last.distance")),
    )
    updates = with_computed(
        joined,
        matches=F.slice(sort_array(better_matches), 1, k),
        branches=viable_branches,
    )
    updates = updates.filter("size(matches) > 0 OR size(branches) > 0").select(
        *_SEEKER, "matches", "branches"
    )
    aggregates = [
        flatten(collect_list(name)).alias(name) for name in ("matches", "branches")
    ]
    updates = updates.repartition(*_SEEKER).groupBy(*_SEEKER).agg(*aggregates)
    all_matches = array_distinct(concat("best", coalesce("matches", array())))
    merged = queries.select(*_PROFILE, "best").join(updates, list(_SEEKER), "left")
    merged = merged.select(
        *_PROFILE,
        F.slice(sort_array(all_matches), 1, k).alias("best"),
        coalesce("branches", array()).alias("branches")
    )
    return merged.withColumn(
        "branches",
        F.filter("branches", lambda branch: branch["bound"] > _kth_best_similarity(k)),
    )


def _refine_to_quality(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    quality: float,
    completed_similarity: float,
) -> DataFrame:
    """Refine queries with long skill lists until the total, including ``completed_similarity``, meets ``quality``."""
    num_queries = queries.count()
    if num_queries <= _PANEL_SEEKERS or (1 - quality) * _PANEL_SEEKERS <= 1:
        return _search_exactly(queries, candidates, k)
    sample = stage(queries.orderBy(xxhash64("job_id")).limit(_PANEL_SEEKERS))
    exact_scores = dict(
        _search_exactly(sample, candidates, k)
        .select("job_id", _similarity_sum(k))
        .collect()
    )
    market_sizes = measure(candidates.groupBy("market").count())
    bands = range(_FIRST_BANDS)
    while True:
        queries = stage(_search_lsh_bands(queries, candidates, market_sizes, bands, k))
        approx_scores = (
            queries.filter(col("job_id").isin(*exact_scores))
            .select("job_id", _similarity_sum(k))
            .collect()
        )
        gaps = [
            exact_scores[job_id] - similarity for job_id, similarity in approx_scores
        ]
        gap_upper_bound = num_queries * (
            fmean(gaps) + 3 * stdev(gaps) / len(gaps) ** 0.5
        )
        total_similarity = completed_similarity + _total_similarity(queries, k)
        if total_similarity >= quality * (total_similarity + gap_upper_bound):
            return queries
        bands = range(bands.stop, 2 * bands.stop)


def _search_lsh_bands(
    queries: DataFrame,
    candidates: DataFrame,
    market_sizes: SizedTable,
    bands: range,
    k: int,
) -> DataFrame:
    """In each band, score a sample of the candidates whose lowest skill hashes match the query's.

    The number of hashes that must match cycles across bands, up to a limit set by the size of the market.
    """

    def assign_buckets(profiles: DataFrame) -> DataFrame:
        band = col("band")
        num_hashes = (
            band % greatest(ceil(log2(col("count") / _SCORED_PER_NODE) / 2), lit(1)) + 1
        )
        min_hashes = F.slice(
            sort_array(transform("codes", lambda code: xxhash64(code, band))),
            1,
            num_hashes,
        )
        banded = join_lookup(profiles, market_sizes, ["market"]).withColumn(
            "band", explode(lit(list(bands)))
        )
        return banded.withColumn("node", xxhash64("market", min_hashes))

    sampled = top(
        assign_buckets(candidates),
        max(_SCORED_PER_NODE, k),
        xxhash64("job_id", "band"),
        by=["node"],
    )
    shortlists = sampled.groupBy("node").agg(
        collect_list(_candidate_struct()).alias("shortlist")
    )
    return _merge(
        join_lookup(assign_buckets(queries), shortlists, ["node"], "left"),
        _score_shortlist(),
        k,
    )


def _search_exactly(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find the exact top matches for a small set of queries.

    A prefix filter limits comparisons to candidates sharing a skill early enough in the query's list to make the top k.
    """
    probes = queries.select(
        *_PROFILE, "best", posexplode("codes").alias("skipped", "code")
    )
    probes = probes.filter(
        (size("codes") - col("skipped")) / col("size") >= _kth_best_similarity(k)
    )
    inverted_index = candidates.select(
        "market", explode("codes").alias("code"), _candidate_struct().alias("candidate")
    )
    first_shared_code = array_max(array_intersect("codes", "candidate.codes"))
    pairs = join_skewed(inverted_index, probes, ["market", "code"]).filter(
        col("code") == first_shared_code
    )
    match = _match_struct(col("candidate"), _count_shared_skills(col("candidate")))
    top_matches = top(pairs.withColumn("match", match), k, "match", by=["job_id"])
    return _merge(top_matches, array("match"), k)


def _candidate_struct() -> Column:
    return struct(*_PROFILE, "salary_midpoint")


def _score_shortlist() -> Column:
    return coalesce(
        zip_with(
            "shortlist", transform("shortlist", _count_shared_skills), _match_struct
        ),
        array(),
    )


def _count_shared_skills(candidate: Column) -> Column:
    return size(array_intersect("codes", candidate["codes"]))


def _match_struct(candidate: Column, shared: Column) -> Column:
    """Build a match struct that sorts best first. Node hashes can collide, so the market is checked again."""
    similarity = shared / (col("size") + candidate["size"] - shared)
    return struct(
        when(candidate["market"] == col("market"), -similarity).alias("distance"),
        candidate["job_id"].alias("comparable_job_id"),
        candidate["salary_midpoint"].alias("comparable_salary"),
    )


def _merge(rows: DataFrame, matches: Column, k: int, *extra_aggs: Column) -> DataFrame:
    """Merge each row's ``matches`` into its query's ``best``, keeping the top ``k``."""

    def take_top_k(match_array: Column) -> Column:
        return F.slice(sort_array(match_array), 1, k)

    new_matches = flatten(
        collect_list(take_top_k(F.filter(matches, lambda match: match["distance"] < 0)))
    )
    best = take_top_k(array_distinct(concat(first("best"), new_matches)))
    return rows.groupBy(*_PROFILE).agg(best.alias("best"), *extra_aggs)


def _similarity_sum(k: int) -> Column:
    return sum(_kth_best_similarity(rank) for rank in range(1, k + 1))


def _total_similarity(queries: DataFrame, k: int) -> float:
    return queries.agg(zeroifnull(F.sum(_similarity_sum(k)))).first()[0]


def _progress_metrics(k: int) -> list[Column]:
    """Return aggregates for the total similarity so far and an upper bound on the gain from all open branches."""
    similarities = [_kth_best_similarity(rank) for rank in range(1, k + 1)]
    gains = [
        greatest(array_max("branches.bound") - similarity, lit(0.0))
        for similarity in similarities
    ]
    return [zeroifnull(F.sum(sum(terms))) for terms in (similarities, gains)]


def _explode_ranked_matches(queries: DataFrame) -> DataFrame:
    return queries.select("job_id", posexplode("best").alias("place", "match")).select(
        "job_id",
        "match.comparable_job_id",
        (-col("match.distance")).alias("similarity"),
        "match.comparable_salary",
        (col("place") + 1).alias("rank"),
    )
