"""Near-duplicate detection for postings that reword an earlier posting.

Postings are assigned to buckets (the ``shelf`` column), and each is compared only with earlier postings in the buckets
it probes. Buckets are scoped to one *site*, a company at one location, and are built in one of two ways.

By default a bucket is a MinHash LSH band, which covers many shingles at once. Postings that merely share boilerplate
sentences therefore rarely collide, and a short sketch filters out most false positives before their shingles are
joined. A site's bands are matched within one task; they are shuffled only if the site is too large for that.

The exact search uses the prefix, length and positional filters of Xiao, Wang, Lin and Yu (WWW 2008). Shingles are
ordered rarest first. The overlap of two postings cannot exceed the number of shingles each has ``left`` from their
first shared shingle on. Buckets are keyed by shingle, set size and that count, and the filters apply to bucket pairs.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from jobloom.cleaning.standardize import normalize_strings
from jobloom.functions.text import words
from jobloom.operators.joins import (
    find_hot_keys,
    join_lookup,
    join_skewed,
    with_shard_count,
)
from jobloom.operators.minhash import (
    SMALL_BUCKET_SIZE,
    find_band_collisions,
    may_be_similar,
    signature,
)
from jobloom.operators.projection import with_computed
from jobloom.operators.ranking import first_per_key
from jobloom.operators.timeline import Timeline
from jobloom.session import get_max_group_rows
from jobloom.sources.workspace import checkpoint, measure, stage

_SITE = ["company", "location"]
_PHRASE_WORDS = 3

# Small sites share a task, in groups sized at this fraction of the row limit for a single site.
_BUCKET_SHARE = 0.1

# Factor by which the probe depth within a bucket grows on each pass.
_REACH_GROWTH = 8

# Tolerance on the bounds, so that floating-point rounding cannot exclude a pair exactly at the threshold.
_SLACK = 1e-9


def reworded_reposts(
    postings: DataFrame, threshold: float = 0.7, *, exact: bool = False
) -> DataFrame:
    """Match each near-duplicate posting to an earlier one of its company and location, with their similarity.

    Similarity is the exact Jaccard index of the full descriptions' three-word shingles. Each posting probes a growing
    number of earlier postings in its buckets until one matches or none remain, so a large cluster of near-duplicates
    costs only a few comparisons per member. About 2% of reposts right at the threshold are missed, and very few of the
    more similar ones. With ``exact`` none are missed, but postings without a rare shingle may be compared pairwise.
    """
    shingled = stage(_with_shingles(postings))
    text_counts = shingled.groupBy(*_SITE, "wording").agg(
        F.min("seq").alias("earlier_seq"), count("*").alias("count")
    )
    duplicate_texts = measure(text_counts.filter("count > 1"))
    is_duplicate = coalesce(col("seq") > col("earlier_seq"), lit(False))

    def with_earlier_seq(df: DataFrame) -> DataFrame:
        return join_lookup(
            df,
            duplicate_texts,
            [*_SITE, "wording"],
            "left",
            key_counts=duplicate_texts.rows,
        ).drop("count")

    exact_duplicates = (
        with_earlier_seq(shingled.drop("phrases"))
        .filter(is_duplicate)
        .select("seq", "earlier_seq", lit(1.0).alias("similarity"))
    )
    if exact:
        multi_text_sites = text_counts.groupBy(*_SITE).count().filter("count > 1")
        deduplicated = join_lookup(
            with_earlier_seq(shingled).filter(~is_duplicate),
            multi_text_sites,
            _SITE,
            "left_semi",
        )
        members = stage(_assign_prefix_buckets(deduplicated, threshold))
        return reduce(
            DataFrame.union,
            _probe_buckets(
                _build_bucket_probes(members, threshold), members, shingled, threshold
            ),
            exact_duplicates,
        )

    hot_keys = find_hot_keys(shingled, _SITE)
    with_shards = (
        shingled.withColumn("_shards", lit(1))
        if hot_keys is None
        else with_shard_count(shingled, _SITE, hot_keys)
    )
    collisions = stage(
        _find_site_band_collisions(with_shards.filter("_shards = 1"), threshold)
    )
    members = collisions.dropna(subset="shelf").drop("earlier_seq")
    if hot_keys is not None:
        deduplicated = with_earlier_seq(
            with_shards.filter("_shards > 1").drop("_shards")
        ).filter(~is_duplicate)
        members = members.unionByName(stage(_banded(deduplicated, threshold)))
    probes = members.filter("place > 0").drop("place")
    small_bucket_pairs = collisions.dropna(subset="earlier_seq")
    return reduce(
        DataFrame.union,
        _probe_buckets(probes, members, shingled, threshold, small_bucket_pairs),
        exact_duplicates,
    )


def _with_shingles(postings: DataFrame) -> DataFrame:
    """Compute each posting's shingle hashes (``phrases``) and full-text hash (``wording``).

    Postings without a company, a location or enough words for one shingle are dropped.
    """

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            *[get("words", start + offset) for offset in range(_PHRASE_WORDS)]
        )

    normalized = normalize_strings(
        postings.select("seq", *_SITE, "description_snippet")
    ).dropna(subset=_SITE)
    tokenized = with_computed(normalized, words=words("description_snippet")).filter(
        size("words") >= _PHRASE_WORDS
    )
    starts = sequence(lit(0), size("words") - _PHRASE_WORDS)
    shingles = array_distinct(transform(starts, hash_shingle))
    return tokenized.select(
        "seq", *_SITE, shingles.alias("phrases"), xxhash64("words").alias("wording")
    )


def _find_site_band_collisions(shingled: DataFrame, threshold: float) -> DataFrame:
    """Run ``find_band_collisions`` on postings whose sites each fit in a single task."""
    num_groups = (
        int(
            shingled.count()
            / (_BUCKET_SHARE * get_max_group_rows(shingled.sparkSession))
        )
        + 1
    )
    shingle_sets = shingled.select("seq", xxhash64(*_SITE), "wording", "phrases").toDF(
        "seq", "scope", "digest", "hashes"
    )
    return find_band_collisions(shingle_sets, threshold, num_groups)


def _banded(shingled: DataFrame, threshold: float) -> DataFrame:
    """Return a posting's ``sketch``, bucket (``shelf``) and position (``place``) for each LSH band it shares."""
    signatures = stage(
        shingled.select(
            "seq", *_SITE, signature(col("phrases"), threshold).alias("signature")
        )
    )
    bands = signatures.withColumn("band", explode("signature.bands"))
    bands = bands.select("seq", xxhash64(*_SITE, "band").alias("shelf"))
    shared_buckets = measure(bands.groupBy("shelf").count().filter("count > 1"))
    members = _with_bucket_position(
        join_lookup(
            bands,
            shared_buckets,
            ["shelf"],
            "left_semi",
            key_counts=shared_buckets.rows,
        )
    )
    return members.join(signatures.select("seq", "signature.sketch"), "seq")


def _assign_prefix_buckets(shingled: DataFrame, threshold: float) -> DataFrame:
    """Return a posting's bucket (``shelf``) and position (``place``) for each shared shingle in its prefix.

    The prefix holds the shingles that could be the first one shared with a match.
    """
    shingles = shingled.select("seq", *_SITE, size("phrases").alias("size"), "phrases")
    shingles = shingles.withColumn("phrase", explode("phrases"))
    shingles = shingles.select(
        "seq", "size", xxhash64(*_SITE, "phrase").alias("phrase")
    )
    shared_shingles = measure(shingles.groupBy("phrase").count().filter("count > 1"))
    num_remaining = row_number().over(
        Window.partitionBy("seq").orderBy(desc("count"), "phrase")
    )
    members = (
        join_lookup(
            shingles, shared_shingles, ["phrase"], key_counts=shared_shingles.rows
        )
        .select("seq", "phrase", "size", num_remaining.alias("left"))
        .filter(col("left") >= threshold * col("size") - _SLACK)
        .withColumn("shelf", xxhash64("phrase", "size", "left"))
    )
    return _with_bucket_position(members)


def _with_bucket_position(members: DataFrame) -> DataFrame:
    return (
        Timeline.of(members, ["shelf"], ["seq"]).with_total_before("place", lit(1)).rows
    )


def _build_bucket_probes(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each posting with the buckets that could reach the minimum overlap and contain an earlier posting."""
    buckets = members.filter("place = 0").select(
        "phrase", "shelf", "size", "left", col("seq").alias("first_seq")
    )
    own_buckets = buckets.selectExpr(
        "phrase", "shelf AS own_shelf", "size AS own_size", "left AS own_left"
    )
    min_overlap = threshold / (1 + threshold) * (col("size") + col("own_size"))
    bucket_pairs = join_skewed(own_buckets, buckets, ["phrase"]).filter(
        least("left", "own_left") >= min_overlap - _SLACK
    )
    memberships = members.selectExpr("seq", "shelf AS own_shelf")
    probes = join_lookup(
        memberships,
        bucket_pairs.select("own_shelf", "shelf", "first_seq"),
        ["own_shelf"],
    )
    return probes.filter("first_seq < seq").select("seq", "shelf")


def _probe_buckets(
    probes: DataFrame,
    members: DataFrame,
    shingled: DataFrame,
    threshold: float,
    small_bucket_pairs: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the matches of each pass. A probe stops once its posting matches or its bucket has no earlier ones left.

    The precomputed ``small_bucket_pairs`` are verified in the pass that reaches their position (``place``).
    """
    is_candidate = col("earlier_seq") < col("seq")
    if "sketch" in probes.columns:
        is_candidate &= may_be_similar(col("sketch"), col("earlier_sketch"), threshold)
    earlier = members.select(*probes.columns, "place")
    earlier = earlier.withColumnsRenamed(
        {"seq": "earlier_seq", "sketch": "earlier_sketch"}
    )
    checked_pairs, start, end = [], 0, 2
    while True:
        joined = join_lookup(
            probes, earlier.filter(col("place").between(start, end - 1)), ["shelf"]
        )
        should_continue = (col("earlier_seq") < col("seq")) & (col("place") == end - 1)
        next_probe = when(should_continue, struct(*probes.columns)).alias("onward")
        joined = stage(
            joined.filter(is_candidate | should_continue).select(
                "seq", "earlier_seq", is_candidate.alias("tries"), next_probe
            )
        )
        pairs = joined.filter("tries").select("seq", "earlier_seq")
        if small_bucket_pairs is not None:
            pairs = pairs.union(
                small_bucket_pairs.filter(col("place") < end).select(pairs.columns)
            )
        pairs = pairs.distinct()
        new_pairs = reduce(
            lambda acc, checked: acc.join(checked, pairs.columns, "left_anti"),
            checked_pairs,
            pairs,
        )
        matches = checkpoint(_verified(stage(new_pairs), shingled, threshold))
        yield matches
        unmatched = joined.dropna(subset="onward").join(matches, "seq", "left_anti")
        remaining_probes = measure(unmatched.select("onward.*"), stage)
        if small_bucket_pairs is not None:
            remaining_pairs = small_bucket_pairs.filter(col("place") >= end).join(
                matches, "seq", "left_anti"
            )
            small_bucket_pairs = (
                stage(remaining_pairs) if end < SMALL_BUCKET_SIZE else None
            )
        if not remaining_probes.count and (
            small_bucket_pairs is None or small_bucket_pairs.isEmpty()
        ):
            return
        probes = remaining_probes.rows
        checked_pairs = [*checked_pairs, pairs]
        start = end
        end = end * _REACH_GROWTH


def _verified(
    candidates: DataFrame, shingled: DataFrame, threshold: float
) -> DataFrame:
    """Return each posting's most similar candidate, if it meets the threshold.

    Shingles are joined only for postings that appear in a candidate pair.
    """
    candidate_seqs = measure(
        candidates.select(explode(array("seq", "earlier_seq")).alias("seq")).distinct()
    )
    shingled = stage(
        shingled.join(candidate_seqs.hinted(candidate_seqs.rows), "seq", "left_semi")
    )
    earlier = shingled.select(
        col("seq").alias("earlier_seq"), *_SITE, col("phrases").alias("earlier_phrases")
    )
    overlap = size(array_intersect("phrases", "earlier_phrases"))
    similarity = overlap / (size("phrases") + size("earlier_phrases") - overlap)
    scored = (
        candidates.join(shingled, "seq")
        .join(earlier, ["earlier_seq", *_SITE])
        .select("seq", "earlier_seq", similarity.alias("similarity"))
    )
    return first_per_key(
        scored.filter(col("similarity") >= threshold),
        ["seq"],
        desc("similarity"),
        "earlier_seq",
    )
