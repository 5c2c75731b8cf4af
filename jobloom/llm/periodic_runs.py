"""Detect and collapse periodic runs in text, such as a phrase repeated many times by a generator or scraper.

Each text's word ids are compressed into a Re-Pair grammar. Every run crosses the boundary between the left and right
children of the lowest rule that covers it, so only boundary-crossing runs are computed, once per rule. These are then
copied to every occurrence of the rule in the derivation, and overlapping segments with the same period are merged into
maximal runs. Texts are processed independently, so no shuffle is needed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobloom.llm.arrays import (
    binary_array,
    list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    make_text_udf,
    concat_ranges,
    struct_array,
)
from jobloom.llm.corpus import text_or_empty
from jobloom.llm.re_pair import Grammar, compress
from jobloom.llm.words import Words, mix64, split_words

_RESULT_SCHEMA = """
    n_words bigint, n_dropped bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string
"""
_SLICE_BYTES = 1 << 20
_WORDS_PER_STEP = 1 << 21
# Any odd number works as the base of a polynomial hash modulo 2 ** 64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Half-open intervals of a sequence, each with its smallest period."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def collapse_runs(
    docs: DataFrame, *, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse each run to one period and return ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` and the new ``text``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least ``min_words`` words
    that repeats its smallest period at least ``min_repeats`` times. ``runs`` lists the ``start``, ``length`` and
    ``period`` of each run in words, sorted by start and then period; runs may overlap and nest. A word is dropped,
    along with its preceding whitespace, if it falls after the first period of any run that contains it.

    A null or blank text has no words and no runs, and duplicate rows get identical results. Each text is processed as
    a single in-memory array, using about 100 bytes per word, or 230 if the whole text is one run.
    """
    if min_repeats < 4:
        raise ValueError(
            "a run needs at least four repeats, so that two lie on one side of any boundary within it"
        )
    collapse_udf = make_text_udf(
        partial(_collapse_batch, min_repeats=min_repeats, min_words=min_words),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )
    return docs.select("doc_id", collapse_udf(text_or_empty()).alias("found")).select(
        "doc_id", "found.*"
    )


def find_runs(
    word_ids: np.ndarray, doc_indices: np.ndarray, min_repeats: int, min_words: int
) -> Runs:
    """Find all runs in concatenated documents, sorted by start and period. ``doc_indices`` maps words to documents."""
    vocab_size = int(word_ids.max(initial=0)) + 1
    doc_word_keys = doc_indices * vocab_size + word_ids
    # Every bigram in a run occurs more than once, so the segments between unique bigrams are compressed separately.
    _, pair_ids, pair_counts = np.unique(
        doc_word_keys[:-1] * vocab_size + word_ids[1:],
        return_inverse=True,
        return_counts=True,
    )
    has_next = np.zeros(len(word_ids), bool)
    has_next[:-1] = (pair_counts[pair_ids] > 1) & (doc_indices[:-1] == doc_indices[1:])
    positions = np.flatnonzero(has_next | np.roll(has_next, 1))
    symbols = np.unique(doc_word_keys[positions], return_inverse=True)[1]

    grammar = compress(symbols, has_next[positions])
    rules, crossing_runs = _find_crossing_runs(symbols, grammar, min_repeats, min_words)
    starts, ends, periods = _merged(_expand_rule_runs(grammar, rules, crossing_runs))
    order = np.lexsort((periods, starts))
    return Runs(
        positions[starts[order]], positions[ends[order] - 1] + 1, periods[order]
    )


def _collapse_batch(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    words = split_words(texts)
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    doc_indices = words.owners()
    starts, ends, periods = find_runs(word_ids, doc_indices, min_repeats, min_words)
    drop_indices = np.flatnonzero(
        _build_coverage_mask(starts + periods, ends, len(word_ids))
    )
    runs = struct_array(
        start=starts - words.offsets[doc_indices[starts]],
        length=ends - starts,
        period=periods,
    )
    return struct_array(
        n_words=words.counts(),
        n_dropped=np.bincount(doc_indices[drop_indices], minlength=len(texts)),
        runs=list_array(runs, np.searchsorted(starts, words.offsets)),
        text=_remove_words(words, drop_indices),
    )


def _find_crossing_runs(
    symbols: np.ndarray, grammar: Grammar, min_repeats: int, min_words: int
) -> tuple[np.ndarray, Runs]:
    """Return rule ids and the runs crossing their boundaries, clipped to the rule's expansion and relative to its start.

    Such a run contains a square (two full periods) that starts or ends at the boundary. Candidate squares are extended
    shortest first. A longer square inside the span just found only repeats its period, so it is skipped; few others exist.
    """
    square_filter = _SquareHashFilter(symbols)
    long_rules = np.flatnonzero(grammar.lengths >= min_words)
    batch_ids = np.cumsum(grammar.lengths[long_rules]) // _WORDS_PER_STEP
    results = [np.zeros((4, 0), np.int64)]
    for rule_batch in np.split(long_rules, np.flatnonzero(np.diff(batch_ids)) + 1):
        max_periods = grammar.lengths[rule_batch] // min_repeats
        candidate_rules = np.repeat(rule_batch, max_periods)
        candidate_periods = concat_ranges(1, max_periods)
        boundaries = grammar.examples[candidate_rules] + grammar.splits[candidate_rules]
        for square_starts in (boundaries, boundaries - 2 * candidate_periods):
            offsets = square_starts - grammar.examples[candidate_rules]
            in_bounds = np.flatnonzero(
                (offsets >= 0)
                & (offsets + 2 * candidate_periods <= grammar.lengths[candidate_rules])
            )
            pending = in_bounds[
                square_filter.may_start_at(
                    square_starts[in_bounds], candidate_periods[in_bounds]
                )
            ]
            while len(pending):
                rules, shortest, rule_indices = np.unique(
                    candidate_rules[pending], return_index=True, return_inverse=True
                )
                periods = candidate_periods[pending[shortest]]
                splits = grammar.splits[rules]
                starts, ends = _extend_periods(
                    symbols, grammar, rules, offsets[pending[shortest]], periods
                )
                long_enough = ends - starts >= np.maximum(
                    min_words, min_repeats * periods
                )
                is_run = long_enough & (starts < splits) & (ends > splits)
                results.append(np.stack((rules, starts, ends, periods))[:, is_run])

                square_ends = offsets[pending] + 2 * candidate_periods[pending]
                is_uncovered = (offsets[pending] < starts[rule_indices]) | (
                    square_ends > ends[rule_indices]
                )
                is_uncovered[shortest] = False
                pending = pending[is_uncovered]
    rules, *runs = np.concatenate(results, axis=1)
    return rules, Runs(*runs)


class _SquareHashFilter:
    """Polynomial hash prefilter for squares. Collisions only cost time, since every match is then verified exactly."""

    def __init__(self, symbols: np.ndarray):
        self._powers = np.cumprod(np.full(len(symbols), _HASH_BASE))
        self._sums = np.cumsum(np.append(np.uint64(0), mix64(symbols) * self._powers))

    def may_start_at(self, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
        start, middle, end = (self._sums[places + step * periods] for step in range(3))
        return (middle - start) * self._powers[periods - 1] == end - middle


def _extend_periods(
    symbols: np.ndarray,
    grammar: Grammar,
    rules: np.ndarray,
    offsets: np.ndarray,
    periods: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the maximal periodic span around each offset, within its rule's expansion."""
    # Reserve one extra position as a sentinel for the end of each expansion.
    sizes = grammar.lengths[rules] - periods + 1
    bounds = counts_to_offsets(sizes)
    positions = concat_ranges(grammar.examples[rules], sizes)
    is_mismatch = symbols[positions] != symbols.take(
        positions + np.repeat(periods, sizes), mode="clip"
    )
    is_mismatch[bounds[1:] - 1] = True
    mismatches = np.append(-1, np.flatnonzero(is_mismatch))
    next_mismatch = np.searchsorted(mismatches, bounds[:-1] + offsets)
    return (
        mismatches[next_mismatch - 1] + 1 - bounds[:-1],
        mismatches[next_mismatch] + periods - bounds[:-1],
    )


def _expand_rule_runs(grammar: Grammar, rules: np.ndarray, runs: Runs) -> Runs:
    """Copy each rule's runs to every occurrence of that rule in the derivation."""
    runs_per_rule = np.bincount(rules, minlength=len(grammar.lengths))
    runs_per_node = runs_per_rule[grammar.node_rules]
    run_indices = np.argsort(rules)[
        concat_ranges(
            counts_to_offsets(runs_per_rule)[grammar.node_rules], runs_per_node
        )
    ]
    shifts = grammar.node_starts[counts_to_parent_indices(runs_per_node)]
    return Runs(
        runs.starts[run_indices] + shifts,
        runs.ends[run_indices] + shifts,
        runs.periods[run_indices],
    )


def _merged(pieces: Runs) -> Runs:
    """Merge same-period segments that overlap by at least one period; distinct runs of that period overlap by less."""
    order = np.lexsort((pieces.starts, pieces.periods))
    starts, ends, periods = (values[order] for values in pieces)
    period_offsets = periods * (2 * ends.max(initial=0))
    running_max_end = np.maximum.accumulate(period_offsets + ends)
    group_starts = np.flatnonzero(
        period_offsets + starts + periods > np.append(0, running_max_end)[:-1]
    )
    return Runs(
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
        periods[group_starts],
    )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:-1] > 0


def _remove_words(words: Words, drop_indices: np.ndarray) -> pa.Array:
    """Remove the given words and their preceding whitespace. ``drop_indices`` must not include a text's first word."""
    starts = words.ends[drop_indices - 1]
    sizes = words.ends[drop_indices] - starts
    bounds = (
        words.bounds
        - counts_to_offsets(sizes)[np.searchsorted(drop_indices, words.offsets)]
    )
    return binary_array(
        np.delete(words.data, concat_ranges(starts, sizes)), bounds
    ).view(pa.string())
