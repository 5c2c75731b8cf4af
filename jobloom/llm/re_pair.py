"""Re-Pair grammar compression (Larsson and Moffat, 1999), vectorized over many sequences with NumPy.

Re-Pair replaces the most frequent adjacent pair with a new symbol until no pair occurs twice. A pair that is more
frequent than every pair overlapping it keeps all its occurrences until it is replaced, because replacements only create
less frequent pairs. All such pairs are therefore replaced in one pass, with ties broken by hash to keep the number of
passes low.
"""

from typing import NamedTuple

import numpy as np

from jobloom.llm.words import mix64


class Grammar(NamedTuple):
    """Binary production rules and their occurrences in the derivation.

    Rule ``r`` expands to the ``lengths[r]`` input symbols starting at ``examples[r]``; the first ``splits[r]`` come
    from its left child. Derivation node ``n`` applies rule ``node_rules[n]`` at position ``node_starts[n]``.
    """

    examples: np.ndarray
    splits: np.ndarray
    lengths: np.ndarray
    node_rules: np.ndarray
    node_starts: np.ndarray


def compress(symbols: np.ndarray, has_next: np.ndarray) -> Grammar:
    """Build a grammar that derives each sequence from one symbol. ``has_next`` is false at each sequence's last symbol.

    Symbols are numbered from 0. Those remaining after Re-Pair are combined into a balanced tree of additional rules.
    """
    builder = _GrammarBuilder(symbols, has_next)
    while len(pair_positions := builder.dominant_pairs()):
        builder.replace(pair_positions)
    while len(
        pair_positions := _select_alternate_positions(np.flatnonzero(builder.linked))
    ):
        builder.replace(pair_positions)
    return Grammar(*map(np.concatenate, zip(*builder.sweeps)))


class _GrammarBuilder:
    """Holds the partially rewritten sequences and the rules created so far."""

    def __init__(self, symbols: np.ndarray, has_next: np.ndarray):
        self.symbols = symbols.astype(np.int64)
        self.linked = has_next.copy()
        self.sweeps = [Grammar(*np.zeros((5, 0), np.int64))]
        self._terminals = self._alphabet = int(symbols.max(initial=0)) + 1
        self._bounds = np.arange(len(symbols) + 1)
        # A unique pair stays unique even after its symbols are merged into other rules, so it is not counted again.
        self._may_repeat = has_next.copy()

    def dominant_pairs(self) -> np.ndarray:
        """Return the positions of repeated pairs that outrank every pair overlapping any of their occurrences."""
        positions = np.flatnonzero(self._may_repeat)
        keys, pair_ids, counts = np.unique(
            self._keys(positions), return_inverse=True, return_counts=True
        )
        self._may_repeat[positions[counts[pair_ids] < 2]] = False
        # Pairs overlap within a run of identical symbols, so only every other occurrence can be replaced.
        is_replaceable = self.symbols[positions] != self.symbols[positions + 1]
        is_replaceable[
            np.searchsorted(
                positions, _select_alternate_positions(positions[~is_replaceable])
            )
        ] = True
        counts = np.bincount(pair_ids[is_replaceable], minlength=len(keys))
        ranks = np.argsort(np.lexsort((mix64(keys), counts)))

        overlaps = np.flatnonzero((np.diff(positions) == 1) & (np.diff(pair_ids) != 0))
        left = pair_ids[overlaps]
        right = pair_ids[overlaps + 1]
        is_dominant = counts >= 2
        is_dominant[np.where(ranks[left] < ranks[right], left, right)] = False
        return positions[is_dominant[pair_ids] & is_replaceable]

    def replace(self, places: np.ndarray) -> None:
        """Replace the pairs at the given positions, creating one rule per distinct pair. The pairs must not overlap."""
        _, first_indices, pair_ids = np.unique(
            self._keys(places), return_index=True, return_inverse=True
        )
        start, middle, end = (
            self._bounds[places[first_indices] + step] for step in range(3)
        )
        rules = self._alphabet - self._terminals + pair_ids
        self.sweeps.append(
            Grammar(start, middle - start, end - start, rules, self._bounds[places])
        )
        self.symbols[places] = self._alphabet + pair_ids
        self._alphabet += len(first_indices)
        self.symbols, self._bounds = np.delete(self.symbols, places + 1), np.delete(
            self._bounds, places + 1
        )
        self.linked, self._may_repeat = np.delete(self.linked, places), np.delete(
            self._may_repeat, places
        )

    def _keys(self, places: np.ndarray) -> np.ndarray:
        return self.symbols[places] * self._alphabet + self.symbols[places + 1]


def _select_alternate_positions(places: np.ndarray) -> np.ndarray:
    """Select every other position from each run of consecutive positions, starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[(places - run_starts) % 2 == 0]
