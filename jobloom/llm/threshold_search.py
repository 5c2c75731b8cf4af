"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, PODS 2001).

Each dimension has a list of candidates sorted by that component. A search scans a list in descending order where the
anchor (the query vector) is positive and in ascending order where it is negative, scoring each new candidate by random
access. No unseen candidate can exceed the threshold, which is the score of the components at the current depth.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# The step size grows by 50% per iteration, so a search needs few NumPy calls and reads little more than necessary.
_INITIAL_STEP_SIZE = 16

# (negated score, candidate id), so that better hits sort first.
Hit = tuple[int, int]


@dataclass
class ScoreWindow:
    """The running top ``k`` candidates with scores between ``low`` and ``high``, inclusive."""

    k: int
    low: int
    high: int
    _hits: list[Hit] = field(default_factory=list)

    @property
    def best(self) -> list[tuple[int, int]]:
        """The (score, id) pairs, best first."""
        return [
            (-negated_score, candidate_id) for negated_score, candidate_id in self._hits
        ]

    def floor(self) -> int:
        """Return the lowest score that can still qualify. A tie with the k-th score can, as the smaller id wins."""
        return -self._hits[-1][0] if len(self._hits) == self.k else self.low

    def offer(self, sorted_hits: list[Hit]) -> None:
        start = bisect_left(sorted_hits, (-self.high,))
        hits_in_range = [
            hit for hit in sorted_hits[start : start + self.k] if -hit[0] >= self.low
        ]
        self._hits = sorted(self._hits + hits_in_range)[: self.k]


class SortedLists:
    """An index over a block of integer vectors, with one sorted candidate list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.concatenate((ascending, ascending[:, ::-1]))

    def search(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: Sequence[ScoreWindow]
    ) -> int:
        """Fill the windows with the anchor's top eligible candidates, and return the number of candidates scored.

        A window is complete once the threshold is strictly below its k-th score, or below ``low`` if it is not full.
        """
        # An all-zero anchor gives every candidate the same score, so scanning any single list is enough.
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.intp)
        weights = anchor[dimensions]
        list_indices = dimensions + len(anchor) * (weights > 0)
        unseen = eligible.copy()
        num_candidates = np.count_nonzero(eligible)
        active_windows = [window for window in windows if window.low <= window.high]
        depth = num_scored = 0
        while active_windows and num_scored < num_candidates:
            batch = self._lists[
                list_indices, depth : depth + _INITIAL_STEP_SIZE + depth // 2
            ]
            previously_unseen = unseen.copy()
            unseen[batch.ravel()] = False
            new_indices = np.flatnonzero(previously_unseen != unseen)
            scores = np.einsum(
                "ij,j->i", self._vectors.take(new_indices, axis=0), anchor
            )
            qualifying = np.flatnonzero(
                scores >= min(window.floor() for window in active_windows)
            )
            hits = sorted(
                zip(
                    (-scores[qualifying]).tolist(),
                    self._ids[new_indices[qualifying]].tolist(),
                )
            )
            for window in active_windows:
                window.offer(hits)
            threshold = int(self._vectors[batch[:, -1], dimensions] @ weights)
            active_windows = [
                window for window in active_windows if threshold >= window.floor()
            ]
            depth = depth + batch.shape[1]
            num_scored = num_scored + len(new_indices)
        return num_scored
