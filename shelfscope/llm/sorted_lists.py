"""Top-k inner product search within score windows, using the threshold algorithm.

Candidates are sorted by their component in each dimension. A search scans a list in descending
order where the anchor's component is positive, and in ascending order where it is negative. Each
candidate seen is scored exactly. No unseen candidate can score above the threshold, which is the
anchor's inner product with the last components scanned (Fagin, Lotem and Naor, 2001).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfscope.llm.vectors import max_abs_value

# The scan depth grows by this factor on each iteration to keep the iteration count low.
_GROWTH_FACTOR = 4


class Matches(NamedTuple):
    """The top candidates, ordered by window, and the number of candidates scored."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


class SortedLists:
    """Per-dimension candidate index for anchors with component magnitudes up to `max_weight`."""

    def __init__(self, vectors: np.ndarray, max_weight: int):
        max_abs = max_abs_value(vectors)
        bound = vectors.shape[1] * max_abs * max_weight
        self._vectors = vectors.astype(
            np.result_type(np.int32, np.min_scalar_type(-bound - 1))
        )
        ascending = np.argsort(
            vectors.T.astype(np.min_scalar_type(-max_abs - 1), "C"), kind="stable"
        )
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self,
        anchor: np.ndarray,
        windows: Sequence[tuple],
        k: int,
        is_eligible: np.ndarray,
    ) -> Matches:
        """Return the top `k` eligible candidates in each (min, max) score window.

        Ties are broken by the lowest row index. An unseen candidate could equal the threshold and
        win a tie, so the scan stops early only when the threshold is strictly below the kth score
        of every full window and the lower bound of every unfilled window.
        """
        weights = anchor.astype(self._vectors.dtype)
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.intp)
        directions = (anchor[dimensions] > 0).astype(np.intp)
        min_scores, max_scores = np.array(windows).T
        is_unseen = is_eligible.copy()
        n_eligible = np.count_nonzero(is_eligible)
        n_scored = 0
        rows = scores = window_indices = top_indices = np.zeros(0, np.int64)
        depth = 0
        while n_scored < n_eligible:
            batch = self._lists[
                directions, dimensions, depth : max(k, depth * _GROWTH_FACTOR)
            ]
            depth += batch.shape[1]
            in_batch = np.zeros(len(is_unseen), bool)
            in_batch[batch] = True
            new_rows = np.flatnonzero(in_batch & is_unseen)
            is_unseen[new_rows] = False
            n_scored += len(new_rows)

            new_scores = np.einsum(
                "ij,j->i", self._vectors.take(new_rows, axis=0), weights
            )
            in_range = (new_scores >= min_scores.min()) & (
                new_scores <= max_scores.max()
            )
            retained_indices = np.unique(top_indices)
            rows = np.concatenate([rows[retained_indices], new_rows[in_range]])
            scores = np.concatenate([scores[retained_indices], new_scores[in_range]])
            order = np.lexsort((rows, -scores))
            rows, scores = rows[order], scores[order]

            window_starts = np.searchsorted(-scores, -max_scores)
            n_matches = np.searchsorted(-scores, -min_scores, "right") - window_starts
            window_indices, ranks = np.nonzero(np.arange(k) < n_matches[:, None])
            top_indices = window_starts[window_indices] + ranks
            threshold = self._vectors[batch[:, -1], dimensions] @ weights[dimensions]
            kth_scores = scores[top_indices[ranks == k - 1]]
            unfilled_mins = min_scores[n_matches < k]
            if (threshold < kth_scores).all() and (threshold < unfilled_mins).all():
                break
        return Matches(window_indices, rows[top_indices], scores[top_indices], n_scored)
