"""Streaming top-k selection per query over tiles of scores."""

import numpy as np

from clickrank.llm.kernels.arrays import ranges, run_bounds

LONG = np.iinfo(np.int64)


class TopKAccumulator:
    """Tracks the top `k` scores for queries indexed from 0. Ties go to the smaller id.

    `floors` holds each query's minimum qualifying score, which rises once it has `k` results.
    Results are independent of insertion order, and repeated candidates are deduplicated.
    """

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors, self.k = min_scores.copy(), k
        self._last_ids = np.full(len(min_scores), LONG.max)
        self._entries = [(np.zeros(0, np.int64), np.zeros(0, np.int64), min_scores[:0])]
        self._unsettled = 0

    def contenders(
        self, query_idx: np.ndarray, scores: np.ndarray, margins: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) indices of scores within the margin of each query's top k.

        `scores` has one row per query. All ties with a row's k-th largest score are kept so that
        they can be broken by id.
        """
        margins = np.broadcast_to(margins, len(query_idx))
        is_candidate = scores >= (self.floors[query_idx] - margins)[:, None]
        rows_to_prune = np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > 2 * self.k
        )
        if len(rows_to_prune):
            row_scores = scores[rows_to_prune]
            kth_scores = np.partition(row_scores, -self.k, axis=1)[:, -self.k]
            is_candidate[rows_to_prune] = (
                row_scores >= (kth_scores - margins[rows_to_prune])[:, None]
            )
        return np.divmod(np.flatnonzero(is_candidate), scores.shape[1])

    def add_tile(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add a matrix of exact scores with one row per query and one column per id."""
        rows, columns = self.contenders(query_idx, scores)
        self.add(query_idx[rows], ids[columns], scores[rows, columns])

    def add(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add exact scores for individual (query, id) pairs."""
        min_scores = self.floors[query_idx]
        qualifies = (scores > min_scores) | (scores == min_scores) & (
            ids <= self._last_ids[query_idx]
        )
        self._entries.append((query_idx[qualifies], ids[qualifies], scores[qualifies]))
        self._unsettled += np.count_nonzero(qualifies) + 1
        if self._unsettled >= len(self.floors) * self.k:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge buffered entries, update `floors` and return the top-k (query, id, score)."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._entries))
        order = np.lexsort((~ids, scores, ~query_idx))[::-1]
        order = order[run_bounds(query_idx[order], ids[order])[:-1]]
        ranks = ranges(0, np.diff(run_bounds(query_idx[order])))
        kth_idx = order[ranks == self.k - 1]
        top_idx = order[ranks < self.k]
        self.floors[query_idx[kth_idx]], self._last_ids[query_idx[kth_idx]] = (
            scores[kth_idx],
            ids[kth_idx],
        )
        self._entries, self._unsettled = [
            (query_idx[top_idx], ids[top_idx], scores[top_idx])
        ], 0
        return self._entries[0]
