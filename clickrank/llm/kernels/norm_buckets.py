"""Exact maximum inner product search over integer vectors, bucketed by norm.

To reach a query's current minimum score, a vector needs a cosine similarity of at least the *local
threshold*: that score divided by the product of the query's norm and the bucket's largest norm.
If the threshold exceeds 1, the bucket is skipped. A high threshold restricts each coordinate of
the unit vector to a narrow range; a low one only allows pruning by norm. The remaining candidates
are scored exactly. See Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix
Product".
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickrank.llm.kernels.arrays import as_matrix, slices_by_size, ranges
from clickrank.llm.kernels.leaders import LONG, TopKAccumulator

# A bucket ends where norms fall below this fraction of its largest, subject to these size limits.
LENGTH_SHARE = 0.9
BUCKET_ROWS = (32, 1024)
# Below this local threshold, coordinate ranges are too wide for pruning to pay off.
COORDINATE_THRESHOLD = 0.7
FOCUS_COORDINATES = 4
# Approximate cost of one pair selected by coordinate pruning, in cells of a dense matrix product.
PAIR_COST = 4
QUERIES_AT_ONCE = 256
CELLS_AT_ONCE = 1 << 21
# Tolerance used to widen every bound; far larger than the bound's rounding error.
SLACK = 1e-6


class Vectors(NamedTuple):
    """Integer vectors with their ids and L2 norms."""

    ids: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimension: int) -> "Vectors":
        rows = as_matrix(table["embedding"], dimension, np.int64)
        return cls(table["vec_id"].to_numpy(), rows, np.linalg.norm(rows, axis=1))

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(*(field[indices] for field in self))

    def directions(self) -> np.ndarray:
        return self.rows / np.maximum(self.lengths, 1)[:, None]

    def shortest_partners(self, min_scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on the norm needed to reach each query's minimum score."""
        return min_scores / np.maximum(self.lengths, 1) * (1 - SLACK)


class Bucket:
    """Vectors with similar norms, sorted by descending norm."""

    def __init__(self, vectors: Vectors) -> None:
        self.vectors = vectors

    def search(self, queries: Vectors, top_k: TopKAccumulator) -> bool:
        """Add candidates to `top_k`. Return False if every query prunes the bucket by norm."""
        min_norms = queries.shortest_partners(top_k.floors)
        n_candidates = count_at_least(self.vectors.lengths, min_norms)
        min_cosines = min_norms / max(self.vectors.lengths[0], 1)
        use_norm_pruning = n_candidates > 0
        selective_idx = np.flatnonzero(
            use_norm_pruning & (min_cosines >= COORDINATE_THRESHOLD)
        )
        if len(selective_idx):
            cones = _Cones(
                self.vectors, queries.take(selective_idx), min_cosines[selective_idx]
            )
            coord_pruning_idx = np.flatnonzero(
                cones.sizes * PAIR_COST < n_candidates[selective_idx]
            )
            use_norm_pruning[selective_idx[coord_pruning_idx]] = False
            for chunk in slices_by_size(
                cones.sizes[coord_pruning_idx] * queries.rows.shape[1], CELLS_AT_ONCE
            ):
                query_idx, vector_idx = cones.members(coord_pruning_idx[chunk])
                self._verify_pairs(queries, selective_idx[query_idx], vector_idx, top_k)
        norm_pruning_idx = np.flatnonzero(use_norm_pruning)
        norm_pruning_idx = norm_pruning_idx[
            np.argsort(n_candidates[norm_pruning_idx], kind="stable")
        ]
        for start in range(0, len(norm_pruning_idx), QUERIES_AT_ONCE):
            query_idx = norm_pruning_idx[start : start + QUERIES_AT_ONCE]
            self._verify_longest(queries, query_idx, n_candidates[query_idx[-1]], top_k)
        return n_candidates.any()

    def _verify_pairs(
        self,
        queries: Vectors,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        top_k: TopKAccumulator,
    ) -> None:
        candidates = self.vectors.take(vector_idx)
        scores = _exactly(
            lambda a, b: (a * b).sum(axis=1), queries.take(query_idx), candidates
        )
        top_k.add(query_idx, candidates.ids, scores)

    def _verify_longest(
        self,
        queries: Vectors,
        query_idx: np.ndarray,
        count: int,
        top_k: TopKAccumulator,
    ) -> None:
        candidates = self.vectors.take(slice(count))
        scores = _exactly(lambda a, b: a @ b.T, queries.take(query_idx), candidates)
        top_k.add_tile(query_idx, candidates.ids, scores)


class _Cones:
    """Feasible ranges of each query's focus coordinates, given its cosine threshold.

    `sizes` counts the vectors in the most selective range, which is used to generate candidates.
    """

    def __init__(
        self, vectors: Vectors, queries: Vectors, min_cosines: np.ndarray
    ) -> None:
        self.directions = vectors.directions()
        unit_queries = queries.directions()
        self.focus = np.argsort(-np.abs(unit_queries), axis=1)[:, :FOCUS_COORDINATES]
        angles = np.arccos(np.take_along_axis(unit_queries, self.focus, 1).clip(-1, 1))
        half_angles = np.arccos(np.minimum(min_cosines, 1))[:, None]
        self.lows = np.cos(np.minimum(angles + half_angles, np.pi)) - SLACK
        self.highs = np.cos(np.maximum(angles - half_angles, 0)) + SLACK

        # Offset each coordinate into a disjoint range so the sorted lists form one sorted array.
        shifted = self.directions.T + 4 * np.arange(unit_queries.shape[1])[:, None]
        order = np.argsort(shifted, axis=1)
        self.listed = order.ravel()
        values = np.take_along_axis(shifted, order, 1).ravel()
        starts = np.searchsorted(values, self.lows + 4 * self.focus)
        sizes = np.searchsorted(values, self.highs + 4 * self.focus) - starts
        most_selective = np.arange(len(sizes)), sizes.argmin(axis=1)
        self.starts = starts[most_selective]
        self.sizes = sizes[most_selective]

    def members(self, query_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs that fall within all feasible ranges."""
        pair_query_idx = np.repeat(query_idx, self.sizes[query_idx])
        vector_idx = self.listed[ranges(self.starts[query_idx], self.sizes[query_idx])]
        values = self.directions[vector_idx[:, None], self.focus[pair_query_idx]]
        in_range = (
            (values >= self.lows[pair_query_idx])
            & (values <= self.highs[pair_query_idx])
        ).all(axis=1)
        return pair_query_idx[in_range], vector_idx[in_range]


def search(
    queries: Vectors, min_scores: np.ndarray, vectors: Vectors, k: int
) -> TopKAccumulator:
    """Find each query's top `k` vectors among those that reach its minimum score."""
    vectors = vectors.take(np.argsort(-vectors.lengths, kind="stable"))
    top_k, start = TopKAccumulator(min_scores, k), 0
    while start < len(vectors.ids):
        norms = vectors.lengths[start : start + BUCKET_ROWS[1]]
        stop = start + max(
            count_at_least(norms, LENGTH_SHARE * norms[0]), BUCKET_ROWS[0]
        )
        if not Bucket(vectors.take(slice(start, stop))).search(queries, top_k):
            break
        start = stop
    top_k.settle()
    return top_k


def count_at_least(values: np.ndarray, thresholds: np.ndarray | float) -> np.ndarray:
    """Count the values at or above each threshold. `values` must be sorted descending."""
    return np.searchsorted(-values, -thresholds, "right")


def _exactly(
    multiply: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: Vectors,
    right: Vectors,
) -> np.ndarray:
    """Multiply in the fastest exact dtype. The product of the norms bounds every partial sum."""
    bound = left.lengths.max(initial=0) * right.lengths.max(initial=0)
    dtype = np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object
    products = multiply(left.rows.astype(dtype), right.rows.astype(dtype))
    return (products.clip(LONG.min, LONG.max) if dtype is object else products).astype(
        np.int64
    )
