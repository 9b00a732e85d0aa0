"""Multi-probe LSH with Gaussian (2-stable) projections, probing the likeliest buckets first.

Vectors are partitioned into narrow bands by norm. Within a band, the largest inner products roughly
correspond to the nearest directions, so vectors are normalised before hashing. Each band has its
own buckets and probe count. The probing order follows Lv et al., "Multi-Probe LSH".
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.kernels.arrays import (
    as_lists,
    as_matrix,
    mix64,
    slices_by_size,
    ranges,
    run_bounds,
)
from clickrank.llm.kernels.leaders import TopKAccumulator

# Quantisation width of each projection, for unit vectors.
SLOT_WIDTH = 3.0
# Key of the bucket that holds the few largest-norm vectors. Every query probes it.
OPEN_BUCKET = 0
ROWS_PER_BATCH = 256
CELLS_PER_BATCH = 1 << 19


def perturbations(n_hashes: int, count: int) -> np.ndarray:
    """Return the `count` perturbation sets most likely to find a neighbour, as rows of 0 and 1.

    Columns are a query's slot edges, ordered from nearest to farthest. Sets are popped from a heap
    ordered by expected squared distance to their edges, and never contain both edges of one slot.
    """
    n_edges = 2 * n_hashes
    expected_costs = ((np.arange(n_edges) + 1) / (n_edges + 1)) ** 2
    selected = [()]
    heap = [(expected_costs[0], (0,))] if n_hashes else []
    while heap and len(selected) < count:
        _, edges = heapq.heappop(heap)
        if all(n_edges - 1 - edge not in edges for edge in edges):
            selected.append(edges)
        if edges[-1] + 1 < n_edges:
            for successor in ((*edges[:-1], edges[-1] + 1), (*edges, edges[-1] + 1)):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [[edge in edges for edge in range(n_edges)] for edges in selected], np.int64
    )


class HashFamily:
    """Seeded projections for `n_tables` hash tables. If `n_hashes` is 0, each has one bucket."""

    def __init__(
        self,
        dimension: int,
        n_tables: int,
        n_hashes: int,
        probes_per_table: int,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        self.dimension = dimension
        self.directions = rng.normal(size=(dimension, n_tables * n_hashes)) / SLOT_WIDTH
        self.shifts = rng.uniform(size=(n_tables, n_hashes))
        # Bucket keys are linear in the slots, so crossing an edge adds or subtracts one multiplier.
        self.multipliers = rng.integers(1 << 62, size=(n_tables, n_hashes))
        # Each table has its own key offset, so all tables can share one index.
        self.origins = rng.integers(1 << 62, size=n_tables)
        self.crossings = perturbations(n_hashes, probes_per_table).T

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Hash each vector's direction to one bucket key per table."""
        return self._keys(np.floor(self._project(vectors)))

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence: bucket keys across all tables, likeliest first."""
        slots, fractions = np.divmod(self._project(queries), 1)
        distances = np.concatenate([fractions, 1 - fractions], axis=2)
        nearest = np.argsort(distances, axis=2)
        deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        keys = (
            self._keys(slots)[..., None]
            + np.take_along_axis(deltas, nearest, 2) @ self.crossings
        )
        costs = np.take_along_axis(distances, nearest, 2) ** 2 @ self.crossings
        probe_order = np.argsort(costs.reshape(len(queries), -1), axis=1, kind="stable")
        return np.take_along_axis(keys.reshape(len(queries), -1), probe_order, 1)

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return self.origins + (slots.astype(np.int64) * self.multipliers).sum(axis=2)

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        projected = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True) @ self.directions
        )
        return projected.reshape(len(vectors), *self.shifts.shape) + self.shifts


class ProbePlan(NamedTuple):
    """The hash family used for indexing, and the probe count for each norm band from `lowest` up.

    Vectors below the lowest band are indexed in that band, and those above the last band go in
    `OPEN_BUCKET`. `candidates` is the estimated number of entries retrieved per query.
    """

    family: HashFamily
    lowest: int
    n_probes: tuple[int, ...]
    candidates: float = np.inf

    @classmethod
    def exhaustive(cls, dimension: int) -> "ProbePlan":
        """Return a brute-force plan that compares every query with every vector."""
        return cls(HashFamily(dimension, 1, 0, 1, 0), 0, (1,))

    def filing_keys(self, embeddings: pa.Array, bands: pa.Array) -> pa.Array:
        """Return the bucket key under which each vector is indexed in each table."""
        vectors = as_matrix(embeddings, self.family.dimension, np.float64)
        levels = np.maximum(bands.to_numpy() - self.lowest, 0)
        keys = self.family.bucket_keys(vectors) + _offsets(levels)[:, None]
        keys[levels >= len(self.n_probes)] = OPEN_BUCKET
        return as_lists(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    def probe_keys(self, embeddings: pa.Array) -> np.ndarray:
        """Return the bucket keys that each query probes, across all bands."""
        probes = self.family.probes(
            as_matrix(embeddings, self.family.dimension, np.float64)
        )
        offsets = _offsets(np.arange(len(self.n_probes)))
        band_keys = [
            probes[:, :count] + offset for count, offset in zip(self.n_probes, offsets)
        ]
        return np.column_stack([np.full(len(probes), OPEN_BUCKET), *band_keys])


class ShardRouter(NamedTuple):
    """Routes queries to shards by bucket key. Skewed (`crowded`) buckets span consecutive shards."""

    n_shards: int
    crowded: np.ndarray
    pieces: np.ndarray

    def visits(
        self, batches: Iterator[pa.RecordBatch], plan: ProbePlan
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query row once per `shard` it probes, with its probe `keys` for that shard."""
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                queries = batch.slice(start, ROWS_PER_BATCH)
                keys = plan.probe_keys(queries["embedding"])
                fanout = np.append(self.pieces, 1)[positions(keys, self.crowded)]
                for chunk in slices_by_size(
                    fanout.sum(axis=1) * plan.family.dimension, 8 * CELLS_PER_BATCH
                ):
                    yield self._routed(queries[chunk], keys[chunk], fanout[chunk])

    def _routed(
        self, queries: pa.RecordBatch, keys: np.ndarray, fanout: np.ndarray
    ) -> pa.RecordBatch:
        rows = np.repeat(np.arange(len(keys)), fanout.sum(axis=1))
        shards = ranges(keys.ravel() % self.n_shards, fanout.ravel()) % self.n_shards
        order = np.lexsort((shards, rows))
        offsets = run_bounds(rows, shards[order])
        shard_keys = as_lists(offsets, np.repeat(keys.ravel(), fanout.ravel())[order])
        routed = queries.take(rows[offsets[:-1]]).append_column("keys", shard_keys)
        return routed.append_column(
            "shard", shards[order[offsets[:-1]]].astype(np.int32)
        )


class Reranker:
    """Tracks each query's top `k` candidate vectors by exact inner product."""

    def __init__(self, queries: pa.Table, dimension: int, k: int) -> None:
        self.ids = queries["vec_id"].to_numpy()
        self.dimension = dimension
        self.queries = as_matrix(queries["embedding"], dimension, np.float64)
        self.leaders = TopKAccumulator(np.full(len(queries), -np.inf), k)
        # Rounding error bound for two inner products, per unit of a vector's largest component.
        self.errors = (
            4 * dimension * np.finfo(np.float64).eps * np.abs(self.queries).sum(axis=1)
        )

    def show_all(self, entries: pa.RecordBatch) -> None:
        """Score the vectors against every query."""
        vectors = as_matrix(entries["embedding"], self.dimension, np.float64)
        self._show(np.arange(len(self.ids)), entries["vec_id"].to_numpy(), vectors)

    def show_buckets(self, probe_keys: pa.ChunkedArray, entries: pa.Table) -> None:
        """Score each bucket's vectors against the queries that probe its `key`."""
        entries = entries.sort_by("key")
        probes = pc.list_flatten(probe_keys).to_numpy()
        ids = entries["vec_id"].to_numpy()
        keys = entries["key"].to_numpy()
        order = probes.argsort()
        vectors = as_matrix(entries["embedding"], self.dimension, np.float64)
        query_rows = pc.list_parent_indices(probe_keys).to_numpy()[order]
        offsets = run_bounds(keys)
        spans = (
            probes[order].searchsorted(keys[offsets[:-1]], side)
            for side in ("left", "right")
        )
        for start, stop, query_start, query_stop in zip(offsets, offsets[1:], *spans):
            if query_start < query_stop:
                self._show(
                    query_rows[query_start:query_stop],
                    ids[start:stop],
                    vectors[start:stop],
                )

    def found(self) -> pa.RecordBatch:
        """Return the current top-k results as (query_id, vec_id, score)."""
        query_rows, ids, scores = self.leaders.settle()
        return pa.record_batch(
            {"query_id": self.ids[query_rows], "vec_id": ids, "score": scores}
        )

    def _show(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        max_abs = np.abs(vectors).max()
        for batch in np.array_split(
            query_rows, len(query_rows) * len(ids) // CELLS_PER_BATCH + 1
        ):
            approx_scores = self.queries[batch] @ vectors.T
            margins = self.errors[batch] * max_abs
            pairs = np.column_stack(
                self.leaders.contenders(batch, approx_scores, margins)
            )
            for chunk in np.array_split(
                pairs, len(pairs) * self.dimension // CELLS_PER_BATCH + 1
            ):
                rows, columns = batch[chunk[:, 0]], chunk[:, 1]
                # Unlike a matrix product, einsum gives identical vectors identical scores.
                scores = np.einsum("ij,ij->i", self.queries[rows], vectors[columns])
                self.leaders.add(rows, ids[columns], scores)


def positions(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence in `known_keys`, or -1 if it is missing."""
    indices = pc.index_in(pa.array(keys.ravel()), pa.array(known_keys))
    return indices.fill_null(-1).to_numpy().reshape(keys.shape)


def _offsets(levels: np.ndarray) -> np.ndarray:
    return mix64(levels.astype(np.uint64)).view(np.int64)
