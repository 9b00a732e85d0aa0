"""Sparse matrix operations on Arrow list columns."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRODUCTS_PER_STEP = 1 << 16
# Adding a dense row is faster than a scatter-add once the row's density reaches 1 / CROWDED.
CROWDED = 16
DENSE_ROW_CELLS = 1 << 24
# A batched product is faster than per-row products above this average number of entries per column.
SHARED = 4


class SparseRows(NamedTuple):
    """Compressed sparse row (CSR) matrix: entry `n` of row `r` is at index `starts[r] + n`."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def entries(self, span: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (rows, columns, values) for `span`, with row indices relative to its start."""
        offsets = self.starts[span.start : span.stop + 1]
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        return (
            rows,
            self.columns[offsets[0] : offsets[-1]],
            self.values[offsets[0] : offsets[-1]],
        )

    def places(self) -> np.ndarray:
        """Return each entry's position within its row."""
        row_offsets = np.repeat(self.starts[:-1], np.diff(self.starts))
        return (np.arange(len(row_offsets)) - row_offsets).astype(np.int32)

    def compact(self, span: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty columns in `span` and a dense submatrix of only those columns.

        A few dozen users interact with a small part of the catalog, so products with this matrix
        run at dense speed while skipping most zeros.
        """
        rows, columns, values = self.entries(span)
        active_columns, inverse = np.unique(columns, return_inverse=True)
        dense = np.zeros((span.stop - span.start, len(active_columns)))
        dense[rows, inverse] = values
        return active_columns, dense

    def entries_of(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (positions in `rows`, entry indices) for all entries in `rows`."""
        return ranges(self.starts[rows], self.starts[rows + 1])

    def cells_of_product(
        self, matrix: "np.ndarray | SparseMatrix", rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Compute `(self @ matrix)[rows, columns]` with one multiplication per row entry."""
        result = np.zeros(len(rows))
        for positions, entries in self.entries_of(rows):
            factors = matrix[self.columns[entries], columns[positions]]
            np.add.at(result, positions, self.values[entries] * factors)
        return result

    def times_dense(self, span: slice, matrix: np.ndarray) -> np.ndarray:
        """Compute `self[span] @ matrix`, row by row unless the rows share many columns."""
        _, columns, values = self.entries(span)
        if len(columns) > SHARED * len(np.unique(columns)):
            active_columns, dense = self.compact(span)
            return dense @ matrix[active_columns]
        offsets = self.starts[span.start : span.stop + 1]
        return _weighted_sums(matrix, offsets - offsets[0], columns, values)

    def times(self, span: slice, matrix: "SparseMatrix") -> np.ndarray:
        """Compute `self[span] @ matrix` as a dense array; cost scales with matching non-zeros."""
        out_rows, rows, values = self.entries(span)
        dense_index, dense = matrix.crowded_rows()
        is_dense = dense_index[rows] >= 0
        offsets = np.searchsorted(
            out_rows[is_dense], np.arange(span.stop - span.start + 1)
        )
        product = _weighted_sums(
            dense, offsets, dense_index[rows[is_dense]], values[is_dense]
        )
        out_offsets = out_rows[~is_dense] * matrix.width
        rows = rows[~is_dense]
        values = values[~is_dense]
        for positions, entries in matrix.rows.entries_of(rows):
            flat_indices = out_offsets[positions] + matrix.rows.columns[entries]
            np.add.at(
                product.ravel(),
                flat_indices,
                values[positions] * matrix.rows.values[entries],
            )
        return product


class SparseMatrix:
    """Sparse matrix with NumPy-style element indexing. Requires at least one non-zero entry."""

    def __init__(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> None:
        height, self.width = shape
        flat_indices = rows.astype(np.int64) * self.width + columns
        order = np.argsort(flat_indices, kind="stable")
        self._cells = flat_indices[order]
        offsets = np.searchsorted(self._cells, np.arange(height + 1) * self.width)
        self.rows = SparseRows(offsets, columns[order], values[order])
        self._crowded = None

    def crowded_rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's index among the densest rows (or -1) and those rows in dense form."""
        if self._crowded is None:
            row_nnz = np.diff(self.rows.starts)
            densest = np.argsort(-row_nnz, kind="stable")[
                : DENSE_ROW_CELLS // self.width
            ]
            densest = densest[row_nnz[densest] * CROWDED >= self.width]
            dense_index = np.full(len(row_nnz), -1)
            dense = np.zeros((len(densest), self.width))
            dense_index[densest] = np.arange(len(densest))
            for positions, entries in self.rows.entries_of(densest):
                dense[positions, self.rows.columns[entries]] = self.rows.values[entries]
            self._crowded = dense_index, dense
        return self._crowded

    def __getitem__(self, index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        flat_indices = index[0].astype(np.int64) * self.width + index[1]
        positions = np.minimum(
            np.searchsorted(self._cells, flat_indices), len(self._cells) - 1
        )
        return np.where(
            self._cells[positions] == flat_indices, self.rows.values[positions], 0.0
        )


def sparse_rows(
    lists: pa.ListArray,
    key: str,
    value: str | None = None,
    vocabulary: pa.Array | None = None,
) -> SparseRows:
    """Convert lists of structs to CSR, using field `key` as the column and `value` as the value.

    With `vocabulary`, each key maps to its index there; unknown keys share one extra last column.
    """
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    entries = lists.flatten()
    keys = entries.field(key)
    if vocabulary is not None:
        keys = pc.index_in(keys, value_set=vocabulary).fill_null(len(vocabulary))
    values = (
        entries.field(value).to_numpy(zero_copy_only=False)
        if value
        else np.ones(len(keys))
    )
    return SparseRows(
        np.concatenate([[0], np.cumsum(lengths)]), keys.to_numpy(), values
    )


def ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the [start, stop) ranges, yielding chunks of (range indices, values)."""
    sizes = stops - starts
    split_points = np.flatnonzero(np.diff(sizes.cumsum() // PRODUCTS_PER_STEP)) + 1
    for chunk in np.split(np.arange(len(sizes)), split_points):
        range_indices = np.repeat(chunk, sizes[chunk])
        shifts = stops[chunk] - sizes[chunk].cumsum()
        yield range_indices, np.arange(len(range_indices)) + np.repeat(
            shifts, sizes[chunk]
        )


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Split `range(length)` into consecutive slices of at most `chunk_size` elements."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def _weighted_sums(
    matrix: np.ndarray, offsets: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum of `matrix[rows]` within each segment delimited by `offsets`."""
    sums = np.zeros((len(offsets) - 1, matrix.shape[1]))
    weights = weights.astype(float)
    for out_row, (start, stop) in zip(sums, pairwise(offsets.tolist())):
        if start < stop:
            np.dot(
                weights[start:stop], matrix.take(rows[start:stop], axis=0), out=out_row
            )
    return sums
