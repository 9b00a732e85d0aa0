"""Per-partition sums for the item-item Gram matrix M.T @ M of the click matrix M."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from clickrank.kernels.sparse import SparseRows, ranges, chunk_slices, sparse_rows

USERS_PER_STEP = 32
# Users with more clicked items than this use dense matrix products; the rest use pairwise products.
FEW_CLICKS = 256
# Number of cells to buffer before aggregating by cell index.
MAX_PENDING = 2_000_000
CELLS_PER_SHARE = 1 << 16

# Flat cell indices within the tile, and one row of values per measure.
Cells = tuple[np.ndarray, np.ndarray]


def partial_gram(
    batches: Iterable[pa.RecordBatch],
    width: int,
    corner: tuple[int, int],
    count_users: bool,
) -> Iterator[pa.RecordBatch]:
    """Sum the users' outer products over the `width` x `width` tile starting at `corner`.

    The sum is emitted once, upper triangle only, so a task's output is bounded by the tile size
    regardless of the number of users or clicked items per user.
    """
    partials, num_buffered = [], 0
    for batch in batches:
        clicks = sparse_rows(batch["clicked"], "slot", "n")
        is_heavy = np.diff(clicks.starts) > FEW_CLICKS
        heavy_clicks = sparse_rows(batch["clicked"].filter(is_heavy), "slot", "n")
        dense_partials = (
            _products(*heavy_clicks.compact(chunk), width, corner, count_users)
            for chunk in chunk_slices(is_heavy.sum(), USERS_PER_STEP)
        )
        for partial in chain(
            _pairwise_products(clicks, ~is_heavy, width, corner, count_users),
            dense_partials,
        ):
            partials.append(partial)
            num_buffered += len(partial[0])
            if num_buffered > max(MAX_PENDING, len(partials[0][0])):
                partials = [_sum_by_cell(partials, width)]
                num_buffered = 0
    if partials:
        cells, sums = _sum_by_cell(partials, width)
        slots = (np.array(np.divmod(cells, width)).T + corner).astype(np.int32)
        measures = dict(zip(("dot", "co_users"), sums))
        yield pa.record_batch(
            {"slot": slots[:, 0], "other_slot": slots[:, 1], **measures}
        )


def _pairwise_products(
    clicks: SparseRows,
    user_mask: np.ndarray,
    width: int,
    corner: tuple[int, int],
    count_users: bool,
) -> Iterator[Cells]:
    """Yield tile contributions for the users in `user_mask`, one product per pair of clicks."""
    users, slots, counts = clicks.entries(slice(0, len(user_mask)))
    keys = users.astype(np.int64) << 32 | slots
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    slots = slots[order].astype(np.int64)
    counts = counts[order].astype(float)
    top, left = corner
    row_entries = np.flatnonzero(
        user_mask[users] & (top <= slots) & (slots < top + width)
    )
    user_keys = keys[row_entries] - slots[row_entries]
    starts = np.maximum(row_entries, np.searchsorted(keys, user_keys + left))
    for range_idx, col_idx in ranges(
        starts, np.searchsorted(keys, user_keys + left + width)
    ):
        row_idx = row_entries[range_idx]
        products = counts[row_idx] * counts[col_idx]
        measures = [products, np.sign(products)] if count_users else [products]
        yield (slots[row_idx] - top) * width + slots[col_idx] - left, np.array(measures)


def _products(
    slots: np.ndarray,
    counts: np.ndarray,
    width: int,
    corner: tuple[int, int],
    count_users: bool,
) -> Cells:
    """Return a user chunk's non-zero tile contributions, given dense `counts` at sorted `slots`."""
    row_slice, col_slice = (
        slice(*np.searchsorted(slots, [start, start + width])) for start in corner
    )
    matrices = [counts, np.sign(counts)] if count_users else [counts]
    products = [matrix[:, row_slice].T @ matrix[:, col_slice] for matrix in matrices]
    nonzero = np.flatnonzero(
        (products[0] > 0) & (slots[row_slice, None] <= slots[col_slice])
    )
    rows, columns = np.unravel_index(nonzero, products[0].shape)
    cells = (
        (slots[row_slice][rows] - corner[0]) * np.int64(width)
        + slots[col_slice][columns]
        - corner[1]
    )
    return cells, np.array([product.ravel()[nonzero] for product in products])


def _sum_by_cell(partials: list[Cells], width: int) -> Cells:
    """Sum values by cell, using direct addressing for dense input and sorting for sparse input."""
    cells, values = (np.concatenate(arrays, axis=-1) for arrays in zip(*partials))
    if 20 * len(cells) > width * width:
        sums = [np.bincount(cells, row) for row in values]
        nonzero = np.flatnonzero(sums[0] > 0)
        return nonzero, np.array([row[nonzero] for row in sums])
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    sums = np.array([np.bincount(inverse, row, len(unique_cells)) for row in values])
    return unique_cells[sums[0] > 0], sums[:, sums[0] > 0]


def partial_product(
    batches: Iterator[pa.RecordBatch], basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute M.T @ M @ basis for one partition, flattened and chunked into (start, cells) rows."""
    product = np.zeros_like(basis)
    for batch in batches:
        clicks = sparse_rows(batch["clicked"], "slot", "n")
        for chunk in chunk_slices(batch.num_rows, USERS_PER_STEP):
            slots, counts = clicks.compact(chunk)
            product[slots] += counts.T @ (counts @ basis[slots])
    for chunk in chunk_slices(product.size, CELLS_PER_SHARE):
        yield pa.record_batch(
            {"start": [chunk.start], "cells": [product.ravel()[chunk]]}
        )


def sum_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum `partial_product` rows across partitions. All input rows must have the same `start`."""
    total = 0
    for batch in batches:
        start = batch["start"][:1]
        total += (
            batch["cells"].flatten().to_numpy().reshape(batch.num_rows, -1).sum(axis=0)
        )
    yield pa.record_batch({"start": start, "cells": [total]})
