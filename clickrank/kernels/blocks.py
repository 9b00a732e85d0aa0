"""Score one shard of users against a large catalog, streamed through the task block by block.

A task holds its users, one block, and their partial results. Blocks may arrive in any order.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.kernels.scoring import RANK_SCALE, Block, build_block
from clickrank.kernels.sparse import SparseMatrix, sparse_rows

# Sentinel block id for a shard's user rows, which precede all item blocks.
USERS_BLOCK_ID = -1
CELL = np.dtype([("slot", "<i4"), ("neighbour", "<i4"), ("sim", "<f8")])

ListKernel = Callable[[Block, pa.RecordBatch], pa.ListArray]
RowKernel = Callable[[Block, pa.RecordBatch], pa.RecordBatch]
Merge = Callable[[pa.ListArray, pa.ListArray], pa.ListArray]
Reduction = Callable[[pa.RecordBatch, Iterator[Block]], Iterator[pa.RecordBatch]]


class BlockReader(NamedTuple):
    """Builds catalog blocks from Arrow batches, using parameters shared by all blocks."""

    catalog_size: int
    factors: np.ndarray | None
    cf_weight: float
    svd_weight: float

    def reduce(
        self, batches: Iterable[pa.RecordBatch], reducer: Reduction
    ) -> Iterator[pa.RecordBatch]:
        """Apply `reducer` to the users and catalog blocks of one shard."""
        groups = _group_by_block(batches)
        for block_id, rows in groups:
            if block_id != USERS_BLOCK_ID:
                if any(next_id == USERS_BLOCK_ID for next_id, _ in groups):
                    raise ValueError("A shard's users must come before its blocks")
                return
            users = pa.RecordBatch.from_struct_array(rows["user"].combine_chunks())
            yield from reducer(users, (self._block(rows) for _, rows in groups))

    def _block(self, rows: pa.Table) -> Block:
        items = pa.Table.from_struct_array(rows["item"].filter(rows["slot"].is_null()))
        block = build_block(
            {"items": items}, self.catalog_size, self.cf_weight, self.svd_weight
        )
        similarity = None
        if sim_rows := rows.filter(pc.is_valid(rows["slot"])):
            neighbour_lists = sparse_rows(
                sim_rows["neighbours"].combine_chunks(), "slot", "sim"
            )
            row_ids, neighbours, sims = neighbour_lists.entries(slice(0, len(sim_rows)))
            coords = (
                sim_rows["slot"].to_numpy()[row_ids],
                block.column_of_slot[neighbours],
            )
            similarity = SparseMatrix(*coords, sims, (self.catalog_size, len(items)))
        return block._replace(similarity=similarity, factors=self.factors)


def dealt(
    batches: Iterator[pa.RecordBatch], first_slots: dict[int, int]
) -> Iterator[pa.RecordBatch]:
    """Symmetrise triangular similarities and partition them by the neighbour's `block`.

    Each output row holds one block's entries from a batch, serialised as bytes in `cells`.
    """
    block_ids = np.array(sorted(first_slots), np.int32)
    boundaries = [*sorted(first_slots.values()), np.inf]
    for batch in batches:
        slot, other_slot, sim = (column.to_numpy() for column in batch.columns)
        triangle = np.rec.fromarrays([slot, other_slot, sim], CELL)
        transposed = np.rec.fromarrays([other_slot, slot, sim], CELL)[
            slot != other_slot
        ]
        cells = np.concatenate([triangle, transposed])
        cells = cells[np.argsort(cells["neighbour"])]
        offsets = np.searchsorted(cells["neighbour"], boundaries)
        rows = pa.record_batch({"block": block_ids, "cells": _as_bytes(cells, offsets)})
        yield rows.filter(np.diff(offsets) > 0)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's items, then its cells from `dealt` grouped into one row per `slot`.

    `slots` and `sims` are raw bytes, so Spark passes them through without decoding each value.
    """
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    for block_id in pc.unique(rows["block"]):
        block_rows = rows.filter(pc.equal(rows["block"], block_id))
        items = block_rows.select(["block", "item"]).filter(
            block_rows["cells"].is_null()
        )
        cells = np.frombuffer(
            b"".join(block_rows["cells"].drop_null().to_pylist()), CELL
        )
        cells = cells[
            np.isin(cells["neighbour"], pc.struct_field(items["item"], "slot"))
        ]
        slots, neighbours, sims = (cells[name] for name in CELL.names)
        order = np.argsort(slots.astype(np.int64) << 32 | neighbours)
        offsets = np.flatnonzero(np.diff(slots[order], prepend=-1, append=-2))
        sim_columns = {
            "block": pa.repeat(block_id, len(offsets) - 1),
            "slot": slots[order[offsets[:-1]]],
            "slots": _as_bytes(neighbours[order].astype("<i4"), offsets),
            "sims": _as_bytes(sims[order].astype("<f8"), offsets),
        }
        tables = [items, pa.table(sim_columns)]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise the binary columns from `packed` into `neighbours`, a list of (slot, sim)."""
    for batch in batches:
        slots, sims = (
            batch[name].drop_null().to_pylist() for name in ("slots", "sims")
        )
        fields = np.frombuffer(b"".join(slots), "<i4"), np.frombuffer(
            b"".join(sims), "<f8"
        )
        sizes = (
            pc.binary_length(batch["slots"]).fill_null(0).to_numpy()
            // fields[0].itemsize
        )
        offsets = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
        entries = pa.StructArray.from_arrays(fields, ["slot", "sim"])
        neighbours = pa.ListArray.from_arrays(offsets, entries)
        other_cols = {
            name: batch[name]
            for name in batch.schema.names
            if name not in ("slots", "sims")
        }
        yield pa.record_batch({**other_cols, "neighbours": neighbours})


def per_user(
    users: pa.RecordBatch, blocks: Iterator[Block], kernel: ListKernel, merge: Merge
) -> Iterator[pa.RecordBatch]:
    """Apply the kernel to each block and merge the results into one `entries` list per user_id."""
    entries = reduce(merge, (kernel(block, users) for block in blocks))
    yield pa.record_batch({"user_id": users["user_id"], "entries": entries})


def per_block(
    users: pa.RecordBatch, blocks: Iterator[Block], kernel: RowKernel
) -> Iterator[pa.RecordBatch]:
    """Apply the kernel to each block, yielding one batch per block."""
    return (kernel(block, users) for block in blocks)


def best_of(earlier: pa.ListArray, later: pa.ListArray, k: int) -> pa.ListArray:
    """Merge two lists per row, keeping the top `k` by `score`. Break ties by ascending item_id."""
    row_ids, entries = _flatten_lists(earlier, later)
    neg_scores = 0.0 - np.rint(entries.field("score").to_numpy() * RANK_SCALE)
    keys = pa.record_batch(
        {"row": row_ids, "worse": neg_scores, "item_id": entries.field("item_id")}
    )
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.schema.names]
    ).to_numpy()
    ranks = np.arange(len(order)) - np.searchsorted(row_ids[order], row_ids[order])
    return _regroup_entries(row_ids, entries, order[ranks < k], len(earlier))


def all_of(earlier: pa.ListArray, later: pa.ListArray) -> pa.ListArray:
    """Concatenate two list arrays row by row."""
    row_ids, entries = _flatten_lists(earlier, later)
    return _regroup_entries(
        row_ids, entries, np.argsort(row_ids, kind="stable"), len(earlier)
    )


def ahead_in_both(earlier: pa.ListArray, later: pa.ListArray) -> pa.ListArray:
    """Merge two `items_ahead` results by summing the `ahead` counts for each target."""
    targets, ahead_counts = earlier.flatten().flatten()
    fields = [targets, pc.add(ahead_counts, later.flatten().field("ahead"))]
    entries = pa.StructArray.from_arrays(fields, ["target", "ahead"])
    return pa.ListArray.from_arrays(earlier.offsets, entries)


def _as_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return pa.array(
        [values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()
    )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            offsets = np.flatnonzero(np.diff(block_ids, prepend=USERS_BLOCK_ID - 1))
            for start, stop in zip(offsets, [*offsets[1:], len(block_ids)]):
                yield block_ids[start], batch.slice(start, stop - start)

    seen = set()
    for block_id, block_slices in groupby(
        iter_block_slices(), key=lambda pair: pair[0]
    ):
        if block_id in seen:
            raise ValueError(f"The rows of block {block_id} must come together")
        seen.add(block_id)
        yield block_id, pa.Table.from_batches([batch for _, batch in block_slices])


def _flatten_lists(*arrays: pa.ListArray) -> tuple[np.ndarray, pa.StructArray]:
    row_ids = np.concatenate(
        [array.value_parent_indices().to_numpy() for array in arrays]
    )
    return row_ids, pa.concat_arrays([array.flatten() for array in arrays])


def _regroup_entries(
    row_ids: np.ndarray, entries: pa.Array, indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    offsets = np.searchsorted(row_ids[indices], np.arange(num_rows + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, entries.take(indices))
