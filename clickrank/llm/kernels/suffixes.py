"""Sparse suffix array kernels: sample suffixes, sort each bucket and find duplicate substrings.

A window is a substring of the minimum length that counts as a duplicate. Each window selects an
anchor position (its minimizer) from its content alone, so equal windows select the same offset.
Adjacent windows usually share an anchor and are stored as one record: the `suffix` from the anchor
to the end of the last window, and the bytes `before` the anchor, back to the start of the first.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.kernels.arrays import (
    GOLDEN,
    LOW_BYTES,
    extract_spans,
    sliding_uint64,
    hash_spans,
    offsets_to_row_ids,
    run_bounds,
    slices_by_text_bytes,
    text_bytes,
)

WINDOWS_PER_BATCH = 1 << 15
RECORDS_PER_BATCH = 1 << 14
POSITION_BITS = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Each anchor's text row and position, and the start offsets of its first and last windows."""

    rows: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def lead_bytes(window: int) -> int:
    """Return the prefix length: the bytes every window is guaranteed to have from its anchor on."""
    return max(1, window // 3)


def find_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> Anchors:
    """Find each window's anchor: the position with the lowest prefix hash, leftmost on ties."""
    prefix_len = lead_bytes(window)
    n_candidates = window - prefix_len + 1
    n_windows = len(data) - window + 1
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, n_windows, WINDOWS_PER_BATCH):
        chunk = data[start : start + WINDOWS_PER_BATCH + window - 1]
        values = (
            sliding_uint64(chunk)[: len(chunk) - prefix_len + 1]
            & LOW_BYTES[min(prefix_len, 8)]
        )
        minima = values * GOLDEN & ~POSITION_BITS | np.arange(
            len(values), dtype=np.uint64
        )
        covered = 1
        while covered < n_candidates:
            shift = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        firsts = run_bounds(minima)[:-1]
        results.append(
            (start + (minima[firsts] & POSITION_BITS).view(np.int64), start + firsts)
        )
    positions, firsts = (np.concatenate(column) for column in zip(*results))
    run_starts = run_bounds(positions)[:-1]
    positions, firsts = positions[run_starts], firsts[run_starts]

    rows = np.searchsorted(offsets, positions, "right") - 1
    lasts = np.minimum(np.append(firsts, n_windows)[1:] - 1, offsets[rows + 1] - window)
    firsts = np.maximum(firsts, offsets[rows])
    return Anchors(
        *(column[firsts <= lasts] for column in (rows, positions, firsts, lasts))
    )


def anchor_leads(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor in (doc_id, text), with its prefix hash and index in the text."""
    for docs, data, _, anchors in _batches_with_anchors(batches, window):
        anchor_offsets = np.searchsorted(anchors.rows, np.arange(len(docs) + 1))
        for indices in _chunk_records(np.arange(len(anchors.rows))):
            rows = anchors.rows[indices]
            starts = anchors.positions[indices]
            chunk = data[starts[0] : starts[-1] + window]
            hashes = hash_spans(
                chunk, starts - starts[0], np.full(len(rows), lead_bytes(window))
            )
            yield pa.record_batch(
                {
                    "lead": hashes.view(np.int64),
                    "doc_id": docs["doc_id"].take(rows),
                    "number": (indices - anchor_offsets[rows]).astype(np.int32),
                    "anchors": np.diff(anchor_offsets)[rows].astype(np.int32),
                }
            )


def suffix_records(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield suffix records for (doc_id, text, lone), skipping the anchor indices in `lone`.

    Periodic text produces runs of identical records. Each run is collapsed into one record, whose
    `stretch` is the distance from the run's first anchor to its last.
    """
    for docs, data, offsets, anchors in _batches_with_anchors(batches, window):
        skip_counts = docs["lone"].value_lengths().fill_null(0).to_numpy()
        anchor_offsets = np.searchsorted(anchors.rows, np.arange(len(docs)))
        mask = np.ones(len(anchors.rows), bool)
        mask[
            np.repeat(anchor_offsets, skip_counts) + docs["lone"].flatten().to_numpy()
        ] = False
        for indices in _chunk_records(np.flatnonzero(mask)):
            rows, positions, firsts, lasts = (column[indices] for column in anchors)
            before = extract_spans(data, firsts, positions)
            suffix = extract_spans(data, positions, lasts + window)
            codes = [
                column.dictionary_encode().indices.to_numpy()
                for column in (before, suffix)
            ]
            runs = run_bounds(rows, indices - np.arange(len(indices)), *codes)
            run_starts, run_ends = runs[:-1], runs[1:] - 1
            yield pa.record_batch(
                {
                    "suffix": suffix.take(run_starts),
                    "before": before.take(run_starts),
                    "doc_id": docs["doc_id"].take(rows[run_starts]),
                    "anchor": (positions - offsets[rows])[run_starts].astype(np.int32),
                    "stretch": (positions[run_ends] - positions[run_starts]).astype(
                        np.int32
                    ),
                }
            )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each round splits every unsorted partition three ways around a random pivot, comparing a single
    column. Rows equal to the pivot advance to the next column.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    slots = np.arange(len(keys))
    partition = np.zeros(len(keys), np.int64)
    depth = np.zeros(len(keys), np.int64)
    while len(slots):
        offsets = run_bounds(partition)
        partition = offsets_to_row_ids(offsets)
        rows = order[slots]
        digits = keys[rows, depth]
        pivots = digits[rng.integers(offsets[:-1], offsets[1:])][partition]
        partition = 3 * partition + (digits >= pivots) + (digits > pivots)
        permutation = np.argsort(partition, kind="stable")
        order[slots], partition = rows[permutation], partition[permutation]
        depth = depth + (partition % 3 == 1)
        unsorted = (np.bincount(partition)[partition] > 1) & (depth < keys.shape[1])
        slots = slots[unsorted]
        partition = partition[unsorted]
        depth = depth[unsorted]
    return order


class Bucket:
    """One range partition of records, sorted by suffix and deduplicated.

    `kinds` maps each input record to its deduplicated row in `cells`.
    """

    def __init__(self, batches: list[pa.RecordBatch], window: int) -> None:
        self.window = window
        self.width = -(-window // 8) * 8
        records = pa.Table.from_batches(batches)
        self.doc_ids, self.anchors, self.stretches = (
            records[name].to_numpy() for name in ("doc_id", "anchor", "stretch")
        )
        # Sort key layout: the suffix, the bytes before the anchor in reverse, then both lengths.
        keys = np.zeros((len(records), 2 * self.width + 8), np.uint8)
        offset = 0
        for batch in batches:
            self._fill(keys[offset : offset + len(batch)], batch)
            offset += len(batch)
        order = multikey_quicksort(keys.view(">u8"))
        is_first = _common_prefix_lengths(keys, order) < keys.shape[1]
        self.kinds = np.empty(len(order), np.int64)
        self.kinds[order] = np.cumsum(is_first) - 1
        self.examples = order[is_first]
        self.cells = keys[self.examples]

    def _fill(self, keys: np.ndarray, batch: pa.RecordBatch) -> None:
        for side, column in enumerate(
            (batch["suffix"], pc.binary_reverse(batch["before"]))
        ):
            data, offsets = text_bytes(column)
            mask = np.arange(self.width) < np.diff(offsets)[:, None]
            keys[:, side * self.width :][:, : self.width][mask] = data
            keys.view(np.int32)[:, side - 2] = np.diff(offsets)

    def repeats(self) -> Iterator[pa.RecordBatch]:
        """Yield spans (doc_id, start, stop, null) covering windows duplicated within the bucket.

        Only suffixes that share their prefix with the bucket's first or last suffix can have a
        duplicate in another bucket. One occurrence of each of their windows is also emitted, as
        (doc_id, start, stop, edge_window).
        """
        window, n_keys = self.window, len(self.cells)
        suffix = self.cells[:, : self.width]
        before = self.cells[:, self.width : -8]
        suffix_sizes, before_sizes = self.cells.view(np.int32)[:, -2:].T.copy()
        counts = np.bincount(self.kinds, 1 + (self.stretches > 0))
        before_order = multikey_quicksort(before.view(">u8"))
        suffix_lcp = _common_prefix_lengths(suffix, np.arange(n_keys))
        before_lcp = _common_prefix_lengths(before, before_order)
        before_rank = np.argsort(before_order)
        prefix_groups = np.cumsum(suffix_lcp < lead_bytes(window))
        at_edge = (prefix_groups == prefix_groups[0]) | (
            prefix_groups == prefix_groups[-1]
        )

        min_shift = np.full(n_keys, window)
        max_shift = np.full(n_keys, -1)
        for shift in range(before_sizes.max() + 1):
            # Windows starting `shift` bytes before their anchors are equal if both sides match.
            key_ids = np.flatnonzero(
                (shift <= before_sizes) & (window - shift <= suffix_sizes)
            )
            suffix_groups = np.cumsum(suffix_lcp < window - shift)[key_ids]
            before_groups = np.cumsum(before_lcp < shift)[before_rank[key_ids]]
            _, first_indices, window_ids = np.unique(
                suffix_groups * (n_keys + 1) + before_groups,
                return_index=True,
                return_inverse=True,
            )
            repeated = key_ids[np.bincount(window_ids, counts[key_ids])[window_ids] > 1]
            min_shift[repeated], max_shift[repeated] = (
                np.minimum(min_shift[repeated], shift),
                shift,
            )

            for chunk in _chunk_records(
                key_ids[first_indices][at_edge[key_ids[first_indices]]]
            ):
                data = np.hstack(
                    [before[chunk, :shift][:, ::-1], suffix[chunk, : window - shift]]
                )
                offsets = np.arange(len(chunk) + 1) * window
                rows = self.examples[chunk]
                starts = self.anchors[rows] - shift
                yield self._spans(
                    rows,
                    starts,
                    starts + window,
                    extract_spans(data.ravel(), offsets[:-1], offsets[1:]),
                )

        rows = np.flatnonzero(max_shift[self.kinds] >= 0)
        key_ids = self.kinds[rows]
        anchors = self.anchors[rows]
        stops = anchors + self.stretches[rows] - min_shift[key_ids] + window
        yield self._spans(
            rows, anchors - max_shift[key_ids], stops, pa.nulls(len(rows), pa.binary())
        )

    def _spans(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, windows: pa.Array
    ) -> pa.RecordBatch:
        starts = starts.astype(np.int32)
        stops = stops.astype(np.int32)
        columns = {"doc_id": self.doc_ids[rows], "start": starts, "stop": stops}
        return pa.record_batch(columns | {"edge_window": windows})


def bucket_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Run `Bucket.repeats` on one partition of suffix records."""
    batches = [batch for batch in batches if len(batch)]
    return Bucket(batches, window).repeats() if batches else iter([])


def remove_spans(text: bytes, spans: list[dict]) -> dict:
    """Merge sorted spans that overlap or touch, and return them with the remaining bytes."""
    merged: list[dict] = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    gaps = zip(
        [0, *(s["stop"] for s in merged)], [*(s["start"] for s in merged), len(text)]
    )
    return {
        "removed_spans": merged,
        "kept": b"".join(text[start:stop] for start, stop in gaps),
    }


def _batches_with_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Anchors]]:
    for batch in batches:
        for chunk in slices_by_text_bytes(batch["text"], 1 << 20):
            data, offsets = text_bytes(batch["text"][chunk])
            yield batch[chunk], data, offsets, find_anchors(data, offsets, window)


def _chunk_records(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[i : i + RECORDS_PER_BATCH]
        for i in range(0, len(values), RECORDS_PER_BATCH)
    )


def _common_prefix_lengths(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) array of the rows in `order`; -1 for the first row."""
    lcp = np.full(len(order), -1)
    for ranks in _chunk_records(np.arange(1, len(order))):
        differs = keys[order[ranks]] != keys[order[ranks - 1]]
        lcp[ranks] = np.where(
            differs.any(axis=1), differs.argmax(axis=1), keys.shape[1]
        )
    return lcp
