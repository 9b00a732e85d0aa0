"""Approximate matching of word sequences within a maximum edit distance.

An item that allows `k` edits is split into `k + 1` pieces. By the pigeonhole principle, every match
contains at least one unchanged piece, so only the windows around exact piece hits are verified.

A phrase shared by many items produces a hit for each of them. Hits are therefore expanded in
bounded batches, and a window is verified only if it contains enough of the item's words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickrank.llm.kernels.arrays import (
    GOLDEN,
    KeySet,
    as_lists,
    sizes_to_offsets,
    slices_by_size,
    ranges,
    row_sums,
    run_bounds,
    slices_by_text_bytes,
)
from clickrank.llm.kernels.words import Words, normalised_words

# Maximum words per lookup key. Longer pieces are looked up by prefix, which misses no matches.
KEY_WORDS = 8
# Batch size, in hits or window words.
AT_ONCE = 1 << 16
# Slots per word in each item's single-hash Bloom filter.
FLAGS_PER_WORD = 8


def closest_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and that span's end.

    Uses Myers' bit-parallel algorithm: the +1 and -1 deltas of a distance matrix column are stored
    in two bit vectors, so each text word takes a few operations regardless of pattern length.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class PieceIndex:
    """An inverted index from each piece's hash to its item and its offset within that item."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, error_percent: int) -> None:
        batches = [
            (w.hashes, np.diff(w.bounds))
            for w in (normalised_words(texts[s]) for s in slices_by_text_bytes(texts))
        ]
        self.item_ids = item_ids
        self.words, self.sizes = (np.concatenate(column) for column in zip(*batches))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.budgets = self.sizes * error_percent // 100

        n_pieces = np.where(self.sizes > 0, self.budgets + 1, 0)
        items = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_ids = ranges(0, n_pieces)
        offsets, stops = (
            n * self.sizes[items] // n_pieces[items] for n in (piece_ids, piece_ids + 1)
        )
        lengths = np.minimum(stops - offsets, KEY_WORDS)
        keys = np.zeros(len(items), np.uint64)
        for n in range(KEY_WORDS):
            has_word = lengths > n
            keys[has_word] = (
                keys[has_word] * GOLDEN
                + self.words[(self.starts[items] + offsets)[has_word] + n]
            )
        order = np.argsort(keys)
        self.keys = KeySet(keys[order])
        self.items = items[order]
        self.offsets = offsets[order]
        self.lengths = set(np.unique(lengths).tolist())
        self.flags = np.zeros(len(self.words) * FLAGS_PER_WORD, bool)
        self.flags[
            self._flag_numbers(self.words, np.arange(len(n_pieces)), self.sizes)
        ] = True

    def search(self, texts: pa.Array) -> pa.ListArray:
        """For each text, return the best match of every item found within its edit budget."""
        words = normalised_words(texts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, start, stop in self._candidates(words):
            pattern = self.words[self.starts[item] :][: self.sizes[item]]
            distance, end = closest_match(
                pattern.tolist(), words.hashes[start:stop].tolist()
            )
            if distance <= self.budgets[item]:
                match = (distance, start + end - words.bounds[row])
                best[row, item] = min(match, best.get((row, item), match))
        results = np.array(
            [(*pair, *best[pair]) for pair in sorted(best)], np.int32
        ).reshape(-1, 4)
        rows, items, distances, ends = results.T
        matches = pa.StructArray.from_arrays(
            [self.item_ids.take(pa.array(items)), pa.array(distances), pa.array(ends)],
            ["item_id", "distance", "end_word"],
        )
        return as_lists(np.searchsorted(rows, np.arange(len(texts) + 1)), matches)

    def _candidates(self, words: Words) -> Iterator[list[int]]:
        """Yield windows that may share enough words with the item to match within its budget."""
        for hits in self._hits(words):
            windows = self._surroundings(words, *hits)
            _, items, starts, stops = windows.T
            sizes = stops - starts
            min_overlap = self.sizes[items] - self.budgets[items]
            for batch in slices_by_size(sizes, AT_ONCE):
                window_hashes = words.hashes[ranges(starts[batch], sizes[batch])]
                in_filter = self.flags[
                    self._flag_numbers(window_hashes, items[batch], sizes[batch])
                ]
                overlap = row_sums(
                    in_filter.astype(np.int64), sizes_to_offsets(sizes[batch])
                )
                yield from windows[batch][overlap >= min_overlap[batch]].tolist()

    def _flag_numbers(
        self, hashes: np.ndarray, items: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Map word hashes to Bloom filter slots. `sizes` is the number of hashes per item."""
        first_slot, n_slots = (
            np.repeat(column[items] * FLAGS_PER_WORD, sizes)
            for column in (self.starts, self.sizes)
        )
        return first_slot + ((hashes >> np.uint64(40)).view(np.int64) * n_slots >> 24)

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of piece hits as (start word positions, piece indices)."""
        runs = [np.zeros((3, 0), np.int64)]
        keys = np.zeros(len(words.hashes) + 1, np.uint64)
        for length in range(1, max(self.lengths, default=0) + 1):
            keys = keys[:-1] * GOLDEN + words.hashes[length - 1 :]
            if length in self.lengths:
                runs.append(np.stack(self.keys.runs(keys)))
        positions, starts, counts = np.hstack(runs)
        for batch in slices_by_size(counts, AT_ONCE):
            yield np.repeat(positions[batch], counts[batch]), ranges(
                starts[batch], counts[batch]
            )

    def _surroundings(
        self, words: Words, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return (text, item, start, stop) rows for the windows around hits, merging overlaps."""
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        hits = np.column_stack(
            [rows, self.items[pieces], positions - self.offsets[pieces]]
        )
        rows, items, aligned_starts = hits[np.lexsort(hits.T[::-1])].T
        starts = np.maximum(aligned_starts - self.budgets[items], words.bounds[rows])
        stops = np.minimum(
            aligned_starts + self.sizes[items] + self.budgets[items],
            words.bounds[rows + 1],
        )
        bounds = run_bounds(rows, items, np.cumsum(starts > np.roll(stops, 1)))
        first, last = bounds[:-1], bounds[1:] - 1
        return np.column_stack([rows[first], items[first], starts[first], stops[last]])
