"""Utilities for ragged arrays (flat values plus row offsets) and for hashing byte spans."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Bytes of text per batch, small enough for the working arrays to fit in the CPU cache.
STEP_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    """Convert lists to matrix rows, right-padding with zeros to `width`."""
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(lists).to_numpy()
    return matrix


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed `limit` by at most their last row's size."""
    offsets = run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def slices_by_text_bytes(
    texts: pa.Array, batch_bytes: int = STEP_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices of about `batch_bytes`. A single text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return slices_by_size(sizes, batch_bytes) if len(texts) else iter([slice(0, 0)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def extract_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Return the given byte spans as an Arrow binary array."""
    view = memoryview(data)
    spans = [
        view[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return pa.array(spans, pa.binary())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    n_chunks = (sizes + 7) >> 3
    chunk_offsets = ranges(0, n_chunks) << 3
    remaining = np.repeat(sizes, n_chunks) - chunk_offsets
    values = (
        sliding_uint64(data)[np.repeat(starts, n_chunks) + chunk_offsets]
        & LOW_BYTES[np.minimum(remaining, 8)]
    )
    return mix64(
        row_sums(
            mix64(values + remaining.view(np.uint64) * GOLDEN),
            sizes_to_offsets(n_chunks),
        )
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers. Empty rows sum to 0, and unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


class KeySet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that rejects most misses."""

    def __init__(self, sorted_keys: np.ndarray) -> None:
        prefix_bits = min(24, len(sorted_keys).bit_length() + 6)
        self.keys = sorted_keys
        self.shift = np.uint64(64 - prefix_bits)
        self.present = np.zeros(1 << prefix_bits, bool)
        self.present[sorted_keys >> self.shift] = True

    def runs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidate indices in `hashes`, with the start and count of their matching keys."""
        candidates = np.flatnonzero(self.present[(hashes >> self.shift).view(np.int64)])
        starts = np.searchsorted(self.keys, hashes[candidates], "left")
        return (
            candidates,
            starts,
            np.searchsorted(self.keys, hashes[candidates], "right") - starts,
        )

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into `hashes` and into the keys for every matching pair."""
        candidates, starts, counts = self.runs(hashes)
        return np.repeat(candidates, counts), ranges(starts, counts)
