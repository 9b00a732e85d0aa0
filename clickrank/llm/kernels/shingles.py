"""Kernels for hashed word shingles: document frequencies, signatures and Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.kernels.arrays import (
    GOLDEN,
    KeySet,
    as_lists,
    sizes_to_offsets,
    mix64,
    offsets_to_row_ids,
    slices_by_size,
    ranges,
    row_sums,
    run_bounds,
    slices_by_text_bytes,
)
from clickrank.llm.kernels.words import split_on_whitespace

# Minimum bitmap size in 64-bit words. Larger sets use a power of two with at least 1 bit/shingle.
BITMAP_WORDS = 8
# Bytes of text per pack: a chunk whose shingles are counted, or packed for the shuffle, together.
PACK_BYTES = 4 << 20
# A shingle in at least this many documents of one pack is a hot key that would skew its bucket.
COMMON_MIN_PACK_COUNT = 8
SHINGLES_PER_BATCH = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with offsets.

    A text with at least one but fewer than `width` words produces a single short shingle.
    """
    sets = []
    for chunk in slices_by_text_bytes(texts):
        words = split_on_whitespace(pc.ascii_lower(texts[chunk]))
        n_words = np.diff(words.bounds)
        # Zero-pad each text so that shingles never cross text boundaries.
        starts = sizes_to_offsets(n_words + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[ranges(starts[:-1], n_words)] = words.hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            hashes = mix64(hashes + padded[shift:][: len(hashes)])
        sizes = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        sets += [
            np.sort(hashes[i : i + n]) for i, n in zip(starts.tolist(), sizes.tolist())
        ]
    hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
    offsets = sizes_to_offsets([len(text_hashes) for text_hashes in sets])
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], np.searchsorted(np.flatnonzero(is_first), offsets)


def describe_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per pack of (doc_id, text) with set sizes, digests and common shingles."""
    for doc_ids, hashes, offsets in _shingle_packs(batches, width):
        digests = [
            row_sums(h, offsets).view(np.int64)
            for h in (hashes, mix64(hashes + GOLDEN))
        ]
        shingles, counts = np.unique(hashes.view(np.int64), return_counts=True)
        is_common = counts >= COMMON_MIN_PACK_COUNT
        sets = {
            "doc_id": doc_ids,
            "home": _hash_doc_ids(doc_ids),
            "size": np.diff(offsets),
        }
        yield pa.record_batch(
            {
                "sets": _to_single_list(**sets, high=digests[0], low=digests[1]),
                "common": _to_single_list(
                    shingle=shingles[is_common], count=counts[is_common]
                ),
            }
        )


def partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, hot_keys: KeySet, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition (document, shingle) pairs by shingle, yielding one row per pack and bucket.

    Shingles in `hot_keys` are partitioned by document instead, to avoid skew.
    """
    for pack_doc_ids, hashes, offsets in _shingle_packs(batches, width):
        doc_ids = np.repeat(pack_doc_ids, np.diff(offsets))
        shingles = hashes.view(np.int64)
        buckets, (hot_rows, _) = shingles % n_buckets, hot_keys.matches(hashes)
        buckets[hot_rows] = _hash_doc_ids(doc_ids[hot_rows]) % n_buckets
        yield _group_by_bucket(buckets, holders=doc_ids, shingles=shingles)


def count_bucket(
    bucket: pa.Table, hot_keys: KeySet, hot_key_counts: np.ndarray, n_buckets: int
) -> pa.Table:
    """Add document frequencies to the pairs, drop unshared shingles and rebucket by document."""
    doc_ids, shingles = (
        pc.list_flatten(bucket[n]).to_numpy() for n in ("holders", "shingles")
    )
    order = np.argsort(shingles)
    run_lengths = np.diff(run_bounds(shingles[order])).astype(np.int32)
    counts = np.empty(len(order), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    hot_rows, hot_key_indices = hot_keys.matches(shingles.view(np.uint64))
    counts[hot_rows] = hot_key_counts[hot_key_indices]

    shared = np.flatnonzero(counts > 1)
    pairs = {
        "holders": doc_ids[shared],
        "shingles": shingles[shared],
        "counts": counts[shared],
    }
    return pa.table(
        _group_by_bucket(_hash_doc_ids(doc_ids[shared]) % n_buckets, **pairs)
    )


def build_signatures(pairs: pa.Table, sets: pa.Table, threshold_pct: int) -> pa.Table:
    """Build a signature for each of `sets` (doc_id, size) with enough shared shingles to match.

    A signature holds the shared shingles as a sorted array and as a bitmap, plus the rarest ones
    for prefix filtering. The threshold limits how many of a set's shingles a similar set can lack.
    The `prefix` length is that limit plus one, minus the shingles unique to the document, which
    can never match.
    """
    doc_ids, shingles, counts = (
        pc.list_flatten(pairs[name]).to_numpy()
        for name in ("holders", "shingles", "counts")
    )
    doc_order = np.argsort(doc_ids, kind="stable")
    starts, stops = (
        np.searchsorted(doc_ids, sets["doc_id"], side, doc_order)
        for side in ("left", "right")
    )
    prefix_lens = (
        stops - starts - (sets["size"].to_numpy() * threshold_pct + 99) // 100 + 1
    )
    eligible = prefix_lens > 0
    sorted_sets = [shingles[:0]]
    prefixes = [shingles[:0]]
    for start, stop, prefix_len in zip(
        starts[eligible], stops[eligible], prefix_lens[eligible]
    ):
        rows = doc_order[start:stop]
        rows = rows[np.argsort(shingles[rows])]
        sorted_sets.append(shingles[rows])
        prefixes.append(
            shingles[rows[np.argsort(counts[rows], kind="stable")[:prefix_len]]]
        )
    shingles = np.concatenate(sorted_sets)
    offsets = sizes_to_offsets((stops - starts)[eligible])

    # Each shingle flips one bit, so Hamming distance is a lower bound on the symmetric difference.
    min_words = np.maximum(sets["size"].to_numpy()[eligible] / 64, BITMAP_WORDS)
    widths, doc_ids = 1 << np.ceil(np.log2(min_words)).astype(
        np.int64
    ), offsets_to_row_ids(offsets)
    bitmaps = np.zeros(widths.sum(), np.int64)
    bitmap_offsets = sizes_to_offsets(widths)
    words = bitmap_offsets[doc_ids] + (shingles >> 6) % widths[doc_ids]
    bits = 1 << (shingles & 63)
    np.bitwise_xor.at(bitmaps, words, bits)
    return pa.table(
        {
            "doc_id": sets["doc_id"].filter(eligible),
            "size": sets["size"].filter(eligible),
            "shingles": as_lists(offsets, shingles),
            "bitmap": as_lists(bitmap_offsets, bitmaps),
            "prefix": as_lists(
                sizes_to_offsets(prefix_lens[eligible]), np.concatenate(prefixes)
            ),
        }
    )


def similar_pairs(pairs: pa.Table, sets: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the pairs (a_id, b_id) whose Jaccard similarity meets the threshold.

    `sets` provides each document's set size and sorted shingles. Pairs are grouped by `a_id` so
    that all candidates for one set are intersected with it together.
    """
    pairs, sets = pairs.select(["a_id", "b_id"]).sort_by("a_id"), sets.sort_by("doc_id")
    a, b = (np.searchsorted(sets["doc_id"], ids) for ids in pairs.columns)
    shingles = pc.list_flatten(sets["shingles"]).to_numpy()
    sizes = sets["size"].to_numpy()
    lengths = pc.list_value_length(sets["shingles"]).to_numpy()
    offsets = sizes_to_offsets(lengths)
    overlaps = np.zeros(len(a), np.int64)
    groups = run_bounds(a)
    for start, stop in zip(groups, groups[1:]):
        a_shingles = shingles[offsets[a[start]] : offsets[a[start] + 1]]
        b_rows = b[start:stop]
        for chunk in slices_by_size(lengths[b_rows], SHINGLES_PER_BATCH):
            b_shingles = shingles[
                ranges(offsets[b_rows[chunk]], lengths[b_rows[chunk]])
            ]
            hits = (
                a_shingles.take(np.searchsorted(a_shingles, b_shingles), mode="clip")
                == b_shingles
            )
            overlaps[start:stop][chunk] = row_sums(
                1 * hits, sizes_to_offsets(lengths[b_rows[chunk]])
            )
    return pairs.filter(
        overlaps * (100 + threshold_pct) >= (sizes[a] + sizes[b]) * threshold_pct
    )


def _shingle_packs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in slices_by_text_bytes(batch["text"], PACK_BYTES):
            yield batch["doc_id"][chunk].to_numpy(), *shingle_sets(
                batch["text"][chunk], width
            )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash each document id. The hash modulo the bucket count gives the document's bucket."""
    return mix64(doc_ids.view(np.uint64)).view(np.int64)


def _group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row of arrays per bucket, which Spark shuffles far faster than a row per value."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_bounds(buckets[order])
    lists = {name: as_lists(offsets, values[order]) for name, values in columns.items()}
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32)} | lists
    )


def _to_single_list(**columns: np.ndarray) -> pa.ListArray:
    rows = pa.record_batch(columns).to_struct_array()
    return as_lists(np.array([0, len(rows)]), rows)
