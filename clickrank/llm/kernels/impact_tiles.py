"""Integer BM25 scoring by tiled dense matrix multiplication of item weights and term impacts.

Tiles store integers as float64 so that BLAS can multiply them. The number of terms per tile is
capped to keep every sum below 2^53, and the per-tile products are accumulated as integers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.kernels.arrays import (
    as_lists,
    sizes_to_offsets,
    offsets_to_row_ids,
    ranges,
    run_bounds,
    slices_by_text_bytes,
)
from clickrank.llm.kernels.leaders import TopKAccumulator
from clickrank.llm.kernels.words import search_terms

EXACT_BELOW = 1 << 53
MAX_IMPACT = 1_000_000
# Using few items per tile keeps its vocabulary small, so the tile is not mostly zeros.
TILE_ITEMS = 32
TILE_TERMS = 256
PACK_DOCUMENTS = 1024
PACK_BYTES = 4 << 20
# Size, in 64-bit words, of the bitmap filter for terms that may occur in an item.
FILTER_WORDS = 1 << 18


class BM25Params(NamedTuple):
    """BM25 parameters (k1 in tenths, b in percent) and the corpus document and term counts."""

    k1_tenths: int
    b_percent: int
    n_documents: int
    n_terms: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return k1 times each document's length normalisation factor, in thousandths."""
        # Use Python integers because the product can overflow 64 bits before the division.
        relative_lengths = (
            doc_lengths.astype(object)
            * self.b_percent
            * self.n_documents
            // self.n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


class Pack(NamedTuple):
    """An inverted index over a small batch of documents.

    `terms` is sorted, and `holders` gives the number of consecutive postings for each term. A
    posting is an index into `doc_ids` (`places`) and a term frequency (`counts`).
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    places: np.ndarray
    counts: np.ndarray


class ItemTile(NamedTuple):
    """Sparse term weights for a few `items`, ordered by `columns` in the sorted `vocabulary`."""

    items: np.ndarray
    vocabulary: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def scores(self, pack: Pack, impacts: np.ndarray) -> np.ndarray:
        """Return the item-by-document score matrix, given the impact of each posting."""
        _, tile_term_idx, pack_term_idx = np.intersect1d(
            self.vocabulary, pack.terms, True, return_indices=True
        )
        posting_offsets = sizes_to_offsets(pack.holders)
        chunk_size = min(
            TILE_TERMS, (EXACT_BELOW - 1) // (int(self.weights.max()) * MAX_IMPACT)
        )
        in_pack = np.isin(self.columns, tile_term_idx, kind="table")
        rows = self.rows[in_pack]
        weights = self.weights[in_pack]
        columns = np.searchsorted(tile_term_idx, self.columns[in_pack])

        total = np.zeros((len(self.items), len(pack.doc_ids)), np.int64)
        for start in range(0, len(tile_term_idx), chunk_size):
            terms = pack_term_idx[start : start + chunk_size]
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            weight_matrix = np.zeros((len(self.items), len(terms)))
            weight_matrix[rows[chunk], columns[chunk] - start] = weights[chunk]
            postings = ranges(posting_offsets[terms], pack.holders[terms])
            impact_matrix = np.zeros((len(terms), len(pack.doc_ids)))
            impact_matrix[
                offsets_to_row_ids(sizes_to_offsets(pack.holders[terms])),
                pack.places[postings],
            ] = impacts[postings]
            total += (weight_matrix @ impact_matrix).astype(np.int64)
        return total


class ItemBlock:
    """Items split into tiles. Rows have item_id and `terms`, a non-empty (term, weight) array."""

    def __init__(self, items: pa.Table) -> None:
        self.item_ids = items["item_id"].to_numpy()
        self.tiles = []
        for start in range(0, len(items), TILE_ITEMS):
            term_lists = items["terms"].slice(start, TILE_ITEMS).combine_chunks()
            terms, weights = (
                field.to_numpy() for field in term_lists.flatten().flatten()
            )
            rows = offsets_to_row_ids(
                sizes_to_offsets(pc.list_value_length(term_lists).to_numpy())
            )
            order = np.argsort(terms)
            vocabulary, columns = np.unique(terms[order], return_inverse=True)
            item_idx = start + np.arange(len(term_lists))
            self.tiles.append(
                ItemTile(item_idx, vocabulary, rows[order], columns, weights[order])
            )

    def best(
        self, batches: Iterator[pa.RecordBatch], params: BM25Params, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield (item_id, doc_id, score) for each item's top `k` positive scores across packs."""
        top_k = TopKAccumulator(np.ones(len(self.item_ids), np.int64), k)
        for batch in batches:
            for row in range(len(batch)):
                pack = Pack(
                    *(batch[name][row].values.to_numpy() for name in Pack._fields)
                )
                scaled_tf = 1000 * pack.counts.astype(np.int64)
                length_norms = params.damping(pack.lengths)[pack.places]
                impacts = MAX_IMPACT * scaled_tf // (scaled_tf + length_norms)
                for tile in self.tiles:
                    top_k.add_tile(tile.items, pack.doc_ids, tile.scores(pack, impacts))
        item_idx, doc_ids, scores = top_k.settle()
        yield pa.record_batch(
            {"item_id": self.item_ids[item_idx], "doc_id": doc_ids, "score": scores}
        )


def hashed_terms(texts: pa.Array) -> pa.Array:
    """Return the term hashes of each text, including duplicates."""
    tokenised = (search_terms(texts[chunk]) for chunk in slices_by_text_bytes(texts))
    return pa.concat_arrays(
        [as_lists(words.bounds, words.hashes.view(np.int64)) for words in tokenised]
    )


def index_packs(
    batches: Iterator[pa.RecordBatch], term_filter: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Index (doc_id, text) into one row per `Pack`, keeping terms set in the filter bitmap."""
    for batch in batches:
        for start in range(0, len(batch), PACK_DOCUMENTS):
            docs = batch.slice(start, PACK_DOCUMENTS)
            for chunk in slices_by_text_bytes(docs["text"], PACK_BYTES):
                pack = _build_pack(
                    docs["doc_id"][chunk].to_numpy(), docs["text"][chunk], term_filter
                )
                if pack.lengths.any():
                    columns = [
                        as_lists(np.array([0, len(field)]), field) for field in pack
                    ]
                    yield pa.record_batch(columns, list(Pack._fields))


def _build_pack(doc_ids: np.ndarray, texts: pa.Array, term_filter: np.ndarray) -> Pack:
    chunk_results = []
    for chunk in slices_by_text_bytes(texts):
        words = search_terms(texts[chunk])
        terms = words.hashes.view(np.int64)
        matched_idx = np.flatnonzero(
            term_filter[terms >> 6 & FILTER_WORDS - 1] >> (terms & 63) & 1
        )
        chunk_results.append(
            (
                np.diff(words.bounds),
                terms[matched_idx],
                offsets_to_row_ids(words.bounds)[matched_idx] + chunk.start,
            )
        )
    doc_lengths, terms, doc_idx = map(np.concatenate, zip(*chunk_results))
    terms, term_idx = np.unique(terms, return_inverse=True)
    posting_keys, term_freqs = np.unique(
        term_idx * len(doc_ids) + doc_idx, return_counts=True
    )
    term_idx, doc_idx = np.divmod(posting_keys, len(doc_ids))
    postings = (
        column.astype(np.int32)
        for column in (np.diff(run_bounds(term_idx)), doc_idx, term_freqs)
    )
    return Pack(doc_ids, doc_lengths, terms, *postings)
