"""BM25 ranking of all documents for each item in a query set, using exact integer arithmetic.

Texts are scanned once to build small inverted indexes of the terms that may occur in the items.
The indexes provide the corpus statistics and are then scored map-side against the items' weights.
Only term counts and each task's top documents are shuffled, so neither a term that appears in every
document nor a document with millions of duplicates causes skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    ln,
    shiftright,
    struct,
)

from clickrank.llm.frames import (
    top_k_per_query,
    broadcast,
    map_broadcast_blocks,
    store,
    deduplicate_documents,
)
from clickrank.llm.kernels.impact_tiles import (
    FILTER_WORDS,
    ItemBlock,
    BM25Params,
    hashed_terms,
    index_packs,
)

PACKS_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, "
    "terms array<long>, holders array<int>, places array<int>, counts array<int>"
)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 90,
    block_terms: int = 1 << 20,
) -> DataFrame:
    """Return the top `k` documents as (item_id, rank, doc_id, score) for `items` (item_id, text).

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. Let N be the number of documents with at least one term, and L their
    total term count. For a term with document frequency `df` and term frequency `tf` in a document
    of `n` terms, with every division in `impact` rounded down:

        weight = floor(1000 * ln((2N + 2) / (2df + 1)))
        impact = 10^9 * tf / (1000 * tf + k1_tenths * (100 - b_percent + b_percent * n * N / L))

    The score is the sum of weight * impact over the item's distinct terms. Only positive scores are
    returned, and ties go to the smaller doc_id. Texts are never truncated; documents and items with
    null text or no terms are excluded. Items are deduplicated by id in the same way as documents.
    They are broadcast `block_terms` terms at a time, which does not affect the results.
    """
    if min(k, block_terms) < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k and block_terms start at 1, k1_tenths at 0; b_percent is 0 to 100"
        )
    docs = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    items = deduplicate_documents(
        items.select(col("item_id").cast("long"), "text"), "item_id"
    )
    terms = array_distinct(arrow_udf(hashed_terms, "array<long>")("text"))
    item_terms = store(
        items.select("item_id", explode(terms).alias("term")), "item-terms"
    )

    index = _build_inverted_index(docs, item_terms)
    doc_lengths = index.select(explode("lengths").alias("n")).where(col("n") > 0)
    n_documents, n_terms = doc_lengths.agg(count("*"), F.sum("n")).first()
    bm25_params = BM25Params(k1_tenths, b_percent, n_documents, n_terms or 0)

    def search_block(block: Broadcast) -> DataFrame:
        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return block.value.best(batches, bm25_params, k)

        return index.mapInArrow(
            score_partition, "item_id long, doc_id long, score long"
        )

    item_weights = store(
        _weight_item_terms(item_terms, index, n_documents), "item-weights"
    )
    candidates = map_broadcast_blocks(
        item_weights, ["item_id"], block_terms, ItemBlock, search_block
    )
    return top_k_per_query(candidates, "item_id", "doc_id", k)


def _build_inverted_index(docs: DataFrame, item_terms: DataFrame) -> DataFrame:
    """Build and store the inverted index, filtered by a fixed-size bitmap of the items' terms."""
    word = shiftright("term", 6).bitwiseAND(FILTER_WORDS - 1).alias("word")
    bits = bit_or(expr("shiftleft(1L, int(term & 63))")).alias("bits")
    bitmap_words = item_terms.groupBy(word).agg(bits).toArrow()
    bitmap = np.zeros(FILTER_WORDS, np.int64)
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    term_filter = broadcast(docs.sparkSession, bitmap)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return index_packs(batches, term_filter.value)

    return store(docs.mapInArrow(index_partition, PACKS_SCHEMA), "term-packs")


def _weight_item_terms(
    item_terms: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    """Return each item's indexed `terms` with positive IDF weights, and their count as `size`."""
    doc_freqs = index.select(inline(arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    idf = floor(1000 * ln((2 * n_documents + 2) / (2 * F.sum("holders") + 1)))
    return (
        doc_freqs.groupBy("term")
        .agg(idf.alias("weight"))
        .where(col("weight") > 0)
        .join(item_terms, "term")
        .groupBy("item_id")
        .agg(
            collect_list(struct("term", "weight")).alias("terms"),
            count("*").alias("size"),
        )
    )
