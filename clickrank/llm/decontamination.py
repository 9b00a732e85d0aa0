"""Detect documents that contain exact or fuzzy matches of benchmark test items.

Texts are compared as word sequences, ignoring case and punctuation. An index of item segments is
broadcast so that documents can be searched without a shuffle.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
)

from clickrank.llm.frames import (
    broadcast,
    digest,
    map_broadcast_blocks,
    temp_column_name,
    store,
)
from clickrank.llm.kernels.arrays import slices_by_text_bytes
from clickrank.llm.kernels.edit_search import PieceIndex
from clickrank.operators.joins import lookup

LEAKS_SCHEMA = "array<struct<item_id: long, distance: int, end_word: int>>"
# Per-item index overhead in bytes, excluding the text.
ITEM_BYTES = 64


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 20,
    block_bytes: int = 16 << 20,
    name: str = "leaks",
) -> DataFrame:
    """Add an array column of the `benchmark` (item_id, text) items found in each row's text.

    An item of `n` words matches if its word-level edit distance to some span of the text is at most
    `n * error_percent // 100`. Each entry has `item_id`, the minimum such `distance`, and
    `end_word`, the number of words up to the end of the first best-matching span.

    Texts and items without words never match, and entries are deduplicated. Texts are never
    truncated. Even single-word items are searched for, so exclude any too short to indicate
    contamination. A benchmark larger than `block_bytes` is broadcast one block at a time. Each
    block's scan of the documents materializes only its matches, which are joined to the rows once.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must lie between 0 and 99")
    items = (
        benchmark.select(
            col("item_id").cast("long"), make_valid_utf8("text").alias("text")
        )
        .where(col("text").isNotNull())
        .distinct()
        .withColumn("size", octet_length("text").cast("long") + ITEM_BYTES)
    )

    def build_index(block: pa.Table) -> PieceIndex:
        item_ids, texts = (
            block[column].combine_chunks() for column in ("item_id", "text")
        )
        return PieceIndex(item_ids, texts, error_percent)

    if (items.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        index = broadcast(docs.sparkSession, build_index(items.toArrow()))
        return docs.withColumn(name, sort_array(array_distinct(_find_leaks(index))))

    # Use a digest of the text as the join key, since rows may not have unique ids.
    join_key = digest(col("text")).alias("key")

    def find_matches(index: Broadcast) -> DataFrame:
        return docs.select(join_key, explode(_find_leaks(index)).alias("leak"))

    matches = map_broadcast_blocks(
        items, ["item_id", "text"], block_bytes, build_index, find_matches
    )
    leaks = matches.groupBy("key").agg(sort_array(collect_set("leak")).alias("leaks"))
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    joined = lookup(keyed_docs, store(leaks, "leaks"), ["key"], "left")
    leaks_col = coalesce("leaks", array().cast(LEAKS_SCHEMA))
    return joined.select(
        col("row").withField(f"`{name}`", leaks_col).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Drop rows in which `with_leaks` finds a benchmark item, leaving the rest unchanged."""
    leaks_col = temp_column_name()
    annotated = with_leaks(docs, benchmark, error_percent, name=leaks_col)
    return annotated.where(size(leaks_col) == 0).drop(leaks_col)


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the items plus a row, with the same id, for each line of at least `min_words` words.

    Use this for corpora where line-level deduplication may have left only part of an item.
    """
    lines = benchmark.select("item_id", explode(split("text", "\n")).alias("text"))
    has_min_words = regexp_count("text", lit(r"[\p{L}\p{N}]+")) >= min_words
    return benchmark.select("item_id", "text").union(lines.where(has_min_words))


def _find_leaks(index: Broadcast) -> Column:
    @arrow_udf(LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.value.search(texts[chunk]) for chunk in slices_by_text_bytes(texts)]
        )

    return search(make_valid_utf8("text"))
