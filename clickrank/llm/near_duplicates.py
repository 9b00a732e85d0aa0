"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Identical shingle sets are deduplicated to one representative.
2. Shingle frequencies are counted over the corpus. Documents with too many unique shingles to
   match any other are pruned.
3. Size and prefix filtering: similar sets have similar sizes and share one of their rarest
   shingles. Each such (shingle, size band) blocking key defines a *cell*, which is split into
   tiles of bounded size.
4. Bitmap filtering: within a tile, the Hamming distance between two bitmaps gives an upper bound
   on the overlap. Bitmap width grows with set size, so the bound stays tight for long documents.
5. Only pairs that can still reach the threshold are verified by intersecting their sorted shingle
   arrays. Each array is shuffled once per tile, regardless of how many pairs use it there.

A large cluster of near-duplicates would fill its cells with redundant pairs. The first pass
therefore compares only each cell's pivot (the `typical` column) with the other members, and the
remaining tiles skip the pairs that this pass has already connected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickrank.llm.components import connected_components
from clickrank.llm.frames import (
    broadcast,
    integers,
    store,
    store_and_release_intermediates,
    deduplicate_documents,
    integer_divide,
)
from clickrank.llm.kernels.arrays import KeySet
from clickrank.llm.kernels.shingles import (
    BITMAP_WORDS,
    count_bucket,
    describe_sets,
    partition_shingles,
    build_signatures,
    similar_pairs,
)
from clickrank.operators.joins import lookup

# Shingles with more than 1 / MAX_COMMON_SHINGLES of all common-shingle occurrences are broadcast
# with their counts, which takes at most 12 MB. All other shingles are counted in their buckets.
MAX_COMMON_SHINGLES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_rows: int = 512,
    bucket_shingles: int = 1 << 20,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each document.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's shingle set holds
    its distinct n-grams of `shingle_words` words, or the whole word sequence if that is shorter.
    Two documents match if their Jaccard similarity is at least `percent` / 100, and `component_id`
    is the smallest doc_id in the connected component. Null text or text without words has an empty
    set and no matches. Text is never truncated, and shingles are compared by 64-bit hashes.

    `tile_rows` and `bucket_shingles` control task size and do not affect the result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    texts = deduplicate_documents(docs.select(col("doc_id").cast("long"), "text"))
    batch_stats = store(
        texts.mapInArrow(
            partial(describe_sets, width=shingle_words),
            "sets array<struct<doc_id: long, home: long, size: long, high: long, low: long>>, "
            "common array<struct<shingle: long, count: long>>",
        ),
        "shingle-packs",
    )
    set_key = ["size", "high", "low"]
    sets = batch_stats.select(inline("sets"))
    distinct_sets = store(
        sets.where(col("size") > 0)
        .groupBy(*set_key)
        .agg(F.min("doc_id").alias("doc_id"), min_by("home", "doc_id").alias("home")),
        "distinct-sets",
    )
    total = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism, total // bucket_shingles + 1
    )

    shared = _shared_shingles(texts, batch_stats, shingle_words, n_buckets)
    signed = store(
        _with_signatures(shared, distinct_sets, n_buckets, percent), "signatures"
    )
    roots = _find_components(signed, percent, tile_rows, bucket_shingles)
    set_components = _with_component(distinct_sets, roots).drop("doc_id", "home")
    return lookup(sets, store(set_components, "classes"), set_key, "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return materialized (doc_id, component_id) rows, excluding each group's smallest doc_id."""

    def select_duplicates() -> DataFrame:
        groups = near_duplicate_groups(docs, shingle_words, percent)
        return groups.where(col("doc_id") != col("component_id")).drop("n_shingles")

    return store_and_release_intermediates(select_duplicates, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the document with the smallest doc_id in each near-duplicate group, unchanged."""
    docs = deduplicate_documents(docs)
    return docs.join(
        find_near_duplicates(docs, shingle_words, percent), "doc_id", "left_anti"
    )


def _shared_shingles(
    texts: DataFrame, batch_stats: DataFrame, width: int, n_buckets: int
) -> DataFrame:
    """Return shingles found in multiple documents, as `holders`, `shingles` and `counts` arrays.

    The counts are only used to order shingles globally, rarest first. To avoid bucket skew, counts
    for common shingles are summed from the batches in which they were common.
    """
    spark = texts.sparkSession
    batch_counts = batch_stats.select(inline("common"))
    min_count = (
        batch_counts.agg(F.sum("count")).first()[0] or 0
    ) // MAX_COMMON_SHINGLES + 1
    common_counts = (
        batch_counts.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
        .withColumn("count", least("count", lit(2**31 - 1)).cast("int"))
        .toArrow()
    )
    hashes = common_counts["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    common_bc = broadcast(
        spark, (KeySet(hashes[order]), common_counts["count"].to_numpy()[order])
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partition_shingles(batches, width, common_bc.value[0], n_buckets)

    def count_shingles(bucket: pa.Table) -> pa.Table:
        return count_bucket(bucket, *common_bc.value, n_buckets)

    def find_shared(parity: int) -> DataFrame:
        schema = "bucket int, holders array<long>, shingles array<long>"
        pairs = texts.mapInArrow(assign_buckets, schema).where(
            col("bucket") % 2 == parity
        )
        shared = _group_by_bucket(pairs, n_buckets).applyInArrow(
            count_shingles, f"{schema}, counts array<int>"
        )
        return store(shared, "shared-shingles")

    # Shingles take twice the space of the texts, so process half at a time to limit disk usage.
    return find_shared(0).union(find_shared(1))


def _with_signatures(
    shared: DataFrame, distinct_sets: DataFrame, n_buckets: int, percent: int
) -> DataFrame:
    """Build signatures for the representatives that share enough shingles to have a match."""

    def build_bucket_signatures(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        return build_signatures(pairs, sets, percent)

    sets = distinct_sets.select(
        "doc_id", "size", pmod("home", lit(n_buckets)).cast("int").alias("bucket")
    )
    return (
        _group_by_bucket(shared, n_buckets)
        .cogroup(_group_by_bucket(sets, n_buckets))
        .applyInArrow(
            build_bucket_signatures,
            "doc_id long, size long, shingles array<long>, bitmap array<long>, prefix array<long>",
        )
        .withColumn("n_shared", F.size("shingles").cast("long"))
    )


def _group_by_bucket(rows: DataFrame, n_buckets: int) -> GroupedData:
    return rows.repartitionById(n_buckets, "bucket").groupBy("bucket")


def _find_components(
    signed: DataFrame, percent: int, tile_rows: int, bucket_shingles: int
) -> DataFrame:
    """Return (node, root) for the connected components of the documents with signatures."""
    members = store(_cell_members(signed, percent), "cells")
    pivot_pairs = _first_candidates(members, signed, percent, bucket_shingles)
    roots = connected_components(
        _similar(pivot_pairs, signed, percent, bucket_shingles)
    )
    tile_pairs = _tile_candidates(
        members, signed, roots, percent, tile_rows, bucket_shingles
    )
    return connected_components(
        roots.union(_similar(tile_pairs, signed, percent, bucket_shingles))
    )


def _cell_members(signed: DataFrame, percent: int) -> DataFrame:
    """Return (cell, doc_id, size, typical, reach, is_home) for cells that may contain a match.

    A pair is blocked on its rarest shared shingle and the size band of its smaller set. All rarer
    shingles of either set are then unmatched, which caps the size of a matching set at `reach`.
    `is_home` marks members that can be the smaller set. Of these, the one with the fewest rarer
    shingles is the cell's pivot, `typical`. Cells with identical members, such as those produced
    by the shingles of one shared paragraph, are merged.
    """

    def to_band(size: Column) -> Column:
        return floor(log(101 / percent, size))

    size = col("size")
    max_match_size = col("reach")
    is_home = col("is_home")
    max_overlap = col("n_shared") - col("rarer")
    min_match_size = integer_divide(size * percent + 99, 100)
    entries = (
        signed.select(
            "doc_id", "size", "n_shared", posexplode("prefix").alias("rarer", "shingle")
        )
        .withColumn(
            "reach", integer_divide(max_overlap * (100 + percent), percent) - size
        )
        .withColumn(
            "band",
            explode(
                integers(
                    to_band(min_match_size), to_band(least(size, max_match_size)) + 1
                )
            ),
        )
        .select(
            xxhash64("shingle", "band").alias("cell"),
            "doc_id",
            "size",
            "reach",
            (size - max_overlap).alias("unmatched"),
            ((max_match_size >= size) & (col("band") == to_band(size))).alias(
                "is_home"
            ),
        )
    )
    cells = entries.groupBy("cell").agg(
        count("*").alias("n_members"),
        bit_xor(xxhash64("doc_id")).alias("membership"),
        F.min(when(is_home, struct("unmatched", "doc_id")))["doc_id"].alias("typical"),
        F.min(when(is_home, size)).alias("least_size"),
        F.max(when(is_home, max_match_size)).alias("most_reach"),
    )
    cells = store(
        cells.where((col("n_members") > 1) & col("typical").isNotNull()), "cell-sizes"
    )
    return (
        lookup(entries, cells, ["cell"], "inner")
        .where((max_match_size >= col("least_size")) & (size <= col("most_reach")))
        .groupBy(
            xxhash64("membership", "typical").alias("cell"), "doc_id", "size", "typical"
        )
        .agg(F.max(max_match_size).alias("reach"), F.max(is_home).alias("is_home"))
    )


def _first_candidates(
    members: DataFrame, signed: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Return the (pivot, member) pairs that pass the overlap bound, each assigned to a tile."""
    pairs = members.selectExpr("typical AS a_id", "doc_id AS b_id").where(
        "a_id != b_id"
    )
    pairs = store(pairs.distinct(), "first-pairs")
    for side in "ab":
        signature = struct("size", "n_shared", "bitmap").alias(side)
        sets = signed.select(col("doc_id").alias(f"{side}_id"), signature)
        pairs = lookup(pairs, sets, [f"{side}_id"], "inner")
    a, b = col("a"), col("b")
    candidates = pairs.where(_passes_overlap_bound(a, b, percent)).select(
        "a_id", "b_id", "b.n_shared"
    )
    candidates = store(candidates, "possible-pairs")
    salt_counts = candidates.groupBy("a_id").agg(
        ceil(F.sum("n_shared") / tile_shingles).alias("strips")
    )
    tile = xxhash64("a_id", pmod(xxhash64("b_id"), "strips")).alias("tile")
    return lookup(candidates, salt_counts, ["a_id"], "inner").select(
        tile, "a_id", "b_id"
    )


def _tile_candidates(
    members: DataFrame,
    signed: DataFrame,
    roots: DataFrame,
    percent: int,
    tile_rows: int,
    tile_shingles: int,
) -> DataFrame:
    """Return each cell's pairs that are not yet connected and pass the size and overlap bounds.

    Uses a salted self-join. Members outside the pivot's component get salts 0, 1, ..., and the
    others get -1, -2, ... A tile joins one salt group of `is_home` members with one salt group of
    all members, and tiles with two negative salts are skipped. Each salt group is limited to about
    `tile_rows` rows or `tile_shingles` shingles.
    """
    is_home = col("is_home")
    is_outside = col("outside")
    pivot_roots = roots.select(col("node").alias("typical"), "root")
    members = lookup(_with_component(members, roots), pivot_roots, ["typical"], "left")
    members = members.withColumn(
        "outside", col("component") != coalesce("root", "typical")
    )
    members = store(members.drop("root", "typical"), "cell-members")

    def count_salts(condition: Column) -> Column:
        weight = greatest(col("size") * tile_rows, lit(tile_shingles))
        loads = [
            F.sum(when(condition & part, weight).otherwise(0))
            for part in (is_outside, ~is_outside)
        ]
        counts = [ceil(load / (tile_rows * tile_shingles)) for load in loads]
        return struct(counts[0].alias("outer"), counts[1].alias("inner"))

    grids = members.groupBy("cell").agg(
        count_salts(is_home).alias("row"), count_salts(lit(True)).alias("col")
    )
    grids = store(grids.where(col("col.outer") > 0), "grids")
    members = lookup(members, grids, ["cell"], "inner").join(
        signed.drop("size", "shingles", "prefix"), "doc_id"
    )
    members = store(members, "open-cells")

    def assign_tiles(
        rows: DataFrame, axis: str, other_axis: str, side: str
    ) -> DataFrame:
        n_salts = col(axis)
        n_other_salts = col(other_axis)
        doc_hash = xxhash64("doc_id")
        salt = when(is_outside, pmod(doc_hash, n_salts["outer"])).otherwise(
            -1 - pmod(doc_hash, n_salts["inner"])
        )
        other_salts = integers(
            when(is_outside, -n_other_salts["inner"]).otherwise(0),
            n_other_salts["outer"],
        )
        member = struct("doc_id", "size", "n_shared", "bitmap", "reach", "component")
        return rows.select(
            "cell",
            salt.alias(axis),
            explode(other_salts).alias(other_axis),
            member.alias(side),
        )

    a, b = col("a"), col("b")
    return (
        assign_tiles(members.where(is_home), "row", "col", "a")
        .join(assign_tiles(members, "col", "row", "b"), ["cell", "row", "col"])
        .where(
            (a["size"] < b["size"])
            | (a["size"] == b["size"]) & (a["doc_id"] < b["doc_id"])
        )
        .where(
            (a["component"] != b["component"])
            & (a["size"] <= b["reach"])
            & (b["size"] <= a["reach"])
        )
        .where(_passes_overlap_bound(a, b, percent))
        .selectExpr(
            "xxhash64(cell, row, col) AS tile", "a.doc_id AS a_id", "b.doc_id AS b_id"
        )
    )


def _similar(
    pairs: DataFrame, signed: DataFrame, percent: int, bucket_shingles: int
) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Small tiles are batched into buckets."""
    pairs = store(
        pairs.groupBy("a_id", "b_id").agg(F.min("tile").alias("tile")), "pairs"
    )
    endpoints = pairs.select("tile", explode(array("a_id", "b_id")).alias("doc_id"))
    tile_docs = endpoints.groupBy("tile", "doc_id").count().join(signed, "doc_id")
    load = tile_docs.agg(F.sum(col("n_shared") + col("count"))).first()[0] or 0
    n_buckets = max(
        pairs.sparkSession.sparkContext.defaultParallelism, load // bucket_shingles + 1
    )

    def verify_pairs(bucket_pairs: pa.Table, bucket_sets: pa.Table) -> pa.Table:
        return similar_pairs(bucket_pairs, bucket_sets, percent)

    bucket = pmod(xxhash64("tile"), lit(n_buckets)).cast("int").alias("bucket")
    shingle_arrays = signed.select("doc_id", "size", "shingles")
    sets = endpoints.select(bucket, "doc_id").distinct().join(shingle_arrays, "doc_id")
    pairs = _group_by_bucket(pairs.select(bucket, "a_id", "b_id"), n_buckets)
    return pairs.cogroup(_group_by_bucket(sets, n_buckets)).applyInArrow(
        verify_pairs, "a_id long, b_id long"
    )


def _passes_overlap_bound(a: Column, b: Column, percent: int) -> Column:
    """Check the overlap bound, where each differing bitmap bit implies an unmatched shingle."""
    widths = F.size(a["bitmap"]), F.size(b["bitmap"])

    def hamming_distance(x: Column, y: Column) -> Column:
        return bit_count(x.bitwiseXOR(y))

    def xor_fold(bitmap: Column) -> Column:
        def fold_word(start: Column) -> Column:
            indices = sequence(start, F.size(bitmap) - 1, least(*widths))
            return aggregate(
                indices, lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(bitmap[i])
            )

        folded = transform(integers(0, least(*widths)), fold_word)
        return when(F.size(bitmap) == least(*widths), bitmap).otherwise(folded)

    # Most pairs have minimum-width bitmaps, so unroll that sum to let Spark use code generation.
    unrolled_distance = sum(
        hamming_distance(a["bitmap"][i], b["bitmap"][i]) for i in range(BITMAP_WORDS)
    )
    word_distances = zip_with(
        xor_fold(a["bitmap"]), xor_fold(b["bitmap"]), hamming_distance
    )
    folded_distance = aggregate(word_distances, lit(0), lambda acc, x: acc + x)
    distance = when(greatest(*widths) == BITMAP_WORDS, unrolled_distance).otherwise(
        folded_distance
    )
    max_overlap = integer_divide(a["n_shared"] + b["n_shared"] - distance, 2)
    return max_overlap * (100 + percent) >= (a["size"] + b["size"]) * percent


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")
