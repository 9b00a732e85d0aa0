"""Exact substring deduplication using a range-partitioned suffix array.

1. Suffixes are sampled at content-defined anchors, about one per seventy bytes, so that every
   occurrence of a repeated window contains a suffix at the same offset.
2. A suffix with a unique prefix cannot be part of a repeat. Counting prefix hashes filters out
   these suffixes before any text is copied for them.
3. The remaining suffixes are range-partitioned into buckets using sampled boundaries. Ties are
   broken by document, which avoids skew even when most documents share a passage.
4. Each bucket is sorted by multikey quicksort, and repeats are detected from the common prefixes
   of adjacent suffixes.
5. The windows at each bucket's two boundaries are compared with those of the other buckets.

No step introduces false negatives: the result equals an all-pairs comparison of the windows.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from clickrank.llm.frames import (
    digest,
    temp_column_name,
    store,
    deduplicate_documents,
    with_fields,
)
from clickrank.llm.kernels.suffixes import (
    anchor_leads,
    bucket_repeats,
    suffix_records,
    remove_spans,
)

MAX_WINDOW = 1 << 16


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 48 << 20
) -> DataFrame:
    """Add the repeated spans (`removed_spans`) and remaining text (`kept`) to each document.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs at
    another position, in the same document or another. All occurrences are removed, including the
    first; they may overlap but never cross document boundaries. `removed_spans` lists the maximal
    removed spans as (start, stop). `kept` is binary because a span may end inside a multi-byte
    character. Nothing is removed from null or short texts, and texts of any length are searched in
    full. Each task sorts about `bucket_bytes` of suffixes.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW}")
    docs = deduplicate_documents(docs)
    texts = docs.select(col("doc_id").cast("long"), "text")
    spans = _repeated_spans(
        texts.where(octet_length("text") >= min_bytes), min_bytes, bucket_bytes
    )
    spans_col = temp_column_name()
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    joined = docs.join(
        spans.groupBy("doc_id").agg(sorted_spans.alias(spans_col)), "doc_id", "left"
    )

    @arrow_udf("removed_spans array<struct<start: int, stop: int>>, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
        rows = [
            remove_spans(t.as_py() or b"", s.as_py() or [])
            for t, s in zip(texts, span_lists)
        ]
        return pa.array(
            rows, pa.struct({"removed_spans": pa.list_(span_type), "kept": pa.binary()})
        )

    return with_fields(
        joined, remove_spans_udf(col("text").cast("binary"), spans_col)
    ).drop(spans_col)


def _repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return (doc_id, start, stop) spans, possibly overlapping, that cover all repeated windows."""
    anchor_stats = store(_unique_anchors(texts, window), "anchors")
    n_records = anchor_stats.agg(F.sum("shared")).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, n_records * 2 * window // bucket_bytes + 1)
    repeats = store(
        texts.join(anchor_stats.drop("shared"), "doc_id", "left")
        .where(~col("all_lone").eqNullSafe(True))
        .mapInArrow(
            partial(suffix_records, window=window),
            "suffix binary, before binary, doc_id long, anchor int, stretch int",
        )
        .repartitionByRange(n_buckets, "suffix", "doc_id", "anchor")
        .mapInArrow(
            partial(bucket_repeats, window=window),
            "doc_id long, start int, stop int, edge_window binary",
        )
        .withColumn("edge_window", digest(col("edge_window"))),
        "repeats",
    )
    # Each bucket emits a given window once, so no group here is larger than the number of buckets.
    cross_bucket = (
        repeats.where(col("edge_window").isNotNull())
        .withColumn("buckets", count("*").over(Window.partitionBy("edge_window")))
        .where(col("buckets") > 1)
    )
    within_bucket = repeats.where(col("edge_window").isNull())
    return within_bucket.unionByName(cross_bucket.drop("buckets")).drop("edge_window")


def _unique_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's anchor indices with a unique prefix, or a flag if all are unique.

    The single row of a unique prefix (`lead`) identifies its document, so frequent prefixes are
    only counted and never joined. `shared`, summed over all rows, counts the non-unique anchors.
    """
    prefixes = texts.mapInArrow(
        partial(anchor_leads, window=window),
        "lead long, doc_id long, number int, anchors int",
    )
    anchor_aggs = [F.min(name).alias(name) for name in ("doc_id", "number", "anchors")]
    is_unique = col("places") == 1
    all_unique = size("lone").eqNullSafe(col("anchors"))
    return (
        prefixes.groupBy("lead")
        .agg(count("*").alias("places"), *anchor_aggs)
        .groupBy("doc_id")
        .agg(
            collect_list(when(is_unique, col("number"))).alias("lone"),
            F.max(when(is_unique, col("anchors"))).alias("anchors"),
            F.sum(when(~is_unique, col("places"))).alias("shared"),
        )
        .select(
            "doc_id",
            "shared",
            all_unique.alias("all_lone"),
            when(~all_unique, col("lone")).alias("lone"),
        )
    )
