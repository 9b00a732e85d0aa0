"""Exact maximum inner product search over integer vectors, with norm-based pruning.

Vectors are range-partitioned into shards by norm. Each query first searches a few of the
highest-norm vectors to get a score threshold that its results must meet. It then probes only the
shards whose norms are large enough to meet it, and each shard prunes further by bucket.

The amount of pruning depends on the data and never changes the result. Equal-norm vectors that
point in all directions cannot be pruned, and are multiplied in dense tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    spark_partition_id,
    transform,
    when,
)

from clickrank.llm.frames import top_k_per_query, broadcast, integers, store
from clickrank.llm.kernels.leaders import LONG
from clickrank.llm.kernels.norm_buckets import Vectors, count_at_least, search
from clickrank.llm.vectors import (
    euclidean_length,
    finite_vectors,
    first_copies,
    search_shards,
    shape,
    shard_count,
)

# Number of highest-norm vectors broadcast to compute each query's initial score threshold.
LEADING_VECTORS = 4096


def quantise(vectors: DataFrame, scale: float = 256) -> DataFrame:
    """Quantise each `embedding` component x to the long floor(scale * x), or null if not finite."""

    def quantise_component(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x * scale))

    doubles = col("embedding").cast("array<double>")
    return vectors.withColumn("embedding", transform(doubles, quantise_component))


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, task_cells: int = 1 << 22
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` inner products, from rank 1.

    Both tables have `vec_id` and an integer `embedding`, as produced by `quantise`. Ties go to the
    smaller id. A query never matches its own id, and matches all other vectors if there are fewer
    than `k`. Scores that overflow 64 bits are clamped to the long range.

    Vectors that are null or have a null component are excluded. Zero vectors are included, and
    short or empty ones are zero-padded. Ids are deduplicated in the same way as document ids. Each
    task holds about `task_cells` vector components and the same number of query components.
    """
    if min(k, task_cells) < 1:
        raise ValueError("k and task_cells must be positive")
    # Fetch one extra candidate, since the results may include the query itself.
    search_k = k + 1
    queries = store(_prepare_vectors(queries), "queries")
    vectors = first_copies(_prepare_vectors(vectors), search_k).withColumn(
        "length", euclidean_length()
    )
    vectors = store(vectors, "vectors")
    (n_vectors, dimension), (_, query_dimension) = shape(vectors), shape(queries)
    dimension = max(dimension, query_dimension)
    task_rows = max(1, task_cells // dimension)

    n_shards = shard_count(vectors.sparkSession, n_vectors, task_rows)
    by_norm = vectors.repartitionByRange(n_shards, desc("length"), "vec_id")
    shards = store(by_norm.withColumn("shard", spark_partition_id()), "length-shards")

    def search_shard(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
        query_vecs = Vectors.of(shard_queries, dimension)
        thresholds = shard_queries["floor"].to_numpy()
        rows, ids, scores = search(
            query_vecs, thresholds, Vectors.of(shard, dimension), search_k
        ).settle()
        return pa.table(
            {"query_id": query_vecs.ids[rows], "vec_id": ids, "score": scores}
        )

    probes = _candidate_shards(queries, shards, dimension, search_k)
    schema = "query_id long, vec_id long, score long"
    candidates = search_shards(
        probes, shards.drop("length"), task_rows, search_shard, schema
    )
    return top_k_per_query(
        candidates.where("query_id != vec_id"), "query_id", "vec_id", k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    if not vectors.schema["embedding"].dataType.simpleString().endswith("int>"):
        raise TypeError("embedding must be an array of integers; see quantise")
    return finite_vectors(vectors).withColumn(
        "embedding", col("embedding").cast("array<long>")
    )


def _candidate_shards(
    queries: DataFrame, shards: DataFrame, dimension: int, k: int
) -> DataFrame:
    """Pair each query with every `shard` that could meet its `floor`, the current k-th score."""
    norm_by_shard = dict(shards.groupBy("shard").agg(F.max("length")).collect())
    max_norms = [
        norm_by_shard.get(shard, -math.inf)
        for shard in range(max(norm_by_shard, default=0) + 1)
    ]
    seeds = shards.where(col("shard") == 0).orderBy(desc("length"), "vec_id")
    seeds = Vectors.of(seeds.limit(LEADING_VECTORS).toArrow(), dimension)
    # An empty shard inherits the next shard's max norm, so that the bounds are non-increasing.
    pruning_bc = broadcast(
        queries.sparkSession, (seeds, np.maximum.accumulate(max_norms[::-1])[::-1])
    )

    def add_search_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seed_vecs, norm_bounds = pruning_bc.value
        for batch in batches:
            query_vecs = Vectors.of(batch, dimension)
            thresholds = search(
                query_vecs, np.full(len(batch), LONG.min), seed_vecs, k
            ).floors
            n_probes = count_at_least(
                norm_bounds, query_vecs.shortest_partners(thresholds)
            ).astype(np.int32)
            yield batch.append_column("floor", thresholds).append_column(
                "reach", n_probes
            )

    schema = "vec_id long, embedding array<long>, floor long, reach int"
    queries_with_bounds = store(queries.mapInArrow(add_search_bounds, schema), "floors")
    # Repartition first, because each query is about to explode into one row per candidate shard.
    repartitioned = queries_with_bounds.repartition(len(max_norms), "vec_id")
    return repartitioned.withColumn("shard", explode(integers(0, col("reach")))).drop(
        "reach"
    )
