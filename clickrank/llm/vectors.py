"""Shared DataFrame helpers for vector search over (`vec_id`, `embedding`) rows."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    forall,
    greatest,
    hypot,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from clickrank.llm.frames import integers, store, deduplicate_documents
from clickrank.operators.joins import join_small_table

# Minimum shards per core, so that even small tables are balanced across all cores.
SHARDS_PER_CORE = 2


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, then drop null vectors and those with null or non-finite components."""
    vectors = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return deduplicate_documents(vectors, "vec_id", "embedding").where(is_finite)


def first_copies(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector, pruning map-side before the shuffle.

    Ties are broken by smallest id, so further duplicates cannot be in any query's top `max_copies`.
    """
    window = Window.partitionBy(xxhash64("embedding"), "embedding").orderBy("vec_id")
    ranked = vectors.withColumn("copy", row_number().over(window))
    return ranked.where(col("copy") <= max_copies).drop("copy")


def euclidean_length() -> Column:
    """Compute the L2 norm of `embedding` in double precision."""
    return aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x.cast("double")))


def shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum dimension (at least 1)."""
    max_dim = greatest(F.max(size("embedding")), lit(1))
    return tuple(vectors.agg(count("*"), max_dim).first())


def shard_count(spark: SparkSession, n_rows: int, task_rows: int) -> int:
    """Return a shard count that uses every core and averages at most `task_rows` rows per shard."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(math.ceil(n_rows / task_rows), SHARDS_PER_CORE * n_cores)


def search_shards(
    visits: DataFrame,
    vectors: DataFrame,
    task_rows: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the queries in `visits` with `vectors` by `shard` and apply `search` to each group.

    Shards with no queries are not shuffled. Shards with more than `task_rows` queries are salted:
    queries are hashed into salt buckets (`lane`) and the vectors are replicated to each bucket, so
    a task holds a bounded number of both.
    """
    n_salts = ceil(count("*") / task_rows).alias("lanes")
    salt_counts = store(visits.groupBy("shard").agg(n_salts), "lanes")
    n_tasks = 2 * (salt_counts.agg(F.sum("lanes")).first()[0] or 1)

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            join_small_table(df, salt_counts, "shard", "inner")
            .withColumn("lane", salt)
            .drop("lanes")
        )
        return salted.repartition(n_tasks, "shard", "lane")

    query_groups = repartition_with_salt(
        visits, pmod(xxhash64("vec_id"), "lanes")
    ).groupBy("shard", "lane")
    vector_groups = repartition_with_salt(
        vectors, explode(integers(0, col("lanes")))
    ).groupBy("shard", "lane")
    return query_groups.cogroup(vector_groups).applyInArrow(search, schema)
