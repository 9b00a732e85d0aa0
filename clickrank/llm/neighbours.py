"""Approximate maximum inner product search using multi-probe p-stable LSH.

Each vector is hashed once and assigned to one bucket per hash table. Buckets are partitioned into
shards by key, and skewed buckets are salted across as many shards as needed. A query is routed only
to the shards of the buckets it probes, where candidates are scored exactly; Spark then merges the
results from all tables.

How selective the tables can be depends on the data, so they are tuned against an exact search over
all vectors for a small sample of the queries.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    least,
    lit,
    log,
    pmod,
    xxhash64,
)

from clickrank.llm.frames import top_k_per_query, broadcast, store
from clickrank.llm.kernels.arrays import as_matrix, run_bounds
from clickrank.llm.kernels.probe_tuning import Trial, cost_of
from clickrank.llm.kernels.stable_hashing import (
    HashFamily,
    ProbePlan,
    Reranker,
    ShardRouter,
)
from clickrank.llm.vectors import (
    euclidean_length,
    finite_vectors,
    first_copies,
    search_shards,
    shape,
    shard_count,
)
from clickrank.operators.joins import join_small_table

logger = logging.getLogger(__name__)

# Maximum ratio between the largest and smallest vector norms in a band.
BAND_RATIO = 1.25
HASH_COUNTS = (1, 2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 32)
# A bucket is split once it exceeds this fraction of a shard.
PIECE_SHARE = 0.25
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Accuracy targets and task sizing for a nearest neighbour search.

    Attributes:
        k: Neighbours per query.
        exact: Whether to skip hashing and compare every query with every vector.
        recall: Target fraction of the sampled queries' true neighbours that the probes must find.
        sample_queries: Maximum size of that sample. The sampled queries, their neighbours and ten
            times as many other vectors are collected to the driver.
        n_tables: Number of hash tables. The index holds one copy of every vector per table.
        probes_per_table: Maximum buckets that a query may probe per table and band. The search
            fails if it cannot reach the target recall within this limit.
        task_cells: Per-task limit on total vector components, and likewise on query components.
        seed: Random seed for the projections.
    """

    k: int = 20
    exact: bool = False
    recall: float = 0.96
    sample_queries: int = 200
    n_tables: int = 4
    probes_per_table: int = 256
    task_cells: int = 1 << 22
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.k,
            self.sample_queries,
            self.n_tables,
            self.probes_per_table,
            self.task_cells,
        )
        if min(sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "counts must be positive, and recall must lie above 0 and up to 1"
            )


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top `k` neighbours found for each query.

    Both inputs have `vec_id` and `embedding`. The score is the exact inner product in double
    precision. Ranks start at 1, and ties go to the smaller id. A query never matches its own id.
    It gets `k` rows whenever that many other vectors exist: if its buckets hold too few candidates,
    it falls back to a full scan, which is flagged in the added `exhaustive` column.

    Vectors that are null, empty or zero, or have a null or non-finite component, are excluded.
    Shorter vectors are treated as zero-padded. Ids are deduplicated the same way as document ids.
    """
    queries = store(_valid_vectors(queries), "queries")
    n_queries, dimension = shape(queries)
    index = VectorIndex.of(vectors, settings, dimension)
    if settings.exact or not n_queries or not index.size:
        return index.scan(queries, n_queries)
    results = store(index.search(queries, index.tune(queries, n_queries)), "neighbours")

    complete_ids = results.where(col("rank") == settings.k).select("query_id")
    incomplete = store(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti"),
        "short-queries",
    )
    if not (n_incomplete := incomplete.count()):
        return results
    logger.info(
        "%d of %d queries found too few vectors and scan them all",
        n_incomplete,
        n_queries,
    )
    return results.join(complete_ids, "query_id", "left_semi").union(
        index.scan(incomplete, n_incomplete)
    )


@dataclass(frozen=True)
class VectorIndex:
    """Search index over `size` materialized vectors, each assigned a `band` by its norm."""

    vectors: DataFrame
    size: int
    dimension: int
    settings: SearchSettings

    @classmethod
    def of(
        cls, vectors: DataFrame, settings: SearchSettings, dimension: int = 1
    ) -> "VectorIndex":
        """Build an index using the larger of the query `dimension` and the vectors' dimension."""
        band = F.round(log(BAND_RATIO, euclidean_length())).cast("int")
        retained = first_copies(_valid_vectors(vectors), settings.k + 1)
        stored = store(retained.withColumn("band", band), "vectors")
        size, max_dimension = shape(stored)
        return cls(stored, size, max(dimension, max_dimension), settings)

    def tune(self, queries: DataFrame, n_queries: int) -> ProbePlan:
        """Return the cheapest probe plan that meets the target recall on a query sample."""
        settings = self.settings
        trial = self._trial(queries, n_queries)
        if trial is None:
            return ProbePlan.exhaustive(self.dimension)
        params = settings.probes_per_table, settings.seed
        families = (
            HashFamily(self.dimension, settings.n_tables, n, *params)
            for n in HASH_COUNTS
        )
        plans = [
            plan for family in families if (plan := trial.plan(family, settings.recall))
        ]
        if not plans:
            raise ValueError(
                "The recall is out of reach: raise probes_per_table or set exact"
            )
        plan = min(plans, key=cost_of)
        logger.info(
            "A query probes %d buckets of %d entries",
            sum(plan.n_probes),
            plan.candidates,
        )
        return plan

    def search(
        self, queries: DataFrame, plan: ProbePlan, exhaustive: bool = False
    ) -> DataFrame:
        """Return each query's top-scoring vectors from the buckets probed by `plan`."""
        spark = queries.sparkSession
        dimension = self.dimension
        top_n = self.settings.k + 1
        entries, router = self._filed(plan)
        router_bc = broadcast(spark, router)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return router_bc.value.visits(batches, plan)

        def rerank(shard_queries: pa.Table, shard: pa.Table) -> pa.Table:
            reranker = Reranker(shard_queries, dimension, top_n)
            reranker.show_buckets(shard_queries["keys"], shard)
            return pa.table(reranker.found())

        # Repartition first, because each row is about to be replicated to every shard it probes.
        partitioned = queries.repartition(router.n_shards, "vec_id")
        routed = partitioned.mapInArrow(
            route, f"{queries.schema.toDDL()}, keys array<long>, shard int"
        )
        results = search_shards(
            store(routed, "visits"), entries, self._task_rows, rerank, FOUND
        )
        grouped = results.repartition("query_id").groupBy("query_id", "vec_id")
        return self._ranked(grouped.agg(F.max("score").alias("score")), exhaustive)

    def scan(self, queries: DataFrame, n_queries: int) -> DataFrame:
        """Run an exact search. Queries that fit one task are broadcast to avoid shuffling vectors."""
        if n_queries > self._task_rows:
            return self.search(
                queries, ProbePlan.exhaustive(self.dimension), exhaustive=True
            )
        queries_bc = broadcast(queries.sparkSession, queries.toArrow())
        dimension = self.dimension
        top_n = self.settings.k + 1

        def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reranker = Reranker(queries_bc.value, dimension, top_n)
            for batch in filter(len, batches):
                reranker.show_all(batch)
            yield reranker.found()

        return self._ranked(self.vectors.mapInArrow(rerank, FOUND), exhaustive=True)

    @property
    def _task_rows(self) -> int:
        return max(1, self.settings.task_cells // self.dimension)

    def _ranked(self, results: DataFrame, exhaustive: bool) -> DataFrame:
        candidates = results.where("query_id != vec_id")
        ranked = top_k_per_query(candidates, "query_id", "vec_id", self.settings.k)
        return ranked.withColumn("exhaustive", lit(exhaustive))

    def _filed(self, plan: ProbePlan) -> tuple[DataFrame, ShardRouter]:
        """Return one row per vector and table with its `key` and `shard`, plus the shard router."""
        n_entries = self.size * len(plan.family.origins)
        n_shards = shard_count(self.vectors.sparkSession, n_entries, self._task_rows)

        @arrow_udf("array<long>")
        def compute_bucket_keys(embeddings: pa.Array, bands: pa.Array) -> pa.Array:
            return plan.filing_keys(embeddings, bands)

        keys = array_distinct(compute_bucket_keys("embedding", "band")).alias("keys")
        hashed = store(self.vectors.select("vec_id", "embedding", keys), "hashed")
        entries = hashed.select("vec_id", "embedding", explode("keys").alias("key"))
        # There are at most 1 / PIECE_SHARE skewed buckets per shard, so they are safe to collect.
        n_salts = ceil(count("*") * (n_shards / PIECE_SHARE / max(n_entries, 1)))
        salt_counts = entries.groupBy("key").agg(
            least(n_salts, lit(n_shards)).alias("pieces")
        )
        skewed_keys = store(salt_counts.where(col("pieces") > 1), "crowded")
        salt = pmod(xxhash64("vec_id"), coalesce("pieces", lit(1)))
        shard = ((pmod("key", lit(n_shards)) + salt) % n_shards).cast("int")
        sharded = join_small_table(entries, skewed_keys, "key", "left").withColumn(
            "shard", shard
        )
        skew_arrays = (column.to_numpy() for column in skewed_keys.toArrow().columns)
        return sharded.drop("pieces"), ShardRouter(n_shards, *skew_arrays)

    def _trial(self, queries: DataFrame, n_queries: int) -> Trial | None:
        """Collect samples and ground truth for tuning; None if no sampled query has a neighbour."""

        def sample_rows(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
            prefilter = pmod(xxhash64("vec_id"), lit(n_rows)) < 2 * sample_size + 20
            return (
                df.where(prefilter)
                .orderBy(xxhash64("vec_id"), "vec_id")
                .limit(sample_size)
            )

        sample_size = min(self.settings.sample_queries, n_queries)
        sample = store(sample_rows(queries, n_queries, sample_size), "sampled-queries")
        ground_truth = store(self.scan(sample, sample_size), "true-neighbours")
        pairs = ground_truth.join(sample.toDF("query_id", "query"), "query_id")
        pairs = pairs.join(self.vectors, "vec_id").toArrow().sort_by("query_id")
        if not pairs:
            return None
        background = sample_rows(
            self.vectors, self.size, 10 * self.settings.sample_queries
        ).toArrow()
        bounds = run_bounds(pairs["query_id"].to_numpy())
        query_matrix, neighbours, background = (
            as_matrix(embeddings, self.dimension, np.float64)
            for embeddings in (
                pairs["query"].take(bounds[:-1]),
                pairs["embedding"],
                background["embedding"],
            )
        )
        band_sizes = dict(self.vectors.groupBy("band").count().collect())
        return Trial(
            query_matrix,
            bounds,
            neighbours,
            pairs["band"].to_numpy(),
            background,
            band_sizes,
        )


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    return finite_vectors(vectors).where(exists("embedding", lambda x: x != 0))
