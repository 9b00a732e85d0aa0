"""Joins that handle skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from clickrank.config import Limit
from clickrank.operators.literals import constant_table

# Expected sample count for a key with exactly enough rows to fill one task.
SAMPLES_PER_TASK = 100
# Hot keys beyond this limit each hold under 0.01% of the rows and are left to adaptive execution.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 100_000
# Minimum dimension-to-fact size ratio at which prefiltering the dimension is worthwhile.
LOPSIDED = 100
# Minimum fact-to-dimension size ratio at which a shuffle hash join beats a sort-merge join.
FACTS_PER_HASHED = 3
# Maximum stored bytes per shuffle partition for the build side of a hash join.
HASHED_BYTES = 4 * 1024 * 1024


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    get_hot_keys: Callable[[], DataFrame | None] | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with one or a few rows per key.

    `how` is "inner", "left", "left_semi" or "left_anti". Spark broadcasts a dimension that is under
    the session's broadcast threshold. Otherwise hot keys are detected by sampling, unless
    `get_hot_keys` supplies the `find_hot_keys` result. Their fact rows are salted across as many
    tasks as needed, and only the matching dimension rows are replicated. If each partition of the
    dimension is small enough, a shuffle hash join is used to avoid sorting the facts.
    """
    keys = list(keys)
    if _fits_broadcast(dimension):
        return facts.join(dimension, keys, how)
    dimension = prefilter_by_keys(dimension, facts, keys)
    hot_keys = None
    if _input_bytes(facts) > Limit.UNSALTED_BYTES.of(facts.sparkSession):
        hot_keys = get_hot_keys() if get_hot_keys else find_hot_keys(facts, keys)
    use_hash_join = _fits_hash_join(dimension, facts)
    if hot_keys is not None:
        facts, dimension = _salt_hot_keys(facts, dimension, keys, hot_keys)
        keys.append("_salt")
    return facts.join(
        dimension.hint("shuffle_hash") if use_hash_join else dimension, keys, how
    ).drop("_salt")


def prefilter_by_keys(
    dimension: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `dimension` to the join keys in `facts` if worthwhile, else return it unchanged.

    When the fact input is small, as in a micro-batch, its keys are broadcast so that a much larger
    dimension is filtered during the scan instead of being shuffled in full.
    """
    if _fits_broadcast(dimension):
        return dimension
    max_fact_bytes = min(
        Limit.FILTER_BYTES.of(facts.sparkSession), _input_bytes(dimension) / LOPSIDED
    )
    if _input_bytes(facts) >= max_fact_bytes:
        return dimension
    return dimension.join(
        broadcast(facts.select(*keys).distinct()), list(keys), "left_semi"
    )


def join_small_table(
    facts: DataFrame, dimension: DataFrame, key: str, how: str
) -> DataFrame:
    """Broadcast join an item or label table, falling back to `lookup` if it is too large."""
    if _estimated_bytes(dimension) <= Limit.SMALL_TABLE_BYTES.of(
        dimension.sparkSession
    ):
        return facts.join(broadcast(dimension), key, how)
    return lookup(facts, dimension, [key], how)


def join_per_user(rows: DataFrame, per_user: DataFrame, how: str) -> DataFrame:
    """Join a table with one row per user, ahead of expensive per-row work.

    Adaptive execution sizes tasks by bytes. A broadcast table adds no shuffle bytes, so narrow rows
    would be coalesced into one task. In that case they are first repartitioned across the cores.
    """
    if _fits_broadcast(per_user):
        cores = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.repartition(cores, xxhash64("user_id"))
    else:
        per_user = prefilter_by_keys(per_user, rows, ["user_id"])
    return rows.join(per_user, "user_id", how)


def collapse_hot_key_duplicates(
    facts: DataFrame, keys: Sequence[str], get_hot_keys: Callable[[], DataFrame | None]
) -> DataFrame:
    """Deduplicate hot-key rows before a shuffle by key, recording each row's count in `copies`."""
    with_copies = facts.withColumn("copies", lit(1).cast("long"))
    is_large = _input_bytes(facts) > Limit.UNSALTED_BYTES.of(facts.sparkSession)
    if not is_large or (hot_keys := get_hot_keys()) is None:
        return with_copies
    hot_keys = broadcast(hot_keys)
    is_hot = xxhash64(*keys) == col("_key_hash")
    hot_counts = (
        facts.join(hot_keys, is_hot, "left_semi").groupBy(*facts.columns).count()
    )
    return with_copies.join(hot_keys, is_hot, "left_anti").union(hot_counts)


def _salt_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def with_salt_count(rows: DataFrame) -> DataFrame:
        return rows.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_key_hash"), "left"
        )

    # Salting by input partition also splits identical rows, and keeps salts deterministic on task
    # retry regardless of row order.
    n_salts = coalesce("_spread", lit(1))
    salt = (spark_partition_id() % n_salts).alias("_salt")
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    salted = with_salt_count(facts).select(*facts.columns, salt)
    replicated = with_salt_count(dimension).select(*dimension.columns, all_salts)
    return salted, replicated


def find_hot_keys(
    facts: DataFrame,
    keys: Sequence[str],
    parse: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame | None:
    """Return the hash and required task count of each key with too many rows for one task.

    Pass `parse` if the keys must first be extracted from the rows; it runs only on the sample.
    """
    spark = facts.sparkSession
    rows_per_task = Limit.TASK_ROWS.of(spark)
    samples_per_task = min(SAMPLES_PER_TASK, rows_per_task)
    hot_keys = (
        parse(facts.sample(samples_per_task / rows_per_task, seed=0))
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .agg(count("*").alias("samples"))
        .where(col("samples") > samples_per_task)
        .orderBy(desc("samples"))
        .take(MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return None
    return constant_table(
        spark,
        _key_hash=[key.key_hash for key in hot_keys],
        _spread=[
            min(math.ceil(key.samples / samples_per_task), MAX_SALTS)
            for key in hot_keys
        ],
    )


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _fits_hash_join(dimension: DataFrame, facts: DataFrame) -> bool:
    n_partitions = int(dimension.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_bytes = min(n_partitions * HASHED_BYTES, _input_bytes(facts) / FACTS_PER_HASHED)
    return _estimated_bytes(dimension) <= max_bytes


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's sources, as Spark's estimate for join output is unreliable."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
