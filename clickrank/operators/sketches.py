"""Single-pass approximate aggregations using fixed-size, mergeable sketches to limit shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    timestamp_add,
    when,
    xxhash64,
)

from clickrank.config import DEFAULTS, ModelConfig
from clickrank.operators.log import SendLog

# 2 ** 13 HyperLogLog registers give a relative standard error of about 1.1%.
REGISTER_BITS = 13
# A KLL sketch of this size has a rank error of about 0.02%.
QUANTILE_K = 16_384
MERGE_SHARDS = 1024
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def reach(log: SendLog) -> DataFrame:
    """Compute exact `imps` and approximate distinct users per item, per category and overall.

    Sketches are built per item, then unioned for the category and catalog levels.
    """
    # Hash the ID first because HLL sketches ignore empty strings.
    user_hash = xxhash64("user_id")
    item_sketches = log.aggregate(
        ["item_id", "category"],
        count("*").alias("imps"),
        hll_sketch_agg(user_hash, REGISTER_BITS).alias("users_reached"),
        hll_sketch_agg(when(col("clicked") == 1, user_hash), REGISTER_BITS).alias(
            "users_clicked"
        ),
    )
    levels = {"item": col("item_id"), "category": col("category"), "all": lit("")}
    groups = [
        struct(lit(name).alias("level"), key.alias("id"))
        for name, key in levels.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("users_reached", "users_clicked")
    ]
    return (
        item_sketches.select(
            inline(array(*groups)), "imps", "users_reached", "users_clicked"
        )
        .dropna(subset="id")
        .groupBy("level", "id")
        .agg(F.sum("imps").alias("imps"), *estimates)
    )


def split_cutoffs(log: SendLog, config: ModelConfig = DEFAULTS) -> DataFrame:
    """Return approximate start timestamps for "p2" and "test", and the exact valid row count.

    Sketches are merged in two stages so that no single task has to read all of them.
    """
    fractions = {
        "p2": config.history_share * config.p1_share,
        "test": config.history_share,
    }
    epoch_micros = expr(f"timestampdiff(MICROSECOND, {EPOCH}, ts)")
    shard_sketches = (
        log.valid()
        .withColumn("shard", spark_partition_id() % MERGE_SHARDS)
        .groupBy("shard")
        .agg(
            kll_sketch_agg_bigint(epoch_micros, QUANTILE_K).alias("times"),
            count("*").alias("n"),
        )
    )
    merged_sketch = kll_merge_agg_bigint("times", QUANTILE_K).alias("times")
    merged_df = shard_sketches.agg(merged_sketch, F.sum("n").alias("n_valid")).where(
        "n_valid > 0"
    )

    def estimate_cutoff(split: str, fraction: float) -> Column:
        quantile = kll_sketch_get_quantile_bigint("times", lit(fraction))
        starts_at = timestamp_add("MICROSECOND", quantile, expr(EPOCH))
        return struct(lit(split).alias("split"), starts_at.alias("starts_at"))

    return merged_df.select(
        inline(array(*[estimate_cutoff(*item) for item in fractions.items()])),
        "n_valid",
    )
