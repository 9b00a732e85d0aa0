"""Audit exported recommendation lists for validity, exposure and drift from the model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from clickrank.config import LIST_LENGTH
from clickrank.functions.lists import or_empty
from clickrank.operators.joins import join_small_table
from clickrank.operators.log import SendLog


def find_export_problems(
    recommendations: DataFrame,
    history: SendLog,
    test_log: SendLog,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Validate recommendations for the test audience; return one row per user_id and `problem`."""
    past_clicks = history.clicks().activity().select("user_id", "clicked_items")
    audience = test_log.audience().withColumn("expected", lit(True))
    checks = {
        "missing_user": col("items").isNull(),
        "extra_user": col("expected").isNull(),
        "too_long": size("items") > k,
        "repeated_item": size(array_distinct("items")) < size("items"),
        "already_clicked": arrays_overlap("items", "clicked_items"),
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    user_problems = (
        recommendations.join(past_clicks, "user_id", "left")
        .join(audience, "user_id", "full")
        .select("user_id", explode(failed_checks).alias("problem"))
    )
    pairs = recommendations.select("user_id", explode("items").alias("item_id"))
    unknown_items = join_small_table(
        pairs, history.items.select("item_id"), "item_id", "left_anti"
    )
    return user_problems.union(
        unknown_items.select("user_id", lit("unknown_item")).distinct()
    )


def exposure_by_rank(
    recommendations: DataFrame, test_log: SendLog, k: int = LIST_LENGTH
) -> DataFrame:
    """Count test users per rank who had an item `listed`, were `sent` it, and clicked it (`hits`).

    A recommended item that was never sent cannot be clicked, which is why catalog metrics look low.
    """

    def aggregate_rank(rank: int) -> Column:
        item = get("items", rank - 1)
        n_listed = count(item)
        n_sent = count_if(array_contains("sent_items", item))
        n_hits = count_if(array_contains("clicked_items", item))
        return struct(
            lit(rank).alias("rank"),
            n_listed.alias("listed"),
            n_sent.alias("sent"),
            n_hits.alias("hits"),
            try_divide(n_sent, n_listed).alias("sent_share"),
            try_divide(n_hits, n_sent).alias("hit_share_of_sent"),
        )

    rank_metrics = array(*[aggregate_rank(rank) for rank in range(1, k + 1)])
    return (
        test_log.activity()
        .join(recommendations, "user_id")
        .agg(rank_metrics.alias("rows"))
        .select(inline("rows"))
    )


def list_drift(
    old_lists: DataFrame, live_lists: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Measure top-`k` overlap and rank agreement with `old_lists` for each user in `live_lists`."""
    joined = (
        live_lists.withColumnRenamed("items", "live")
        .join(old_lists.withColumnRenamed("items", "old"), "user_id", "left")
        .withColumns({side: F.slice(or_empty(side), 1, k) for side in ("old", "live")})
    )
    rank_matches = zip_with(
        "old", "live", lambda old_item, live_item: old_item == live_item
    )
    return joined.select(
        "user_id",
        size("old").alias("old_length"),
        size("live").alias("live_length"),
        size(array_intersect("old", "live")).alias("shared_items"),
        size(F.filter(rank_matches, lambda is_match: is_match)).alias("same_rank"),
    )
