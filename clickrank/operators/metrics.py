"""Ranking metrics that evaluate recommendation lists against users' subsequent clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from clickrank.config import LIST_LENGTH
from clickrank.functions.lists import ndcg, or_empty, recall
from clickrank.operators.cohorts import SEGMENTS
from clickrank.operators.log import SendLog
from clickrank.schemas import PAIR_KEYS


def ground_truth(test_log: SendLog) -> DataFrame:
    """Return `imps`, `clicked_items`, `distinct_items` and `is_clicker` for each test user.

    `clicked_items` is sorted and includes duplicates, which are shuffled as counts and expanded
    only in the final projection.
    """
    clicked = when(col("clicks") > 0, struct("item_id", "clicks"))
    per_user = (
        test_log.counts(*PAIR_KEYS)
        .groupBy("user_id")
        .agg(
            F.sum("imps").alias("imps"),
            sort_array(collect_list(clicked)).alias("clicked"),
        )
    )
    repeated_items = expr(
        "transform(clicked, pair -> array_repeat(pair.item_id, int(pair.clicks)))"
    )
    return per_user.select(
        "user_id",
        "imps",
        flatten(repeated_items).alias("clicked_items"),
        col("clicked.item_id").alias("distinct_items"),
        (size("clicked") > 0).alias("is_clicker"),
    )


def click_totals() -> list[Column]:
    """Build the `clicks` and distinct `clicked_items` aggregates over a user's distinct pairs."""
    clicked = when(col("clicks") > 0, col("item_id"))
    return [
        F.sum("clicks").alias("clicks"),
        collect_list(clicked).alias("clicked_items"),
    ]


def with_list_metrics(per_user: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Add `list_length`, `recall` and `ndcg` at `k` to rows with `items` and `click_totals`.

    Users with no recommendations or no clicks score 0.
    """
    items = col("items")
    clicked = col("clicked_items")
    clicks = col("clicks")
    return per_user.withColumn("items", F.slice(or_empty("items"), 1, k)).withColumns(
        {
            "list_length": size(items),
            "recall": recall(items, clicked, clicks),
            "ndcg": ndcg(items, clicked, clicks, k),
        }
    )


def with_ranking_metrics(per_user: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Apply `with_list_metrics` to the item ids in `ranked`."""
    return with_list_metrics(per_user.withColumn("items", col("ranked.item_id")), k)


def user_metrics(
    recommendations: DataFrame, activity: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute list length, test clicks, recall and NDCG for each user in `SendLog.activity`."""
    metrics = with_list_metrics(activity.join(recommendations, "user_id", "left"), k)
    return metrics.selectExpr(
        "user_id", "list_length", "clicks AS test_clicks", "recall", "ndcg"
    )


def mean_metrics(metrics: DataFrame) -> DataFrame:
    """Return one row with the number of `users` and their unweighted mean `recall` and `ndcg`."""
    return metrics.agg(*_mean_metric_exprs(lit(True)))


def mean_metrics_by_segment(metrics: DataFrame) -> DataFrame:
    """Compute `mean_metrics` for "all" users and for each `segment`, including empty segments."""
    filters = {"all": lit(True)} | {name: col("segment") == name for name in SEGMENTS}
    structs = [
        struct(lit(name).alias("segment"), *_mean_metric_exprs(filters[name]))
        for name in filters
    ]
    return metrics.agg(array(*structs).alias("rows")).select(inline("rows"))


def upper_bounds(test_log: SendLog, k: int = LIST_LENGTH) -> DataFrame:
    """Compute upper bounds on mean recall, NDCG and precision at `k`, given non-clicking users."""
    n_users = count("*")
    n_clickers = count_if(col("clicks") > 0)
    return test_log.counts("user_id").agg(
        n_users.alias("users"),
        n_clickers.alias("clicking_users"),
        try_divide(n_clickers, n_users).alias("recall_bound"),
        try_divide(n_clickers, n_users).alias("ndcg_bound"),
        try_divide(F.sum("clicks"), n_users * k).alias("precision_bound"),
    )


def _mean_metric_exprs(condition: Column) -> list[Column]:
    means = [avg(when(condition, col(name))).alias(name) for name in ("recall", "ndcg")]
    return [count_if(condition).alias("users"), *means]
