"""Streaming aggregations over sends. Results do not depend on batch boundaries or arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    flatten,
    size,
    to_date,
)

from clickrank.config import DEFAULTS
from clickrank.functions.scores import send_counts
from clickrank.functions.smoothing import Smoothing
from clickrank.operators.joins import prefilter_by_keys
from clickrank.operators.log import SendLog
from clickrank.operators.rates import compute_global_ctr, with_smoothed_rate
from clickrank.schemas import PAIR_KEYS
from clickrank.sources.commits import CommitLog
from clickrank.streaming.job import StreamJob
from clickrank.streaming.sinks import UpsertTable


def build_item_rates_job(
    users: DataFrame,
    items: DataFrame,
    output_dir: str,
    smoothing: Smoothing = DEFAULTS.smoothing,
) -> StreamJob:
    """Build a job that tracks impressions, clicks and the last send time per item.

    Item CTRs are smoothed toward the latest global CTR.
    """

    def aggregate_batch(sends: DataFrame) -> DataFrame:
        agg_exprs = *send_counts(), F.max("ts").alias("last_ts")
        return SendLog(sends, users, items).aggregate(["item_id"], *agg_exprs)

    def with_ctr(counts: DataFrame) -> DataFrame:
        rates = with_smoothed_rate(counts, compute_global_ctr(counts), smoothing)
        return rates.select("item_id", "imps", "clicks", "ctr", "last_ts")

    table = UpsertTable(
        CommitLog(users.sparkSession, output_dir),
        "item_id string, imps bigint, clicks bigint, last_ts timestamp_ntz",
        keys=["item_id"],
        merges={"imps": F.sum, "clicks": F.sum, "last_ts": F.max},
    )
    return StreamJob(aggregate_batch, table, with_ctr)


def build_daily_rates_job(
    users: DataFrame, items: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that tracks unsmoothed CTR by send date, age bucket and category.

    Late-arriving rows update the totals for their send date.
    """
    keys = ["send_date", "age_bucket", "category"]

    def aggregate_batch(sends: DataFrame) -> DataFrame:
        dated_sends = sends.withColumn("send_date", to_date("ts"))
        return SendLog(dated_sends, users, items).counts(*keys).dropna(subset=keys)

    table = UpsertTable(
        CommitLog(users.sparkSession, output_dir),
        "send_date date, age_bucket string, category string, imps bigint, clicks bigint",
        keys,
        merges={"imps": F.sum, "clicks": F.sum},
    )
    return StreamJob(
        aggregate_batch, table, lambda df: df.selectExpr("*", "clicks / imps AS ctr")
    )


def build_click_counts_job(
    users: DataFrame, items: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that tracks the click count and first and last click time per user-item pair."""

    def aggregate_batch(sends: DataFrame) -> DataFrame:
        ts_aggs = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        clicks = SendLog(sends, users, items).clicks()
        return clicks.aggregate(PAIR_KEYS, count("*").alias("n_clicks"), *ts_aggs)

    table = UpsertTable(
        CommitLog(users.sparkSession, output_dir),
        "user_id string, item_id string, n_clicks bigint, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz",
        PAIR_KEYS,
        merges={"n_clicks": F.sum, "first_ts": F.min, "last_ts": F.max},
    )
    return StreamJob(aggregate_batch, table)


def build_list_hits_job(
    users: DataFrame, items: DataFrame, recommendations: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that tracks hits, meaning clicks on items in the user's recommendation list.

    Reports the click count, distinct item count and first hit time for each user with a hit.
    """

    def aggregate_batch(sends: DataFrame) -> DataFrame:
        clicks = SendLog(sends, users, items).clicks()
        return (
            clicks.aggregate(
                PAIR_KEYS, count("*").alias("clicks"), F.min("ts").alias("ts")
            )
            .join(prefilter_by_keys(recommendations, sends, ["user_id"]), "user_id")
            .where(array_contains("items", col("item_id")))
            .groupBy("user_id")
            .agg(
                F.sum("clicks").alias("hit_clicks"),
                collect_list("item_id").alias("hit_items"),
                F.min("ts").alias("first_hit_ts"),
            )
        )

    def union_arrays(column_name: str) -> Column:
        return array_distinct(flatten(collect_list(column_name)))

    table = UpsertTable(
        CommitLog(users.sparkSession, output_dir),
        "user_id string, hit_clicks bigint, hit_items array<string>, first_hit_ts timestamp_ntz",
        keys=["user_id"],
        merges={"hit_clicks": F.sum, "hit_items": union_arrays, "first_hit_ts": F.min},
    )
    return StreamJob(
        aggregate_batch,
        table,
        lambda hits: hits.withColumn("hit_items", size("hit_items").cast("long")),
    )
