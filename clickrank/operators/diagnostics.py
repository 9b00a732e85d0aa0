"""Model diagnostics: probability calibration, daily quality metrics and catalog coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    to_date,
)

from clickrank.config import LIST_LENGTH
from clickrank.functions.scores import or_zero, sigmoid, total
from clickrank.operators.auc import roc_auc
from clickrank.operators.cohorts import SEGMENTS, segment
from clickrank.operators.encoding import Catalog
from clickrank.operators.literals import constant_table
from clickrank.operators.log import SendLog
from clickrank.operators.metrics import click_totals, with_ranking_metrics
from clickrank.operators.ordering import exclusive_running_sum
from clickrank.operators.scoring import ClickModel
from clickrank.schemas import PAIR_KEYS
from clickrank.sources.scratch import materialize

DAILY_QUALITY_SCHEMA = (
    "send_date date, segment string, users bigint, imps bigint, clicks bigint, "
    "mean_prob double, recall double, ndcg double, auc double"
)


def calibration(pairs: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute predicted and observed CTR per segment and probability band, including empty bands.

    `pairs` must contain `score` (a logit), `imps`, `clicks` and the user's historical `user_imps`.
    """
    prob = sigmoid(col("score"))
    band = least(floor(prob * num_bands), lit(num_bands - 1)).cast("int").alias("band")
    band_stats = pairs.groupBy(segment(col("user_imps")), band).agg(
        total("imps"),
        total("clicks"),
        (F.sum(prob * col("imps")) / F.sum("imps")).alias("mean_prob"),
    )
    band_ids = explode(sequence(lit(0), lit(num_bands - 1)))
    all_bands = constant_table(pairs.sparkSession, segment=SEGMENTS).withColumn(
        "band", band_ids
    )
    ctr = (col("clicks") / col("imps")).alias("ctr")
    return all_bands.join(band_stats, ["segment", "band"], "left").select(
        "segment", "band", or_zero("imps"), or_zero("clicks"), "mean_prob", ctr
    )


def daily_quality(model: ClickModel, log: SendLog, k: int = LIST_LENGTH) -> DataFrame:
    """Evaluate the model per send date and user segment. Output follows `DAILY_QUALITY_SCHEMA`.

    Recall and NDCG use recommendations from the full catalog, averaged over each day's users.
    `auc` is null if only one class is present. Scores and rankings are computed once for all days.
    """
    dated_log = log.with_rows(log.rows.withColumn("send_date", to_date("ts")))
    counts = materialize(dated_log.counts(*PAIR_KEYS, "send_date"), "daily-pairs")
    scores = model.score_pairs(counts.select(*PAIR_KEYS), "user_imps")
    scores = scores.select(*PAIR_KEYS, "score", segment(col("user_imps")))
    pairs = materialize(counts.join(scores, list(PAIR_KEYS)), "scores")
    group_keys = ["send_date", "segment"]

    expected_clicks = F.sum(col("imps") * sigmoid(col("score"))).alias("expected")
    users = pairs.groupBy(*group_keys, "user_id").agg(
        total("imps"), *click_totals(), expected_clicks
    )
    rankings = model.recommend(pairs.select("user_id").distinct(), k)
    user_metrics = with_ranking_metrics(users.join(rankings, "user_id"), k)
    daily_metrics = user_metrics.groupBy(*group_keys).agg(
        count("*").alias("users"),
        total("imps"),
        total("clicks"),
        (F.sum("expected") / F.sum("imps")).alias("mean_prob"),
        *[avg(name).alias(name) for name in ("recall", "ndcg")],
    )
    return daily_metrics.join(
        roc_auc(pairs, group_keys).select(*group_keys, "auc"), group_keys
    )


def coverage(rankings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return a one-row summary of how recommendation `slots` are distributed over the catalog.

    `coverage` is the fraction of items recommended, `gini` is the Gini coefficient of exposure
    across all items, and `new_share` is the fraction of slots filled by items with no history.
    The catalog must include `item_imps`.
    """
    exposure = col("exposure")
    item_count = col("items")
    # Exposures sum to the slot count, so the global window sorts fewer than sqrt(2 * slots) rows.
    exposure_histogram = (
        rankings.select(explode("ranked.item_id").alias("item_id"))
        .groupBy("item_id")
        .agg(count("*").alias("exposure"))
        .join(catalog.items, "item_id")
        .groupBy("exposure")
        .agg(count("*").alias("items"), count_if(col("item_imps") == 0).alias("new"))
        .withColumn(
            "above", exclusive_running_sum("items", Window.orderBy(exposure.desc()))
        )
    )
    total_slots = F.sum(exposure * item_count)
    gini_weight = (catalog.size - item_count - 2 * col("above")) / catalog.size
    return exposure_histogram.agg(
        coalesce(total_slots, lit(0)).alias("slots"),
        coalesce(F.sum(item_count), lit(0)).alias("items_listed"),
        (F.sum(item_count) / catalog.size).alias("coverage"),
        (F.sum(exposure * item_count * gini_weight) / total_slots).alias("gini"),
        (F.sum(exposure * col("new")) / total_slots).alias("new_share"),
    )
