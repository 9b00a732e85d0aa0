"""Reporting tables: dataset profiles and drill-downs into users and their recommendations."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from clickrank.config import LIST_LENGTH
from clickrank.functions.lists import join_ids
from clickrank.functions.scores import or_zero, send_counts, sigmoid, total
from clickrank.operators.attribution import NEUTRAL_SHARES, signal_shares
from clickrank.operators.cohorts import profile_columns
from clickrank.operators.features import attach_rates, enrich_sends
from clickrank.operators.joins import join_per_user, join_small_table
from clickrank.operators.literals import constant_table
from clickrank.operators.log import SendLog
from clickrank.operators.ordering import rank_within_group
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.rates import build_age_label_grid
from clickrank.operators.scoring import ClickModel, with_probability
from clickrank.operators.splits import SPLIT_NAMES, Splits
from clickrank.operators.statistics import Statistics
from clickrank.schemas import FACETS, ITEM_ATTRIBUTES, NUMERIC_FEATURES, PAIR_KEYS
from clickrank.sources.scratch import materialize


def split_summary(splits: Splits) -> DataFrame:
    """Summarize size, CTR, distinct users and items, and time range per split, even if empty."""
    is_user_group = col("item_id").isNull()
    groups = (
        splits.labelled()
        .valid()
        .groupingSets([["split", "user_id"], ["split", "item_id"]], "split", *PAIR_KEYS)
        .agg(
            *send_counts(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
    )
    summary = groups.groupBy("split").agg(
        *[
            F.sum(when(is_user_group, col(name))).alias(name)
            for name in ("imps", "clicks")
        ],
        F.count("user_id").alias("n_users"),
        F.count("item_id").alias("n_items"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    split_names = constant_table(splits.log.spark, split=SPLIT_NAMES)
    return split_names.join(summary, "split", "left").select(
        "split",
        *map(or_zero, ("imps", "clicks", "n_users", "n_items")),
        try_divide("clicks", "imps").alias("global_ctr"),
        "first_ts",
        "last_ts",
    )


def dataset_profile(splits: Splits) -> DataFrame:
    """Return a single row with table row counts, overall CTR and test user activity."""
    log = splits.log
    in_test = col("split") == "test"
    tables = {"n_users": log.users, "n_items": log.items, "n_raw_rows": log.rows}
    n_test_users = count_if(in_test)

    def mean_per_test_user(count: Column) -> Column:
        return try_divide(F.sum(when(in_test, count)), n_test_users)

    summary = (
        splits.labelled()
        .counts("user_id", "split")
        .agg(
            total("imps"),
            total("clicks"),
            try_divide(F.sum("clicks"), F.sum("imps")).alias("ctr"),
            n_test_users.alias("test_users"),
            mean_per_test_user(col("imps")).alias("imps_per_test_user"),
            mean_per_test_user(col("clicks")).alias("clicks_per_test_user"),
            mean_per_test_user((col("clicks") == 0).cast("int")).alias(
                "zero_click_share"
            ),
        )
    )
    row_counts = [
        table.agg(F.count("*")).scalar().alias(name) for name, table in tables.items()
    ]
    return summary.select(*row_counts, "*")


def item_status(splits: Splits) -> DataFrame:
    """Return every item with its history and test send counts. Items without history are "new"."""
    in_test = col("split") == "test"
    item_counts = splits.labelled().aggregate(
        ["item_id"],
        count_if(~in_test).alias("history_imps"),
        count_if(in_test).alias("test_imps"),
    )
    return splits.log.items.join(item_counts, "item_id", "left").select(
        "item_id",
        *ITEM_ATTRIBUTES,
        _item_status(col("history_imps")),
        or_zero("history_imps"),
        or_zero("test_imps"),
    )


def user_history(history: SendLog) -> DataFrame:
    """Return every valid send with item labels and the user's `action`: "clicked" or "ignored"."""
    action = when(col("clicked") == 1, "clicked").otherwise("ignored").alias("action")
    return history.valid(*ITEM_ATTRIBUTES).select(
        *PAIR_KEYS, *ITEM_ATTRIBUTES, action, "ts"
    )


def recommendation_report(
    model: ClickModel, test: SendLog, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each test user's top `k` items with labels, confidence, status and a `hit` flag."""
    ranks = explode_rankings(
        model.recommend(test.activity().select("user_id", "clicked_items"), k)
    )
    hit = array_contains("clicked_items", col("item_id")).alias("hit")
    enriched = join_small_table(ranks, model.stats.catalog.items, "item_id", "inner")
    return enriched.select("user_id", "rank", "item_id", *_scored_item_columns(), hit)


def lists_with_features(
    model: ClickModel, audience: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top `k` items with the click probability and all numeric features."""
    ranks = with_probability(
        explode_rankings(model.recommend_with_profiles(audience, k))
    )
    enriched = attach_rates(ranks, model.stats)
    return enriched.select("user_id", "rank", "item_id", "prob", *NUMERIC_FEATURES)


def clicked_item_report(
    model: ClickModel, test: SendLog, k: int = LIST_LENGTH
) -> DataFrame:
    """Return every test click with the model's rank for its item across the full catalog."""

    def enrich_pairs(pairs: DataFrame) -> DataFrame:
        return join_small_table(
            model.catalog_rank(pairs), test.items, "item_id", "inner"
        )

    in_top_k = coalesce(col("model_rank") <= k, lit(False)).alias("in_top_k")
    return enrich_sends(test.clicks(), enrich_pairs).select(
        *PAIR_KEYS, "model_rank", in_top_k, *ITEM_ATTRIBUTES, "ts"
    )


def user_drilldown(model: ClickModel, test: SendLog, k: int = LIST_LENGTH) -> DataFrame:
    """Return each test user's profile, recommendations, signal shares, test clicks and hits."""
    activity = test.activity().selectExpr(
        "user_id", "clicked_items", "clicks AS test_clicks"
    )
    item_ids = col("ranked.item_id")
    profile = profile_columns(col("user_imps"), col("user_clicks"))
    rankings = model.recommend_with_profiles(activity, k).withColumns(
        {
            **profile,
            "recommended_items": join_ids(item_ids),
            "n_hits": size(array_intersect(item_ids, "clicked_items")).cast("long"),
        }
    )
    user_columns = ["age_bucket", *profile, "recommended_items"]
    test_columns = ["test_clicks", "n_hits"]
    shares = signal_shares(model, rankings, keep=user_columns + test_columns)
    return shares.select("user_id", *user_columns, *NEUTRAL_SHARES, *test_columns)


def ranked_clicks(model: ClickModel, test: SendLog) -> DataFrame:
    """Return every test click with item labels, status, catalog rank and model confidence."""

    def enrich_pairs(pairs: DataFrame) -> DataFrame:
        ranked = model.score_pairs(model.catalog_rank(pairs))
        enriched = join_small_table(
            ranked, model.stats.catalog.items, "item_id", "inner"
        )
        return enriched.select(*PAIR_KEYS, "model_rank", *_scored_item_columns())

    return enrich_sends(test.clicks(), enrich_pairs).drop("clicked")


def lists_with_clicks(lists: DataFrame, clicks: DataFrame) -> DataFrame:
    """Merge `recommendation_report` and `ranked_clicks` to one row per pair, with `test_clicks`."""
    shared_columns = [*ITEM_ATTRIBUTES, "status", "model_rank", "confidence_pct"]
    listed = lists.withColumnRenamed("rank", "model_rank").withColumn(
        "listed", lit(True)
    )
    combined = listed.unionByName(
        clicks.withColumn("listed", lit(False)), allowMissingColumns=True
    )
    pairs = combined.groupBy(*PAIR_KEYS).agg(
        max_by(struct(*shared_columns), "listed").alias("about"),
        count_if(~col("listed")).alias("test_clicks"),
        coalesce(F.max("hit"), lit(False)).alias("hit"),
    )
    return pairs.select(*PAIR_KEYS, "about.*", "test_clicks", "hit")


def cold_preferences(stats: Statistics, test: SendLog) -> DataFrame:
    """Rank all item labels for each cold-start test user by their age group's historical `ctr`."""
    profiles = join_per_user(stats.if_fitted(test.audience()), stats.profiles, "inner")
    # Use a non-null join key so that users without an age also get a label ranking.
    age_key = coalesce(concat(lit("age "), "age_bucket"), lit("no age")).alias("panel")
    cold_users = materialize(
        profiles.where("user_imps = 0").select("user_id", "age_bucket", age_key), "cold"
    )
    labels = [
        stats.catalog.labels(facet)
        .toDF("code", "label")
        .withColumn("attribute", lit(facet.attribute))
        for facet in FACETS
    ]
    label_counts = stats.ages.select(
        age_key, explode("age_tastes").alias("code", "counts")
    )
    rates = (
        build_age_label_grid(
            cold_users.select("panel"), reduce(DataFrame.union, labels)
        )
        .join(label_counts, ["panel", "code"], "left")
        .withColumn("ctr", coalesce(expr(stats.rate_sql("counts.")), stats.prior))
    )
    columns = ["attribute", "label", "ctr", "rank"]
    ranked = rank_within_group(rates, struct("panel", "attribute"), "ctr", "label")
    age_ranks = materialize(ranked.select("panel", *columns), "panels")
    return join_small_table(cold_users, age_ranks, "panel", "inner").select(
        "user_id", "age_bucket", *columns
    )


def _scored_item_columns() -> list[Column | str]:
    confidence = (100 * sigmoid(col("score"))).alias("confidence_pct")
    return [*ITEM_ATTRIBUTES, confidence, _item_status(col("item_imps"))]


def _item_status(history_imps: Column) -> Column:
    return when(history_imps > 0, "active").otherwise("new").alias("status")
