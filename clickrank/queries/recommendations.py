"""Scoring, recommendation and attribution queries using stored serving weights (no training)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import attribution, reports
from clickrank.operators.ranking import explode_rankings, rank_sent_items
from clickrank.operators.scoring import ClickModel, with_probability
from clickrank.operators.shortlist import recommend_from_shortlist
from clickrank.plans.dashboard import customer_view
from clickrank.plans.serving import ensure_serving_model, publish_recommendations
from clickrank.plans.training import Holdout
from clickrank.queries.shared import build_serving_model
from clickrank.schemas import PAIR_KEYS
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader

RANKED = ("user_id", "rank", "item_id")


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unclicked items per test user from the full catalog."""
    model, test_log = build_serving_model(spark, data_dir)
    ranked_items = with_probability(
        explode_rankings(model.recommend(test_log.audience()))
    )
    return ranked_items.select(*RANKED, "logit", "prob")


def approx_recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate top 10 per test user from a shortlist of candidate items."""
    model, test_log = build_serving_model(spark, data_dir)
    model = ClickModel(model.stats.with_stored_similarity(), model.weights)
    ranked_items = with_probability(
        explode_rankings(recommend_from_shortlist(model, test_log.audience()))
    )
    return ranked_items.select(*RANKED, "logit")


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items for each request with a known user, warm or cold."""
    model, _ = build_serving_model(spark, data_dir)
    rankings = model.recommend_for_requests(
        TableReader(spark, data_dir).read("user_requests")
    )
    return with_probability(explode_rankings(rankings)).select(
        "request_id", *RANKED, "prob"
    )


def recommend_from_saved_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save a model built on the full log, then recommend 10 items per user from that model only."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "serving")
    ensure_serving_model(tables.log(), tables.weights(), f"{store_dir}/model")
    return publish_recommendations(spark, f"{store_dir}/model", f"{store_dir}/lists")


def cold_start_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback top 10 items for new users in each age bucket."""
    tables = TableReader(spark, data_dir)
    holdout = Holdout.of(tables.log())
    model = ClickModel(
        holdout.statistics(holdout.history.pooled_by_age()), tables.weights()
    )
    return model.cold_start().select("age_bucket", "rank", "item_id", "prob")


def score_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click probability of each impression in the test split."""
    model, test_log = build_serving_model(spark, data_dir)
    return model.score_sends(test_log)


def rank_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the items sent to each test user and return the top 10."""
    model, test_log = build_serving_model(spark, data_dir)
    ranked_items = with_probability(
        explode_rankings(
            rank_sent_items(model.score_pairs(test_log.counts(*PAIR_KEYS)))
        )
    )
    return ranked_items.select(*RANKED, "logit", "prob")


def score_catalog_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's expected clicks if sent to all test users who have not clicked it."""
    model, test_log = build_serving_model(spark, data_dir)
    return model.expected_clicks(test_log.audience())


def top_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-scoring registered users to target with each item."""
    model, _ = build_serving_model(spark, data_dir)
    return model.best_receivers(model.users).select(
        "item_id", "rank", "user_id", "logit", "prob"
    )


def recommendation_report(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return each test user's top 10 with item attributes, confidence, status and a hit flag."""
    return reports.recommendation_report(
        *build_serving_model(spark, data_dir, user_ids)
    )


def clicked_item_report(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the item's rank in the user's full-catalog ranking for each test click."""
    return reports.clicked_item_report(*build_serving_model(spark, data_dir, user_ids))


def feature_contributions(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Compute the magnitude of each feature's contribution to every recommendation."""
    model, test_log = build_serving_model(spark, data_dir, user_ids)
    return attribution.feature_contributions(
        model, model.recommend_with_profiles(test_log.audience())
    )


def signal_attribution(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Compute the personal, demographic and popularity signal shares of each test user's top 10."""
    model, test_log = build_serving_model(spark, data_dir, user_ids)
    return attribution.signal_shares(
        model, model.recommend_with_profiles(test_log.audience())
    )


def user_drilldown(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return profile, live top 10, signal shares and matches for `user_ids` or all test users."""
    return customer_view(*build_serving_model(spark, data_dir), user_ids)
