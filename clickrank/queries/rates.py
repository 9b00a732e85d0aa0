"""Queries for click-through rate (CTR), reach and the model features derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import sketches
from clickrank.operators.features import (
    attach_rates,
    build_profiled_pairs,
    build_send_features,
)
from clickrank.operators.rates import preferences_by_age, smoothed_ctr
from clickrank.operators.statistics import stack_rate_tables
from clickrank.plans import dashboard
from clickrank.plans.training import Holdout, ensure_rates
from clickrank.schemas import FACETS, PAIR_KEYS, SEND_COLUMNS, SERVING_FEATURES
from clickrank.sources.model_store import load_rate_tables, save_statistics
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and smoothed CTR per user."""
    return smoothed_ctr(TableReader(spark, data_dir).log(), ["user_id"])


def item_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and smoothed CTR per item."""
    return smoothed_ctr(TableReader(spark, data_dir).log(), ["item_id"])


def user_category_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed CTR for each observed (user, category) pair."""
    return smoothed_ctr(TableReader(spark, data_dir).log(), ["user_id", "category"])


def user_price_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed CTR for each observed (user, price bucket) pair."""
    return smoothed_ctr(TableReader(spark, data_dir).log(), ["user_id", "price_bucket"])


def age_category_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed CTR for each observed (age bucket, category) pair."""
    return smoothed_ctr(TableReader(spark, data_dir).log(), ["age_bucket", "category"])


def age_price_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed CTR for each observed (age bucket, price bucket) pair."""
    return smoothed_ctr(
        TableReader(spark, data_dir).log(), ["age_bucket", "price_bucket"]
    )


def top_categories_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories per age bucket, as the fallback preferences for cold users."""
    return preferences_by_age(TableReader(spark, data_dir).log(), "category")


def top_prices_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all price buckets per age bucket, as the fallback preferences for cold users."""
    return preferences_by_age(TableReader(spark, data_dir).log(), "price_bucket")


def cold_user_preferences(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    user_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Rank categories and price buckets per cold test user by their age bucket's historical CTR."""
    store_dir = store or create_scratch_folder(spark, "statistics")
    ensure_rates(TableReader(spark, data_dir).log(), store_dir)
    return dashboard.cold_user_preferences(spark, store_dir, user_ids)


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users reached and distinct clickers per item, per category and overall."""
    return sketches.reach(TableReader(spark, data_dir).log())


def fit_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Fit all statistics on the history, save them, and return the saved CTR tables."""
    store_dir = store or create_scratch_folder(spark, "statistics")
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    save_statistics(
        holdout.statistics().with_factors(), store_dir, splits=holdout.splits
    )
    return stack_rate_tables(load_rate_tables(spark, store_dir))


def attach_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's category and price affinity with its source (user, age or global)."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    stats = holdout.statistics()
    rates = attach_rates(build_profiled_pairs(holdout.test, stats), stats)
    return rates.select(
        *PAIR_KEYS, *[name for f in FACETS for name in (f.user_feature, f.source)]
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build CTR, count and item-based CF features for each test impression from history only."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    features = build_send_features(holdout.test, holdout.statistics())
    return features.select(*SEND_COLUMNS, *SERVING_FEATURES)


def stacking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classifier's training features for p2 impressions from p1 only, to avoid leakage."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    return build_send_features(
        holdout.splits.p2, holdout.statistics(holdout.splits.p1).with_factors()
    )
