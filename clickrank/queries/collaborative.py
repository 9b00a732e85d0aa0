"""Click matrix, item similarity, latent factor and single-signal baseline queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.config import DEFAULTS, LIST_LENGTH
from clickrank.operators import baselines, similarity
from clickrank.operators.encoding import Catalog
from clickrank.operators.factors import factorize
from clickrank.operators.grid import ScoreGrid
from clickrank.operators.log import SendLog
from clickrank.operators.matrix import ClickMatrix, click_counts
from clickrank.operators.ranking import explode_rankings, rank_sent_items
from clickrank.operators.splits import split_by_time
from clickrank.plans.training import Holdout
from clickrank.schemas import PAIR_KEYS
from clickrank.sources.model_store import load_factors, save_factors
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader

RANKED = ("user_id", "rank", "item_id")


def click_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per user and item."""
    return click_counts(TableReader(spark, data_dir).log())


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every pair of co-clicked items."""
    matrix = _build_full_click_matrix(TableReader(spark, data_dir).log())
    pairs = similarity.to_symmetric_item_pairs(
        similarity.cosine_similarity(matrix), matrix.catalog
    )
    return pairs.select("item_id", "other_id", "sim")


def similar_items_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by co-click similarity."""
    return similarity.nearest_items(
        _build_full_click_matrix(TableReader(spark, data_dir).log())
    )


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly similar item pairs, estimated from a weighted sample of clicks."""
    return similarity.sampled_similarity(
        _build_full_click_matrix(TableReader(spark, data_dir).log())
    )


def item_cf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the user-item pairs in the test split with item-based collaborative filtering (CF)."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    grid = baselines.by_item_similarity(holdout.click_matrix())
    return grid.scores_at(holdout.test.valid().select(*PAIR_KEYS)).select(
        *PAIR_KEYS, "cf_score"
    )


def item_cf_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unclicked items per test user, ranked by item-based CF score only."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    grid = baselines.by_item_similarity(holdout.click_matrix())
    return explode_rankings(
        grid.top_items(holdout.test.audience(), LIST_LENGTH)
    ).select(*RANKED, "cf_score")


def svd_factors(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Factorise the click matrix, save the factors, and return the saved item loadings."""
    log = TableReader(spark, data_dir).log()
    matrix = _build_full_click_matrix(log)
    store_dir = store or create_scratch_folder(spark, "factors")
    save_factors(
        factorize(matrix, log.users, DEFAULTS.svd_rank).significant(), matrix, store_dir
    )
    return load_factors(spark, store_dir).loadings(matrix.catalog)


def svd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the user-item pairs in the test split with the latent-factor model."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    pairs = holdout.test.valid().select(*PAIR_KEYS)
    return (
        _build_latent_factor_grid(holdout)
        .scores_at(pairs)
        .select(*PAIR_KEYS, "svd_score")
    )


def svd_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unclicked items per test user, ranked by latent-factor score only."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    rankings = _build_latent_factor_grid(holdout).top_items(
        holdout.test.audience(), LIST_LENGTH
    )
    return explode_rankings(rankings).select(*RANKED, "svd_score")


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most popular items that each test user has not clicked."""
    splits = split_by_time(TableReader(spark, data_dir).log())
    history = splits.history
    audience = splits.test.audience()
    ranked_items = baselines.most_popular(
        _rank_by_popularity(history), history.clicks().complete(), audience
    )
    return ranked_items.select(*RANKED, col("score").alias("popularity"))


def popularity_impression_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the items sent to each test user by historical click count."""
    splits = split_by_time(TableReader(spark, data_dir).log())
    pairs = baselines.with_popularity(
        splits.test.counts(*PAIR_KEYS), _rank_by_popularity(splits.history)
    )
    return explode_rankings(rank_sent_items(pairs)).select(
        *RANKED, col("score").alias("popularity")
    )


def _build_full_click_matrix(log: SendLog) -> ClickMatrix:
    return ClickMatrix.of(log, Catalog.of(log.items))


def _build_latent_factor_grid(holdout: Holdout) -> ScoreGrid:
    matrix = holdout.click_matrix()
    factors = factorize(matrix, holdout.history.users, holdout.config.svd_rank)
    return baselines.by_latent_factors(matrix, factors)


def _rank_by_popularity(history: SendLog) -> DataFrame:
    return baselines.popularity_ranking(
        history.items, history.clicks().counts("item_id")
    )
