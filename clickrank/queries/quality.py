"""Queries that evaluate the serving model and individual features on the test split."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.auc import roc_auc_by_column
from clickrank.operators.features import build_pair_features
from clickrank.plans import dashboard, evaluation
from clickrank.plans.training import Holdout
from clickrank.queries.shared import build_serving_model
from clickrank.schemas import PAIR_KEYS, SERVING_FEATURES
from clickrank.sources.tables import TableReader


def evaluate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean recall@10 and NDCG@10 of full-catalog rankings for all, warm and cold users."""
    return evaluation.evaluate_catalog(*build_serving_model(spark, data_dir))


def evaluate_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean recall@10, mean NDCG@10 and pooled ROC AUC for ranked test impressions."""
    return evaluation.evaluate_impressions(*build_serving_model(spark, data_dir))


def cohort_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and lift of the live recommendations, for comparison with an export."""
    return dashboard.live_hit_rates(*build_serving_model(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for all, warm and cold users from a score histogram."""
    auc_by_segment = evaluation.estimate_auc_by_segment(
        *build_serving_model(spark, data_dir)
    )
    return auc_by_segment.select("segment", "positives", "negatives", "auc")


def roc_auc_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pooled ROC AUC of each individual feature."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    pair_features = build_pair_features(
        holdout.test.counts(*PAIR_KEYS), holdout.statistics()
    )
    return roc_auc_by_column(pair_features, SERVING_FEATURES, "feature")
