"""Training and hyperparameter tuning jobs for the two-stage click model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.diagnostics import calibration
from clickrank.operators.literals import empty_table
from clickrank.plans import batch, dashboard, evaluation, retraining, tuning
from clickrank.plans.training import (
    Holdout,
    ensure_trained_model,
    train,
    train_and_save,
)
from clickrank.schemas import PAIR_KEYS, SEND_COLUMNS, SENDS_SCHEMA, WEIGHTS_SCHEMA
from clickrank.sources.csv_files import write_send_log
from clickrank.sources.model_store import load_model
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader

# Schemas for the empty reports returned when no model can be trained.
CUSTOMER_REPORT = (
    "user_id string, item_id string, category string, price_bucket string, status string, "
    "model_rank int, confidence_pct double, test_clicks bigint, hit boolean"
)
LOGIT_TERMS = (
    "user_id string, rank int, item_id string, prob double, "
    "feature string, value double, weight double, contribution double"
)
CALIBRATION = (
    "segment string, band int, imps bigint, clicks bigint, mean_prob double, ctr double"
)


def fit_recommender(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train and save the model, then reload it and return its weights."""
    model_dir = store or create_scratch_folder(spark, "model")
    if not train_and_save(TableReader(spark, data_dir).log(), model_dir):
        return empty_table(spark, WEIGHTS_SCHEMA)
    return load_model(spark, model_dir).weights.table


def predict_test_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and predict the click probability of every test send."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    model = train(holdout)
    if model is None:
        return empty_table(spark, f"{SENDS_SCHEMA}, prob double")
    return model.score_sends(holdout.test).select(*SEND_COLUMNS, "prob")


def train_recommend_export(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stage the tables as CSV, run the full batch pipeline and read back the exported lists."""
    staging_dir = create_scratch_folder(spark, "delivery")
    output_dir = store or create_scratch_folder(spark, "export")
    write_send_log(TableReader(spark, data_dir).log(), staging_dir)
    return batch.train_recommend_export(spark, staging_dir, output_dir).lists


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and report its five holdout metrics."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    model = train(holdout)
    if model is None:
        return empty_table(spark, evaluation.METRICS_SCHEMA)
    return evaluation.holdout_metrics(model, holdout.test)


def train_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and attribute each test user's top 10 to feature groups."""
    return dashboard.train_and_explain(Holdout.of(TableReader(spark, data_dir).log()))


def compare_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trained model with the popularity and latent-factor baselines."""
    return evaluation.compare_baselines(Holdout.of(TableReader(spark, data_dir).log()))


def trained_customer_report(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    user_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Train and save the model if needed, then report each test user's top 10 and clicks."""
    log = TableReader(spark, data_dir).log()
    store_dir = store or create_scratch_folder(spark, "report")
    if not ensure_trained_model(log, f"{store_dir}/model"):
        return empty_table(spark, CUSTOMER_REPORT)
    return dashboard.customer_report(
        f"{store_dir}/model", log, f"{store_dir}/report", user_ids
    )


def explain_requested_users(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return per-feature logit contributions for each requested user's top 10.

    Trains and saves the model first if needed.
    """
    tables = TableReader(spark, data_dir)
    model_dir = store or create_scratch_folder(spark, "model")
    if not ensure_trained_model(tables.log(), model_dir):
        return empty_table(spark, LOGIT_TERMS)
    return dashboard.explain_users(spark, model_dir, tables.read("user_requests"))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model and compare predicted with observed CTR by segment and probability bin."""
    holdout = Holdout.of(TableReader(spark, data_dir).log())
    model = train(holdout)
    if model is None:
        return empty_table(spark, CALIBRATION)
    return calibration(model.score_pairs(holdout.test.counts(*PAIR_KEYS), "user_imps"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage and item concentration for the trained model and both baselines."""
    return evaluation.catalog_coverage(Holdout.of(TableReader(spark, data_dir).log()))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models at four successive cutoffs and evaluate each on the following period."""
    return evaluation.rolling_backtest(TableReader(spark, data_dir).log())


def retrain_and_promote(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Retrain with the new log files and promote the model if it beats the serving weights."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "retraining")
    lines = tables.read("log_lines")
    return retraining.retrain_and_promote(
        tables.log(), lines, tables.weights(), store_dir
    )


def signal_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the classifier without each feature group in turn and report test AUC."""
    return tuning.signal_ablation(Holdout.of(TableReader(spark, data_dir).log()))


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation log loss for five regularisation strengths and flag the best."""
    return tuning.tune_regularization(Holdout.of(TableReader(spark, data_dir).log()))


def tune_svd_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation recall for four SVD ranks and flag the best."""
    return tuning.tune_svd_rank(Holdout.of(TableReader(spark, data_dir).log()))


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation error for each CTR statistic and smoothing setting."""
    return tuning.tune_smoothing(Holdout.of(TableReader(spark, data_dir).log()))
