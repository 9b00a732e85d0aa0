"""Periodic retraining that promotes new weights only if they outperform the serving weights."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickrank.config import DEFAULTS, ModelConfig
from clickrank.operators.log import SendLog
from clickrank.operators.scoring import ClickModel
from clickrank.operators.weights import Weights
from clickrank.plans.evaluation import headline_metrics_per_model
from clickrank.plans.ingestion import ingest_lines
from clickrank.plans.refitting import refit_fold
from clickrank.plans.training import Fold, Holdout, fit_folds, train
from clickrank.plans.validation import quarantine_invalid_rows
from clickrank.schemas import SEND_COLUMNS
from clickrank.session import run_concurrently
from clickrank.sources.archive import SendArchive
from clickrank.sources.commits import CommitLog
from clickrank.sources.model_store import SavedModel, save_model
from clickrank.sources.scratch import materialize

logger = logging.getLogger(__name__)


def retrain_and_promote(
    log: SendLog,
    lines: DataFrame,
    serving_weights: Weights,
    folder: str,
    config: ModelConfig = DEFAULTS,
) -> DataFrame:
    """Run `promote_best_model` on the log plus the ingested `lines`. The log is read in place.

    Writes three subdirectories of `folder`: `deliveries` (each file is ingested once),
    `validation` (the log's quarantined sends) and `model`.
    """
    delivery_store, _ = run_concurrently(
        log.spark,
        lambda: ingest_lines(lines, log.users, log.items, f"{folder}/deliveries"),
        lambda: quarantine_invalid_rows(log, f"{folder}/validation"),
    )
    sends = log.rows.select(*SEND_COLUMNS).union(
        delivery_store.read().select(*SEND_COLUMNS)
    )
    return promote_best_model(
        SendLog(sends, log.users, log.items), serving_weights, f"{folder}/model", config
    )


def promote_from_archive(
    archive: SendArchive,
    users: DataFrame,
    items: DataFrame,
    model_folder: str,
    config: ModelConfig = DEFAULTS,
) -> DataFrame:
    """Like `promote_best_model`, but train on an archive and compare against the saved weights.

    If the saved model was fitted on this archive, its counts are reused for all but recent days.
    """
    saved_model = SavedModel.latest(archive.spark, model_folder)
    holdout = Holdout.of(archive.read(users, items), config)
    return _promote(
        holdout,
        refit_fold(holdout, archive, saved_model),
        saved_model.weights,
        model_folder,
    )


def promote_best_model(
    log: SendLog,
    serving_weights: Weights,
    model_folder: str,
    config: ModelConfig = DEFAULTS,
) -> DataFrame:
    """Train on the log and publish the new model or `serving_weights`, whichever has higher recall.

    Both use the same history and are evaluated on the same test period; a tie keeps the serving
    weights. The selected model and the returned comparison are committed atomically, replacing
    the previous model only after both are written.
    """
    holdout = Holdout.of(log, config)
    return _promote(holdout, fit_folds([holdout])[0], serving_weights, model_folder)


def _promote(
    holdout: Holdout, fold: Fold, serving_weights: Weights, model_folder: str
) -> DataFrame:
    spark = holdout.splits.log.spark
    retrained = train(holdout, fold)
    stats = retrained.stats if retrained else fold.history
    current = ClickModel.of(stats, serving_weights, holdout.config.svd_rank)
    models = {"retrained": retrained, "current": current}
    metrics = headline_metrics_per_model(list(models.values()), holdout)
    new_metrics, old_metrics = (
        df.select(lit(name).alias("model"), "*") for name, df in zip(models, metrics)
    )
    comparison = materialize(new_metrics.union(old_metrics), "comparison")
    recall = dict(comparison.select("model", "recall").collect())
    recall_improved = (
        None not in recall.values() and recall["retrained"] > recall["current"]
    )
    winner = "retrained" if recall_improved else "current"
    logger.info("Publishing the %s model; recall: %s", winner, recall)
    comparison = comparison.withColumn("published", col("model") == winner)
    save_model(
        models[winner], model_folder, False, holdout.splits, comparison=comparison
    )
    return CommitLog(spark, model_folder).latest().read("comparison")
