"""Incremental updates and monitoring of a saved model between retraining runs.

New sends are read from an archive. A model records the last archive version it processed, so each
job reads only the data added since then, and reruns are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_date

from clickrank.config import LIST_LENGTH
from clickrank.operators.diagnostics import DAILY_QUALITY_SCHEMA, daily_quality
from clickrank.operators.drift import compare_distributions
from clickrank.operators.features import build_pair_features
from clickrank.operators.literals import constant_table
from clickrank.operators.log import SendLog
from clickrank.operators.revision import merge_new_items, merge_new_sends
from clickrank.operators.scoring import ClickModel
from clickrank.operators.statistics import Statistics
from clickrank.plans.training import Holdout, fit_folds
from clickrank.schemas import NUMERIC_FEATURES, PAIR_KEYS
from clickrank.session import run_concurrently
from clickrank.sources.archive import SendArchive
from clickrank.sources.commits import CommitLog
from clickrank.sources.model_store import SavedModel, save_model


def update_model(
    model_folder: str,
    archive: SendArchive,
    users: DataFrame,
    items: DataFrame | None = None,
) -> bool:
    """Merge held-out sends and unprocessed archive sends into the saved model.

    Weights are unchanged. Statistics are updated to cover the extended history without rereading
    sends already counted. New `users` and `items` are added; labels unseen in training get zero
    weight, and existing items keep their labels. The updated model replaces the previous one
    atomically. Returns whether there were any sends or items to add.
    """
    saved_model = SavedModel.latest(archive.spark, model_folder)
    items = saved_model.items if items is None else items
    unseen_sends = archive.unseen(users, items, saved_model.log_version)
    stats = merge_new_items(saved_model.statistics, items)
    version = unseen_sends.days.version
    if saved_model.has_split:
        unseen_sends = SendLog(
            unseen_sends.rows.unionByName(saved_model.test.rows), users, items
        )
    elif version == saved_model.log_version and stats is saved_model.statistics:
        return False
    model = ClickModel(merge_new_sends(stats, unseen_sends), saved_model.weights)
    save_model(model, model_folder, flat=saved_model.is_flat, log_version=version)
    return True


def monitor_model(
    model_folder: str, archive: SendArchive, output_folder: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Write and return the saved model's `daily_quality` metrics on unseen sends.

    Only days with new sends since the last run are read. Each is recomputed in full, so
    late-arriving sends update their day. The table is rebuilt if the model has been replaced.
    """
    spark = archive.spark
    saved_model = SavedModel.latest(archive.spark, model_folder)
    commits = CommitLog(spark, output_folder)
    dimensions = (saved_model.users, saved_model.items)
    stored_metrics = commits.read("daily", DAILY_QUALITY_SCHEMA)
    progress = commits.read("progress", "model string, log_version string")
    last_evaluated_version = dict(progress.collect()).get(saved_model.name)
    unseen_sends = archive.unseen(*dimensions, saved_model.log_version)
    version = unseen_sends.days.version
    if last_evaluated_version == version:
        return stored_metrics if version else stored_metrics.limit(0)

    if last_evaluated_version is None:
        unchanged_metrics = stored_metrics.limit(0)
    else:
        new_sends = archive.read(
            *dimensions, since=last_evaluated_version, until=version
        )
        changed_days = [row.day for row in new_sends.days.sizes.collect()]
        unchanged_metrics = stored_metrics.where(
            ~unix_date("send_date").isin(changed_days)
        )
        unseen_sends = unseen_sends.with_rows(
            unseen_sends.days.rows.where(col("day").isin(changed_days)).drop("day")
        )
    progress = constant_table(spark, model=[saved_model.name], log_version=[version])
    daily_metrics = unchanged_metrics.unionByName(
        daily_quality(saved_model.model, unseen_sends, k)
    )
    with commits.commit(replace=True) as commit:
        commit.write({"daily": daily_metrics, "progress": progress})
    return commit.read("daily", DAILY_QUALITY_SCHEMA)


def feature_drift(holdout: Holdout) -> DataFrame:
    """Measure the drift of each numeric feature between training and scoring.

    Training features are built for p2 from p1 statistics, and scoring features for the test period
    from full-history statistics. The result is empty if p1 is empty.
    """
    ((p1_stats, history_stats),) = fit_folds([holdout])

    def build_features(period: SendLog, stats: Statistics) -> DataFrame:
        return build_pair_features(
            period.counts(*PAIR_KEYS), stats.with_factors(holdout.config.svd_rank)
        )

    train_features, test_features = run_concurrently(
        holdout.test.spark,
        lambda: build_features(holdout.splits.p2, p1_stats),
        lambda: build_features(holdout.test, history_stats),
    )
    return compare_distributions(train_features, test_features, NUMERIC_FEATURES)
