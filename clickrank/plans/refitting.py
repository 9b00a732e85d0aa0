"""Incremental refitting of a saved model's statistics after new data is added to the archive.

As the log grows, split boundaries shift only within its most recent 20%. Sends from earlier days
stay in the history, so their counts are reused from the model and their files are not read.
"""

import logging
from dataclasses import replace

from pyspark.sql.functions import col, lit

from clickrank.functions.scores import total
from clickrank.operators.log import SendLog
from clickrank.operators.revision import (
    find_changed_items,
    update_period_statistics,
    merge_new_items,
)
from clickrank.plans.training import Fold, Holdout, fit_folds
from clickrank.session import run_concurrently
from clickrank.sources.archive import SendArchive
from clickrank.sources.model_store import SavedModel

logger = logging.getLogger(__name__)

# Split label for sends in the saved model's history. They also appear in their new split, if any.
SAVED = "saved"


def refit_fold(holdout: Holdout, archive: SendArchive, saved_model: SavedModel) -> Fold:
    """Compute the `fit_folds` result incrementally from a model previously fitted on the archive.

    Reads only sends added since that fit, including late arrivals, and the days from the earliest
    old or new split boundary onward. Handles new users and items, and changes to users' age
    groups. If relabelled items or removed items or users have invalidated the saved counts, logs
    the reason and falls back to a full refit.
    """
    if full_refit_reason := _get_full_refit_reason(holdout, archive, saved_model):
        logger.info("Counting the whole archive, since %s", full_refit_reason)
        return fit_folds([holdout])[0]
    stats = replace(
        saved_model.statistics, smoothing=holdout.config.smoothing, factors=None
    )
    split = col("split")
    already_counted = (split == SAVED).cast("int")
    deltas = {
        "p1": (split == "p1").cast("int") - already_counted,
        "history": split.isin("p1", "p2").cast("int") - already_counted,
    }
    sends = _get_sends_to_reassign(holdout, archive, saved_model)
    return Fold(
        **update_period_statistics(merge_new_items(stats, sends.items), sends, deltas)
    )


def _get_sends_to_reassign(
    holdout: Holdout, archive: SendArchive, saved_model: SavedModel
) -> SendLog:
    """Return sends whose `split` may have changed, under their new split and, if counted, `SAVED`."""
    splits, log = holdout.splits, holdout.splits.log
    old_log = archive.read(log.users, log.items, until=saved_model.log_version)
    new_sends = archive.read(
        log.users, log.items, saved_model.log_version, log.days.version
    )
    boundaries = list(splits.cuts.values())
    if saved_model.has_split:
        old_splits = saved_model.splits(old_log)
        boundaries.append(old_splits.cuts[old_splits.positions["test"].start])
    recent_rows = old_log.days.rows.where(
        col("day") >= min(boundary.day for boundary in boundaries)
    ).drop("day")

    counted_sends = old_log.with_rows(recent_rows)
    counted_sends = (
        saved_model.splits(counted_sends).history
        if saved_model.has_split
        else counted_sends
    )
    reassigned = replace(
        splits, log=log.with_rows(recent_rows.union(new_sends.rows))
    ).labelled(["p1", "p2"])
    rows = reassigned.rows.unionByName(
        counted_sends.rows.withColumn("split", lit(SAVED))
    )
    return SendLog(rows, log.users, log.items, validated=True)


def _get_full_refit_reason(
    holdout: Holdout, archive: SendArchive, saved_model: SavedModel
) -> str | None:
    """Return the reason a full refit is required, or None if the saved statistics are reusable."""
    log = holdout.splits.log
    stats = saved_model.statistics
    if saved_model.log_version not in archive.versions:
        return "the model has not seen it"
    if stats.global_ctr is None or stats.similarity is None:
        return "the model has no history or no similarities"
    old_log = archive.read(log.users, log.items, until=saved_model.log_version)

    def count_expected_sends() -> int:
        if saved_model.has_split:
            return saved_model.splits(old_log).positions["test"].start
        return old_log.days.sizes.agg(total("count")).first()[0]

    expected_count, actual_count, items_unchanged, no_users_removed = run_concurrently(
        log.spark,
        count_expected_sends,
        lambda: stats.item_counts.agg(total("imps")).first()[0],
        find_changed_items(stats.catalog, log.items).isEmpty,
        stats.profiles.join(log.users, "user_id", "left_anti").isEmpty,
    )
    if actual_count != expected_count:
        return f"the model has counted {actual_count} sends where the archive had {expected_count}"
    if not items_unchanged:
        return "items have been removed or relabelled"
    return None if no_users_removed else "users have been removed"
