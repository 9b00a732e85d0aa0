"""Training of the two-stage click model without target leakage."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql.functions import col

from clickrank.config import DEFAULTS, ModelConfig
from clickrank.operators.classifier import Variant, fit_click_models
from clickrank.operators.encoding import Catalog, Vocabulary
from clickrank.operators.features import build_pair_features
from clickrank.operators.literals import constant_table
from clickrank.operators.log import SendLog
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.scoring import ClickModel
from clickrank.operators.splits import Splits, split_by_time
from clickrank.operators.statistics import Statistics, fit_periods, fit_statistics
from clickrank.operators.weights import Weights
from clickrank.schemas import PAIR_KEYS
from clickrank.session import run_concurrently
from clickrank.sources.model_store import has_model, save_model, save_statistics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Holdout:
    """A time-based split of a log, for training on one period and evaluating on a later one."""

    splits: Splits
    catalog: Catalog
    config: ModelConfig

    @classmethod
    def of(cls, log: SendLog, config: ModelConfig = DEFAULTS) -> "Holdout":
        splits, catalog = run_concurrently(
            log.spark, lambda: split_by_time(log, config), lambda: Catalog.of(log.items)
        )
        return cls(splits, catalog, config)

    @cached_property
    def history(self) -> SendLog:
        return self.splits.history

    @cached_property
    def test(self) -> SendLog:
        return self.splits.test

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.of(self.splits.log.users, self.splits.log.items)

    def statistics(self, period: SendLog | None = None) -> Statistics:
        """Fit statistics, without latent factors, on `period` (default: the full history)."""
        return fit_statistics(
            period or self.history, self.catalog, self.config.smoothing
        )

    def click_matrix(self, period: SendLog | None = None) -> ClickMatrix:
        """Build the click count matrix for `period` (default: the full history)."""
        return ClickMatrix.of(period or self.history, self.catalog)

    def model_with(self, weights: Weights) -> ClickModel:
        """Build a model from the history's statistics and the given weights, without training."""
        return ClickModel.of(self.statistics(), weights, self.config.svd_rank)


class Fold(NamedTuple):
    """Statistics, without latent factors, for a holdout's p1 split and its full history."""

    p1: Statistics
    history: Statistics


def fit_folds(holdouts: Sequence[Holdout]) -> list[Fold]:
    """Fit one fold per holdout in a single pass. The holdouts must have been split together.

    Each send is labelled with its slice (the interval between two split boundaries), and each
    period sums the slices up to its end.
    """
    fold_ends = [
        [holdout.splits.positions[name].stop for name in ("p1", "p2")]
        for holdout in holdouts
    ]
    period_filters = {
        f"first{end}": col("split") <= end for ends in fold_ends for end in ends
    }
    first_holdout = holdouts[0]
    slices = first_holdout.splits.sliced(
        sorted({end for ends in fold_ends for end in ends})
    )
    period_stats = fit_periods(
        slices, first_holdout.catalog, period_filters, first_holdout.config.smoothing
    )
    return [Fold(*[period_stats[f"first{end}"] for end in ends]) for ends in fold_ends]


def train_variants(
    holdout: Holdout, variants: Sequence[Variant], fold: Fold | None = None
) -> list[ClickModel]:
    """Train one model per variant. Return an empty list if p2 lacks clicked or unclicked sends.

    The classifier trains on p2 sends with features from p1 statistics, so no send's label leaks
    into its own features. The returned models combine those weights with full-history statistics.
    Pass `fold` to reuse statistics already fitted for this holdout.
    """
    splits = holdout.splits
    config = holdout.config
    spark = holdout.splits.log.spark
    fitted_fold, vocabulary = run_concurrently(
        spark, lambda: fold or fit_folds([holdout])[0], lambda: holdout.vocabulary
    )

    def fit_classifiers() -> list[Weights]:
        examples = build_pair_features(
            splits.p2.counts(*PAIR_KEYS), fitted_fold.p1.with_factors(config.svd_rank)
        )
        return fit_click_models(examples, vocabulary, variants, config.max_iterations)

    all_weights, stats = run_concurrently(
        spark,
        fit_classifiers,
        lambda: fitted_fold.history.with_factors(config.svd_rank),
    )
    return [ClickModel(stats, weights) for weights in all_weights]


def train(holdout: Holdout, fold: Fold | None = None) -> ClickModel | None:
    """Train a model on all features. Return None if p2 lacks clicked or unclicked sends."""
    return next(iter(train_variants(holdout, [Variant(holdout.config.c)], fold)), None)


def ensure_trained_model(
    log: SendLog, folder: str, config: ModelConfig = DEFAULTS
) -> bool:
    """Train and save a model with its split. If one already exists, skip without reading sends.

    Returns whether `folder` now contains a model.
    """
    if not has_model(log.spark, folder):
        holdout = Holdout.of(log, config)
        if model := train(holdout):
            save_model(model, folder, flat=False, splits=holdout.splits)
    return has_model(log.spark, folder)


def ensure_rates(log: SendLog, folder: str, config: ModelConfig = DEFAULTS) -> None:
    """Save the history's click rates with the split, unless `folder` already has statistics."""
    if not has_model(log.spark, folder):
        holdout = Holdout.of(log, config)
        rates = holdout.statistics().rates_only()
        save_statistics(rates, folder, flat=False, splits=holdout.splits)


def train_and_save(log: SendLog, folder: str, config: ModelConfig = DEFAULTS) -> bool:
    """Train on the valid rows and save the model with its split and the invalid row count.

    Returns False and leaves `folder` unchanged if no model can be trained.
    """
    holdout = Holdout.of(log, config)
    row_counts = {
        name: len(positions) for name, positions in holdout.splits.positions.items()
    }
    row_counts["invalid"] = log.rows.count() - sum(row_counts.values())
    logger.info(
        "Left out %d invalid rows; rows per split: %s",
        row_counts["invalid"],
        row_counts,
    )
    model = train(holdout)
    if model is None:
        logger.warning("No model: p2 needs both clicked and ignored sends")
        return False
    summary = constant_table(
        log.spark, split=list(row_counts), n_rows=list(row_counts.values())
    )
    save_model(model, folder, splits=holdout.splits, training_rows=summary)
    return True
