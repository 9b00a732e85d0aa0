"""Save and load statistics and models as Parquet. Each save atomically replaces the previous one.

Scoring reads only the compact tables: `settings`, `profiles`, `catalog`, `ages`, `similarity`,
`item_factors`, `singular_values` and `weights`. The flat tables expose the same statistics to other
tools, keyed by ID and label: the seven `*_ctr` tables, `click_matrix` and `user_factors`.

A model trained on a split log also stores the split `boundaries` and the held-out `test_sends`, so
reports do not have to split the log again. The test sends and profiles are clustered by user, which
lets a filter on a few users skip most of the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from clickrank.functions.smoothing import Smoothing
from clickrank.operators.encoding import Catalog, label_counts
from clickrank.operators.factors import Factors
from clickrank.operators.literals import constant_table
from clickrank.operators.log import SendLog
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.ordering import cluster_by_range
from clickrank.operators.profiles import USER_COLUMNS
from clickrank.operators.scoring import ClickModel
from clickrank.operators.splits import Splits
from clickrank.operators.statistics import Statistics
from clickrank.operators.weights import Weights
from clickrank.schemas import (
    ITEM_ATTRIBUTES,
    SENDS_SCHEMA,
    STATISTIC_KEYS,
    WEIGHTS_SCHEMA,
)
from clickrank.session import run_concurrently
from clickrank.sources.commits import Commit, CommitLog


class NoSavedSplitError(FileNotFoundError):
    """The model has no holdout set, because it was fitted on the full log or has been updated."""


@dataclass(frozen=True)
class SavedModel:
    """A committed model version whose components are loaded lazily.

    If `user_ids` is set, every user-level table is filtered to those users at scan time.
    """

    commit: Commit
    user_ids: Sequence[str] | None = None

    @classmethod
    def latest(
        cls, spark: SparkSession, path: str, user_ids: Sequence[str] | None = None
    ) -> "SavedModel":
        """Return the latest committed version. Raises `NoCommitError` if there is none."""
        return cls(CommitLog(spark, path).latest(), user_ids)

    @property
    def name(self) -> str:
        """The unique identifier of this model version."""
        return self.commit.name

    @property
    def log_version(self) -> str | None:
        """The log archive version incorporated into the model, if any."""
        return self._settings.log_version

    @property
    def has_split(self) -> bool:
        return self.commit.has("boundaries")

    @property
    def is_flat(self) -> bool:
        return self.commit.has("click_matrix")

    @cached_property
    def model(self) -> ClickModel:
        return ClickModel(self.statistics, self.weights)

    @cached_property
    def weights(self) -> Weights:
        return Weights(self.commit.read("weights", WEIGHTS_SCHEMA))

    @cached_property
    def statistics(self) -> Statistics:
        commit = self.commit
        settings, profiles, items, ages, similarity, factors = run_concurrently(
            commit.spark,
            lambda: self._settings,
            *[partial(commit.read, table) for table in ("profiles", "catalog", "ages")],
            lambda: commit.read("similarity") if commit.has("similarity") else None,
            lambda: _load_factors(commit) if commit.has("item_factors") else None,
        )
        return Statistics(
            self._of_chosen_users(profiles),
            Catalog(items, settings.catalog_size),
            ages,
            settings.global_ctr,
            Smoothing(settings.beta, settings.zero_click),
            similarity,
            factors,
            settings.svd_rank,
        )

    @property
    def users(self) -> DataFrame:
        return self.statistics.profiles.select(*USER_COLUMNS)

    @property
    def items(self) -> DataFrame:
        return self.statistics.catalog.items.select("item_id", *ITEM_ATTRIBUTES)

    @cached_property
    def test(self) -> SendLog:
        """The held-out test sends, loaded without scanning the original log."""
        test_sends = self._of_chosen_users(
            self._about_split("test_sends", SENDS_SCHEMA)
        )
        return SendLog(test_sends, self.users, self.items, validated=True)

    def splits(self, log: SendLog) -> Splits:
        """Split the log at the boundaries used to train the model."""
        return Splits.at(log, self._about_split("boundaries"))

    @cached_property
    def _settings(self) -> Row:
        return self.commit.read("settings").first()

    def _about_split(self, table: str, schema: str | None = None) -> DataFrame:
        if not self.has_split:
            raise NoSavedSplitError(
                f"The model in {self.commit.root} has no test period"
            )
        return self.commit.read(table, schema)

    def _of_chosen_users(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.user_ids is None
            else df.where(col("user_id").isin(*self.user_ids))
        )


def save_factors(factors: Factors, matrix: ClickMatrix, path: str) -> None:
    """Save the `item_factors`, `user_factors` and `singular_values` tables."""
    _save(
        _factor_tables(factors, matrix.catalog)
        | {"user_factors": factors.users(matrix)},
        path,
    )


def load_factors(spark: SparkSession, path: str) -> Factors:
    """Load the latent factors from a factors, statistics or model directory."""
    return _load_factors(CommitLog(spark, path).latest())


def save_statistics(
    stats: Statistics,
    path: str,
    flat: bool = True,
    splits: Splits | None = None,
    log_version: str | None = None,
    **extra_tables: DataFrame,
) -> None:
    """Save CTRs, click counts, similarities and factors as compact and, by default, flat tables.

    Pass either the `splits` whose history the statistics were computed from, or the `log_version`
    of the archive they incorporate. Any `extra_tables` are saved in the same commit.
    """
    if splits is not None:
        extra_tables["boundaries"] = splits.boundaries()
        extra_tables["test_sends"] = cluster_by_range(splits.test.valid(), "user_id")
        log_version = splits.log.days.version if splits.log.days else None
    flat_tables = _flat_tables(stats) if flat else {}
    _save(_compact_tables(stats, log_version) | flat_tables | extra_tables, path)


def load_statistics(spark: SparkSession, path: str) -> Statistics:
    """Load statistics from a statistics or model directory, ready to be combined with weights."""
    return SavedModel.latest(spark, path).statistics


def load_rate_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load the saved output of `Statistics.rate_tables`."""
    names = ["global", *STATISTIC_KEYS]
    commit = CommitLog(spark, path).latest()
    tables = run_concurrently(
        spark, *[partial(commit.read, f"{name}_ctr") for name in names]
    )
    return dict(zip(names, tables))


def save_model(
    model: ClickModel,
    path: str,
    flat: bool = True,
    splits: Splits | None = None,
    log_version: str | None = None,
    **extra_tables: DataFrame,
) -> None:
    """Save the model's statistics, weights and labels. See `save_statistics` for the options."""
    labels = label_counts(model.stats.profiles, model.stats.catalog.items)
    extra_tables |= {"weights": model.weights.table, "labels": labels}
    save_statistics(model.stats, path, flat, splits, log_version, **extra_tables)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a completed commit."""
    return bool(CommitLog(spark, path).current())


def load_model(spark: SparkSession, path: str) -> ClickModel:
    """Load the latest committed model. Raises `NoCommitError` if there is none."""
    return SavedModel.latest(spark, path).model


def _save(tables: Mapping[str, DataFrame], path: str) -> None:
    spark = next(iter(tables.values())).sparkSession
    with CommitLog(spark, path).commit(replace=True) as commit:
        commit.write(tables)


def _factor_tables(factors: Factors, catalog: Catalog) -> dict[str, DataFrame]:
    return {
        "singular_values": factors.singular_values(),
        "item_factors": catalog.with_ids(factors.items),
    }


def _compact_tables(stats: Statistics, log_version: str | None) -> dict[str, DataFrame]:
    settings = constant_table(
        stats.profiles.sparkSession,
        catalog_size=[stats.catalog.size],
        global_ctr=pa.array([stats.global_ctr], pa.float64()),
        beta=[float(stats.smoothing.beta)],
        zero_click=[stats.smoothing.zero_click],
        svd_rank=[stats.svd_rank],
        log_version=pa.array([log_version], pa.string()),
    )
    return {
        "settings": settings,
        "profiles": cluster_by_range(stats.profiles, "user_id"),
        "catalog": stats.catalog.items,
        "ages": stats.ages,
        **({} if stats.similarity is None else {"similarity": stats.similarity}),
        **(_factor_tables(stats.factors, stats.catalog) if stats.factors else {}),
    }


def _flat_tables(stats: Statistics) -> dict[str, DataFrame]:
    tables = {f"{name}_ctr": table for name, table in stats.rate_tables().items()}
    click_counts = stats.catalog.with_ids(stats.matrix.cells())
    tables["click_matrix"] = click_counts.selectExpr(
        "user_id", "item_id", "n AS n_clicks"
    )
    if stats.factors:
        tables["user_factors"] = stats.factors.users(stats.matrix)
    return tables


def _load_factors(commit: Commit) -> Factors:
    singular_values = commit.read(
        "singular_values", "component int, sigma double"
    ).collect()
    item_factors = commit.read("item_factors", "slot int, factors array<double>")
    return Factors(tuple(row.sigma for row in sorted(singular_values)), item_factors)
