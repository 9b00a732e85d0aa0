"""Shared setup for queries that score with the serving weights."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickrank.operators.log import SendLog
from clickrank.operators.scoring import ClickModel
from clickrank.plans.training import Holdout
from clickrank.sources.tables import TableReader


def build_serving_model(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None = None
) -> tuple[ClickModel, SendLog]:
    """Return a model built from the serving weights and history statistics, plus the test split."""
    tables = TableReader(spark, data_dir)
    holdout = Holdout.of(tables.log())
    return holdout.model_with(tables.weights()), holdout.test.of_users(user_ids)
