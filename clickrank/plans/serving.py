"""Production jobs that save a model fitted on the full log and maintain recommendation tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickrank.config import DEFAULTS, LIST_LENGTH, ModelConfig
from clickrank.operators.encoding import Catalog
from clickrank.operators.log import SendLog
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.scoring import ClickModel, with_probability
from clickrank.operators.statistics import fit_statistics
from clickrank.operators.weights import Weights
from clickrank.schemas import PACKED_LISTS_SCHEMA
from clickrank.sources.commits import CommitLog
from clickrank.sources.model_store import has_model, load_model, save_model


def ensure_serving_model(
    log: SendLog, weights: Weights, folder: str, config: ModelConfig = DEFAULTS
) -> None:
    """Save full-log statistics with the weights, unless `folder` already has a complete model.

    This lets a job interrupted after saving resume without refitting. Use a new folder for each
    model refresh.
    """
    if has_model(log.spark, folder):
        return
    stats = fit_statistics(log, Catalog.of(log.items), config.smoothing)
    save_model(ClickModel.of(stats, weights, config.svd_rank), folder, flat=False)


def publish_recommendations(
    spark: SparkSession, model_folder: str, output_folder: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Write and return the top `k` items for every registered user, using only the saved model."""
    model = load_model(spark, model_folder)
    recommendations = with_probability(
        explode_rankings(model.recommend(model.users, k))
    )
    with CommitLog(spark, output_folder).commit(replace=True) as commit:
        commit.write(
            {
                "recommendations": recommendations.select(
                    "user_id", "rank", "item_id", "prob"
                )
            }
        )
    return commit.read("recommendations")


class ListTable:
    """A table of packed recommendation lists. Readers see the old version until a write commits."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._commits = CommitLog(spark, folder)

    def exists(self) -> bool:
        return bool(self._commits.current())

    def replace(self, packed_lists: DataFrame) -> None:
        self._store(packed_lists.withColumn("action", lit("inserted")))

    def upsert(self, packed_lists: DataFrame) -> None:
        """Upsert lists by `user_id`, including empty ones. Other users' lists are unchanged."""
        existing = self.read().select(
            "user_id", struct("recommended_items").alias("old")
        )
        updates = packed_lists.select(
            "user_id", struct("recommended_items").alias("new")
        )
        action = (
            when(col("new").isNull(), "kept")
            .when(col("old").isNull(), "inserted")
            .otherwise("updated")
        )
        latest_items = coalesce("new", "old")["recommended_items"].alias(
            "recommended_items"
        )
        joined = existing.join(updates, "user_id", "full")
        self._store(joined.select("user_id", latest_items, action.alias("action")))

    def read(self) -> DataFrame:
        """Return the lists with the `action` applied to each by the last write."""
        return self._commits.read("lists", f"{PACKED_LISTS_SCHEMA}, action string")

    def _store(self, df: DataFrame) -> None:
        with self._commits.commit(replace=True) as commit:
            commit.write({"lists": df})
