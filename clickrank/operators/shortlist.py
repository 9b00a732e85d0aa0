"""Near-exact recommendations that prune rarely recommended items from the candidate set."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, size, xxhash64

from clickrank.config import LIST_LENGTH
from clickrank.operators.cohorts import SEGMENTS, segment
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.scoring import ClickModel
from clickrank.sources.scratch import materialize

logger = logging.getLogger(__name__)


def recommend_from_shortlist(
    model: ClickModel,
    audience: DataFrame,
    k: int = LIST_LENGTH,
    pilot_size: int = 1000,
    max_miss_rate: float = 0.02,
) -> DataFrame:
    """Approximate `ClickModel.recommend` using exact scores over a reduced candidate set.

    A pilot sample of warm and cold users is scored against the full catalog, and the items
    recommended to them form the shortlist for all users. Items recommended only once give a
    Good-Turing estimate of how often other users would need an item outside the shortlist. If that
    exceeds `max_miss_rate`, preferences are too diverse and scoring falls back to the full catalog.
    """
    profiles = model.stats.with_profiles(
        model.stats.if_fitted(audience.select("user_id"))
    )
    users = materialize(
        profiles.select(
            "user_id", segment(col("user_imps")), size("clicked").alias("taken")
        ),
        "audience",
    )
    slot_counts = _count_pilot_recommendations(model, users, k, pilot_size)
    for name in SEGMENTS:
        n_singletons = sum(
            counts[name] for counts in slot_counts.values() if sum(counts.values()) == 1
        )
        if n_singletons > max_miss_rate * pilot_size * k:
            logger.info(
                "No shortlist covers the %s users; scoring the whole catalog", name
            )
            return model.recommend(users.select("user_id"), k)

    # A user who has clicked much of the shortlist may have fewer than k candidates left.
    can_fill_list = col("taken") <= len(slot_counts) - k
    approx = model.grid.restricted_to(sorted(slot_counts)).top_items(
        users.where(can_fill_list), k
    )
    exact = model.recommend(users.where(~can_fill_list).select("user_id"), k)
    return exact.union(approx.select(*exact.columns))


def _count_pilot_recommendations(
    model: ClickModel, users: DataFrame, k: int, pilot_size: int
) -> dict[int, dict[str, int]]:
    """Count pilot recommendations by slot and segment, for at most 2 * pilot_size * k slots."""

    def sample_segment(name: str) -> DataFrame:
        segment_users = users.where(col("segment") == name)
        return segment_users.orderBy(xxhash64("user_id"), "user_id").limit(pilot_size)

    warm, cold = map(sample_segment, SEGMENTS)
    ranks = model.stats.catalog.with_slots(
        explode_rankings(model.recommend(warm.union(cold), k))
    )
    slot_counts = ranks.groupBy("slot").agg(
        *[count_if(col("segment") == name) for name in SEGMENTS]
    )
    return {
        slot: dict(zip(SEGMENTS, counts)) for slot, *counts in slot_counts.collect()
    }
