"""Warm/cold user segmentation and recommendation hit rates."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from clickrank.functions.lists import or_empty
from clickrank.functions.scores import or_zero, ratio_or_zero
from clickrank.operators.log import SendLog
from clickrank.sources.scratch import materialize

SEGMENTS = ("warm", "cold")
# Baseline hit rates, in percent, for a lift of 1. The cold baseline corresponds to 10 random picks
# from 1,000 items. The warm baseline is a reporting convention, not a measured rate.
LIFT_BASELINES = MappingProxyType({"warm": 3.16, "cold": 1.0})


def segment(history_imps: Column) -> Column:
    """Classify a user as warm if they have any past impressions, clicked or not, otherwise cold."""
    return when(history_imps > 0, "warm").otherwise("cold").alias("segment")


def profile_columns(imps: Column, clicks: Column) -> dict[str, Column]:
    """Build `segment`, `imps`, `clicks` and unsmoothed `ctr_pct` from a user's history counts."""
    ctr_pct = ratio_or_zero(100 * clicks, imps)
    return {
        "segment": segment(imps),
        "imps": imps,
        "clicks": clicks,
        "ctr_pct": ctr_pct,
    }


def user_profile(history: SendLog) -> DataFrame:
    """Return all registered users with `profile_columns` computed from their history."""
    joined = history.users.join(history.counts("user_id"), "user_id", "left")
    profile = profile_columns(or_zero("imps"), or_zero("clicks"))
    return joined.select(
        *history.users.columns, *[c.alias(name) for name, c in profile.items()]
    )


def with_segment(users: DataFrame, history_counts: DataFrame) -> DataFrame:
    """Add `segment` based on each user's historical `imps`. Rows must be unique by `user_id`."""
    history_imps = history_counts.select("user_id", col("imps").alias("history_imps"))
    joined = users.join(history_imps, "user_id", "left")
    return joined.select(*users.columns, segment(col("history_imps")))


def matched_items(recommendations: DataFrame, test: SendLog) -> DataFrame:
    """Return users who clicked a recommended item, with sorted `matched` item ids and `n_hits`."""
    matched = sort_array(array_intersect("items", "clicked_items"))
    return (
        test.clicks()
        .activity()
        .join(recommendations, "user_id")
        .select(
            "user_id",
            matched.alias("matched"),
            size(matched).cast("long").alias("n_hits"),
        )
        .where(col("n_hits") > 0)
    )


def assign_cohorts(
    recommendations: DataFrame, history_counts: DataFrame, test: SendLog
) -> DataFrame:
    """Return `segment`, `outcome` and `is_clicker` for each test user.

    `outcome` is "hit" if the user clicked any item in their full list, otherwise "miss".
    """
    is_hit = arrays_overlap(or_empty("items"), "clicked_items")
    users = test.activity().join(recommendations, "user_id", "left")
    return with_segment(users, history_counts).select(
        "user_id",
        "segment",
        when(is_hit, "hit").otherwise("miss").alias("outcome"),
        (col("clicks") > 0).alias("is_clicker"),
    )


def with_cohort_size(members: DataFrame) -> DataFrame:
    """Add `cohort_size` using a broadcast join.

    A window function would shuffle each of the four cohorts into a single partition.
    """
    members = materialize(members, "cohorts")
    cohort_sizes = members.groupBy("segment", "outcome").agg(
        count("*").alias("cohort_size")
    )
    joined = members.join(broadcast(cohort_sizes), ["segment", "outcome"])
    return joined.select(*members.columns, "cohort_size")


def hit_rates(
    members: DataFrame, baselines: Mapping[str, float] = LIFT_BASELINES
) -> DataFrame:
    """Compute hit rate and lift per segment, both for all users and for clickers only."""

    def aggregate_segment(clickers_only: bool, name: str) -> Column:
        in_scope = (col("segment") == name) & (
            col("is_clicker") | lit(not clickers_only)
        )
        users = count_if(in_scope)
        hits = count_if(in_scope & (col("outcome") == "hit"))
        hit_rate_pct = ratio_or_zero(100 * hits, users)
        return struct(
            lit(clickers_only).alias("clickers_only"),
            lit(name).alias("segment"),
            users.alias("users"),
            hits.alias("hits"),
            (users - hits).alias("misses"),
            hit_rate_pct.alias("hit_rate_pct"),
            (hit_rate_pct / baselines[name]).alias("lift"),
        )

    metrics = [
        aggregate_segment(clickers_only, name)
        for clickers_only in (False, True)
        for name in SEGMENTS
    ]
    return members.agg(array(*metrics).alias("rows")).select(inline("rows"))
