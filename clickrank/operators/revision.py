"""Incrementally update fitted statistics without rereading the history they were fitted on.

All statistics derive from per-user integer counts, so sends can be added and retracted exactly,
and extending the catalog only reindexes the existing counts.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from clickrank.functions.scores import total
from clickrank.operators.encoding import Catalog
from clickrank.operators.joins import join_small_table
from clickrank.operators.log import SendLog
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.profiles import (
    LABEL_CODES,
    Profiles,
    build_profiles,
    reindex_profiles,
)
from clickrank.operators.rates import compute_global_ctr
from clickrank.operators.similarity import cosine_similarity, update_similarity
from clickrank.operators.statistics import Statistics, age_tastes
from clickrank.schemas import ITEM_ATTRIBUTES
from clickrank.session import run_concurrently
from clickrank.sources.scratch import materialize

ITEM_COUNT_COLUMNS = ("item_imps", "item_clicks")


def merge_new_sends(stats: Statistics, log: SendLog) -> Statistics:
    """Merge the valid rows of `log` into the statistics, matching the result of a full refit.

    The history is not read, and the result does not depend on how additions are batched or ordered.
    """
    updated = update_period_statistics(stats, log, {"added": lit(1)})["added"]
    return updated if stats.factors is None else updated.with_factors(stats.svd_rank)


def update_period_statistics(
    stats: Statistics, log: SendLog, deltas: Mapping[str, Column]
) -> dict[str, Statistics]:
    """Return updated statistics, without factors, for each delta in one pass over the log.

    A delta is 1 for a row added to the history, -1 for a row retracted from it, and 0 otherwise.
    """
    periods = build_profiles(log, stats.catalog, deltas, earlier=stats.profiles)
    steps = [partial(_update_statistics, stats, period) for period in periods.values()]
    return dict(zip(periods, run_concurrently(log.spark, *steps)))


def find_changed_items(catalog: Catalog, items: DataFrame) -> DataFrame:
    """Return catalog items that are missing from `items` or have different labels there."""
    columns = ["item_id", *ITEM_ATTRIBUTES]
    return catalog.items.select(columns).subtract(items.select(columns))


def merge_new_items(stats: Statistics, items: DataFrame) -> Statistics:
    """Add any new `items` to the catalog and return the reindexed statistics.

    New items start without history. All existing items are retained with their current labels.
    """
    columns = ["item_id", *ITEM_ATTRIBUTES]
    old_items = stats.catalog.items
    new_items = items.select(columns).join(old_items, "item_id", "left_anti")
    if new_items.isEmpty():
        return stats
    new_catalog = Catalog.of(
        materialize(old_items.select(columns).union(new_items), "items")
    )
    matched = old_items.alias("old").join(new_catalog.items.alias("new"), "item_id")
    code_maps = [
        matched.selectExpr(f"old.{col} AS code", f"new.{col} AS moved")
        for col in LABEL_CODES
    ]
    item_counts = new_catalog.items.join(
        old_items.select("item_id", *ITEM_COUNT_COLUMNS), "item_id", "left"
    )
    slot_map, code_map, item_counts = run_concurrently(
        items.sparkSession,
        lambda: materialize(
            matched.selectExpr("old.slot", "new.slot AS moved"), "slots"
        ),
        lambda: materialize(
            reduce(DataFrame.union, code_maps).dropna().distinct(), "codes"
        ),
        lambda: materialize(item_counts.fillna(0, list(ITEM_COUNT_COLUMNS)), "items"),
    )

    def remap_slots(df: DataFrame, column: str) -> DataFrame:
        joined = join_small_table(
            df, slot_map.withColumnRenamed("slot", column), column, "inner"
        )
        return joined.withColumn(column, F.col("moved")).select(df.columns)

    # Both catalogs assign slots in id order, so the similarity matrix stays upper triangular.
    similarity = stats.similarity
    factors = stats.factors
    if similarity is not None:
        similarity = remap_slots(remap_slots(similarity, "slot"), "other_slot")
    profiles = materialize(
        reindex_profiles(stats.profiles, slot_map, code_map), "profiles"
    )
    return replace(
        stats,
        profiles=profiles,
        catalog=Catalog(item_counts, new_catalog.size),
        ages=materialize(age_tastes(profiles), "ages"),
        similarity=similarity,
        factors=factors and replace(factors, items=remap_slots(factors.items, "slot")),
    )


def _update_statistics(stats: Statistics, period: Profiles) -> Statistics:
    catalog, merged = stats.catalog, period.users
    counts = catalog.items.select("slot", *ITEM_COUNT_COLUMNS).union(
        period.items.drop("squared_norm")
    )
    counts = counts.groupBy("slot").agg(*map(total, ITEM_COUNT_COLUMNS))
    items, ages, similarity = run_concurrently(
        merged.sparkSession,
        lambda: materialize(
            catalog.items.drop(*ITEM_COUNT_COLUMNS).join(counts, "slot"), "items"
        ),
        lambda: materialize(age_tastes(merged), "ages"),
        lambda: (
            None
            if stats.similarity is None
            else _update_or_recompute_similarity(stats, merged)
        ),
    )
    global_ctr = compute_global_ctr(
        items.selectExpr("item_imps AS imps", "item_clicks AS clicks")
    )
    profiles = merged.drop("former_clicked")
    new_catalog = Catalog(items, catalog.size)
    return Statistics(
        profiles, new_catalog, ages, global_ctr, stats.smoothing, similarity
    )


def _update_or_recompute_similarity(
    stats: Statistics, profiles: DataFrame
) -> DataFrame:
    """Update similarities incrementally if under half of the users changed; otherwise recompute.

    An incremental update computes each changed user's products twice, so it breaks even at half.
    """
    n_changed, n_users = profiles.agg(count("former_clicked"), count("*")).first()
    if 2 * n_changed >= n_users:
        return cosine_similarity(ClickMatrix(stats.catalog, profiles))
    changed = profiles.where(F.col("former_clicked").isNotNull())
    previous = ClickMatrix(
        stats.catalog, changed.selectExpr("user_id", "former_clicked AS clicked")
    )
    return update_similarity(
        stats.similarity, previous, ClickMatrix(stats.catalog, changed)
    )
