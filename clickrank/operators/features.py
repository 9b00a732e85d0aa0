"""Numeric model features for user-item pairs.

Features are computed once per distinct pair, so rows per user are bounded by the catalog size.
They are joined back to individual sends only when send-level output is needed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickrank.functions.scores import sql_double
from clickrank.operators.grid import ScoreGrid
from clickrank.operators.joins import join_small_table, lookup
from clickrank.operators.log import SendLog
from clickrank.operators.statistics import Statistics
from clickrank.schemas import ATTRIBUTES, FACETS, NUMERIC_FEATURES, PAIR_KEYS


def attach_counts(profiled_pairs: DataFrame, stats: Statistics) -> DataFrame:
    """Add item labels and one struct of counts per statistic to the output of `with_profiles`.

    Each struct is named after its statistic, and is null if the history has no matching group.
    """
    count_exprs = [
        f"if({entity}_imps > 0, struct({entity}_imps AS imps, {entity}_clicks AS clicks), NULL) AS `{entity}`"
        for entity in ("user", "item")
    ]
    for facet in FACETS:
        count_exprs.append(f"user_tastes[{facet.code}] AS {facet.user_statistic}")
        count_exprs.append(f"age_tastes[{facet.code}] AS {facet.age_statistic}")
    return join_small_table(
        profiled_pairs, stats.catalog.items, "item_id", "left"
    ).selectExpr("*", *count_exprs)


def attach_rates(profiled_pairs: DataFrame, stats: Statistics) -> DataFrame:
    """Add item labels and `RATE_FEATURES` to the output of `with_profiles`.

    A user's CTR for a label falls back to their age group's CTR, then to the global CTR.
    `cat_source` and `price_source` record which level was used.
    """

    def build_rate_expr(*stat_names: str) -> str:
        rates = [stats.rate_sql(f"`{name}`.") for name in stat_names]
        return f"coalesce({', '.join(rates)}, {sql_double(stats.global_ctr)})"

    feature_exprs = [
        f"{build_rate_expr(entity)} AS {entity}_ctr" for entity in ("user", "item")
    ]
    for facet in FACETS:
        user_stat = facet.user_statistic
        age_stat = facet.age_statistic
        feature_exprs += [
            f"{build_rate_expr(user_stat, age_stat)} AS {facet.user_feature}",
            f"{build_rate_expr(age_stat)} AS {facet.age_feature}",
            f"nvl2({user_stat}, 'user', nvl2({age_stat}, 'age', 'global')) AS {facet.source}",
        ]
    return attach_counts(profiled_pairs, stats).selectExpr("*", *feature_exprs)


def build_profiled_pairs(log: SendLog, stats: Statistics) -> DataFrame:
    """Return the log's distinct pairs with `imps`, `clicks` and profiles. Empty without history."""
    return stats.with_profiles(stats.if_fitted(log.counts(*PAIR_KEYS)))


def build_pair_features(pairs: DataFrame, stats: Statistics) -> DataFrame:
    """Deduplicate `pairs`, drop unknown users and items, and add labels and all features."""
    grid = ScoreGrid(
        stats.catalog,
        stats.with_profiles,
        similarity=stats.similarity,
        factors=stats.factors,
    )
    features = attach_rates(grid.scores_at(stats.if_fitted(pairs)), stats)
    return features.select(*pairs.columns, *ATTRIBUTES, *NUMERIC_FEATURES)


def enrich_sends(
    log: SendLog, enrich_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join each valid send to the columns that `enrich_pairs` computes for its user-item pair.

    `enrich_pairs` must return one row per pair and drop unknown ids, so that the inner join
    makes a separate id check unnecessary.
    """
    sends = log.complete()
    return lookup(sends, enrich_pairs(sends.select(*PAIR_KEYS)), PAIR_KEYS, "inner")


def build_send_features(log: SendLog, stats: Statistics) -> DataFrame:
    """Add labels and all features to each valid send, keeping duplicates. Empty without history."""
    return enrich_sends(log, lambda pairs: build_pair_features(pairs, stats))
