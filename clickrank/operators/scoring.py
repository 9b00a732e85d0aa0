"""The click model, which combines statistics and weights to score and recommend items."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide, when

from clickrank.config import LIST_LENGTH
from clickrank.functions.scores import or_zero, sigmoid, sql_double
from clickrank.operators.features import enrich_sends
from clickrank.operators.grid import ScoreGrid, trait_sql
from clickrank.operators.joins import lookup
from clickrank.operators.log import SendLog
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.statistics import Statistics
from clickrank.operators.weights import Weights
from clickrank.schemas import FACETS, INTERCEPT, ITEM_ATTRIBUTES, USER_ATTRIBUTES

# Trait codes: one each for the item-only and user-only terms, and two per label code.
# When models are scored together, their user terms use codes counting down from USER_TERMS.
ITEM_TERMS, USER_TERMS = -1, -2
AGE_LEAN, USER_LEAN = "2 * {}", "2 * {} + 1"


def with_probability(scored: DataFrame) -> DataFrame:
    """Rename a click model's `score` to `logit` and add `prob`, the click probability."""
    return scored.withColumnRenamed("score", "logit").withColumn(
        "prob", sigmoid(col("logit"))
    )


@dataclass(frozen=True)
class ClickModel:
    """Scores a user-item pair with the logit `intercept + sum(weight * feature)`.

    Apart from the two collaborative filtering scores, each feature depends on the user only, the
    item only, or the user and one item label. Those terms are precomputed once per user and per
    item, as the traits of a `ScoreGrid`.

    Unknown users and items produce no rows. A model fitted on an empty history returns no scores
    and empty recommendation lists.
    """

    stats: Statistics
    weights: Weights

    @classmethod
    def of(cls, stats: Statistics, weights: Weights, svd_rank: int) -> "ClickModel":
        """Create a model, first fitting any missing latent factors that the weights require."""
        if weights["svd_score"] and stats.factors is None:
            stats = stats.with_factors(svd_rank)
        return cls(stats, weights)

    @property
    def users(self) -> DataFrame:
        """Every registered user, with or without history."""
        return self.stats.profiles.select("user_id")

    @cached_property
    def grid(self) -> ScoreGrid:
        if self.weights["svd_score"] and self.stats.factors is None:
            raise ValueError("A weight for svd_score needs statistics with factors")
        if self.weights["cf_score"] and self.stats.similarity is None:
            raise ValueError("A weight for cf_score needs statistics with similarities")
        return ScoreGrid(
            self.stats.catalog,
            self._with_user_traits,
            self._items_with_traits(),
            self.stats.similarity,
            self.stats.factors,
            cf_weight=self.weights["cf_score"],
            svd_weight=self.weights["svd_score"],
        )

    def recommend(self, audience: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Add `ranked`, the top `k` unclicked items, to rows with a unique user_id."""
        return self.recommend_with_profiles(audience, k).select(
            *audience.columns, "ranked"
        )

    def recommend_with_profiles(
        self, audience: DataFrame, k: int = LIST_LENGTH
    ) -> DataFrame:
        """Like `recommend`, but keep the `Statistics.with_profiles` columns for explanations."""
        return self.grid.top_items(audience, 0 if self.stats.global_ctr is None else k)

    def recommend_for_requests(
        self, requests: DataFrame, k: int = LIST_LENGTH
    ) -> DataFrame:
        """Add the user's `ranked` items to every request, or null for an unknown user.

        Users are deduplicated first, so each is scored only once.
        """
        rankings = self.recommend(requests.select("user_id").distinct(), k)
        return lookup(requests, rankings, ["user_id"], "left")

    def cold_start(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return recommendations for users without history, one row per age_bucket and rank."""
        profiles = self.stats.profiles
        ages = profiles.select("age_bucket").dropna().distinct()
        cold_profiles = profiles.limit(0).unionByName(
            ages.withColumn("user_id", col("age_bucket")), allowMissingColumns=True
        )
        # Without clicks both collaborative scores are 0, so no similarity has to be computed.
        stats = replace(self.stats.rates_only(), profiles=cold_profiles.fillna(0))
        model = ClickModel(stats, self.weights.without("svd_score").without("cf_score"))
        ranks = with_probability(explode_rankings(model.recommend(model.users, k)))
        return ranks.withColumnRenamed("user_id", "age_bucket")

    def score_pairs(self, pairs: DataFrame, *profile_columns: str) -> DataFrame:
        """Return the distinct `pairs` with the logit as `score`, plus any `profile_columns`."""
        scored = self.grid.scores_at(self.stats.if_fitted(pairs))
        return scored.select(*pairs.columns, "score", *profile_columns)

    def score_and_recommend(self, pairs: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Return each user's distinct `pairs` with the logit as `score`, and `ranked` items."""
        return self.grid.scores_with_top_items(self.stats.if_fitted(pairs), k)

    def side_by_side(
        self, other_weights: Sequence[Weights], pairs: DataFrame, k: int = LIST_LENGTH
    ) -> DataFrame:
        """Run `ScoreGrid.side_by_side` for this model and other weights on the same statistics."""
        others = [ClickModel(self.stats, weights) for weights in other_weights]
        other_grids = [
            replace(
                other.grid, described_items=other._items_with_traits(USER_TERMS - i)
            )
            for i, other in enumerate(others, 1)
        ]
        base_grid = replace(
            self.grid, describe_users=partial(self._with_user_traits, others=others)
        )
        return base_grid.side_by_side(other_grids, self.stats.if_fitted(pairs), k)

    def score_sends(self, log: SendLog) -> DataFrame:
        """Add `logit` and `prob` to every valid send, keeping duplicates."""
        return with_probability(enrich_sends(log, self.score_pairs))

    def catalog_rank(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs with `model_rank`, the item's full-catalog rank for the user.

        Items the user has already clicked are not ranked and get null.
        """
        ranks = self.grid.ranks_at(self.stats.if_fitted(pairs))
        return ranks.withColumnRenamed("rank", "model_rank")

    def best_receivers(self, audience: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
        """Rank each item's top `k` users by click probability, excluding those who clicked it."""
        return with_probability(self.grid.top_users(self.stats.if_fitted(audience), k))

    def expected_clicks(self, audience: DataFrame) -> DataFrame:
        """Estimate each item's clicks if sent to every audience user who has not clicked it."""
        items = self.stats.if_fitted(self.stats.catalog.items)
        return items.join(self.grid.item_totals(audience), "item_id", "left").select(
            "item_id",
            or_zero("candidates"),
            or_zero("prob_sum").alias("expected_clicks"),
            try_divide("prob_sum", "candidates").alias("mean_prob"),
            when(col("candidates") > 0, col("max_prob")).alias("max_prob"),
        )

    def _items_with_traits(self, user_terms_code: int = USER_TERMS) -> DataFrame:
        weights = self.weights
        traits = [
            trait_sql(user_terms_code, 1),
            trait_sql(ITEM_TERMS, self._own_terms("item", ITEM_ATTRIBUTES)),
        ]
        for facet in FACETS:
            user_coef = weights[facet.user_feature]
            age_coef = weights[facet.age_feature]
            traits.append(
                trait_sql(AGE_LEAN.format(facet.code), sql_double(user_coef + age_coef))
            )
            traits.append(
                trait_sql(USER_LEAN.format(facet.code), sql_double(user_coef))
            )
        items = weights.attach(self.stats.catalog.items, *ITEM_ATTRIBUTES)
        return items.selectExpr(
            "*",
            f"filter(array({', '.join(traits)}), t -> t.code IS NOT NULL) AS traits",
        )

    def _with_user_traits(
        self, users: DataFrame, others: Sequence["ClickModel"] = ()
    ) -> DataFrame:
        """Add each user's profile and `traits`, their sparse feature vector.

        A user's CTR for a label is the global CTR, plus the age group's offset from it, plus the
        user's offset from the age group. The global CTR is included in the user-only terms, so an
        unseen label needs no trait.
        """
        prior = sql_double(self.stats.global_ctr)
        rate = self.stats.rate_sql("t.value.")
        age_offset = trait_sql(AGE_LEAN.format("t.key"), f"{rate} - {prior}")
        user_offset = trait_sql(
            USER_LEAN.format("t.key"), f"{rate} - nvl(age_rates[t.key], {prior})"
        )
        ages = self.stats.ages.selectExpr(
            "*",
            f"transform_values(age_tastes, (code, n) -> {self.stats.rate_sql('n.')}) AS age_rates",
            f"transform(map_entries(age_tastes), t -> {age_offset}) AS age_leans",
        )
        profiles = replace(self.stats, ages=ages).with_profiles(users)
        weighted, user_terms = profiles, []
        for i, model in enumerate([self, *others]):
            weighted = model._with_user_terms(weighted, f"user_terms_{i}")
            user_terms.append(trait_sql(USER_TERMS - i, f"user_terms_{i}"))
        traits = f"""concat(
            array({", ".join(user_terms)}, {trait_sql(ITEM_TERMS, 1)}),
            coalesce(age_leans, array()),
            coalesce(transform(map_entries(user_tastes), t -> {user_offset}), array())
        )"""
        return weighted.selectExpr(*profiles.columns, f"{traits} AS traits")

    def _with_user_terms(self, profiles: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`, the item-independent part of each user's logit."""
        weights = self.weights
        prior = sql_double(self.stats.global_ctr)
        affinity_weight = sum(
            weights[f.user_feature] + weights[f.age_feature] for f in FACETS
        )
        terms = (
            f"{sql_double(weights[INTERCEPT])} + {sql_double(affinity_weight)} * {prior}"
            f" + {self._own_terms('user', USER_ATTRIBUTES)}"
        )
        weighted = weights.attach(profiles, *USER_ATTRIBUTES)
        return weighted.selectExpr(*profiles.columns, f"{terms} AS {output_col}")

    def _own_terms(self, entity: str, attributes: Sequence[str]) -> str:
        """Build SQL for the logit terms that depend only on `entity`, either "user" or "item"."""
        ctr_term = f"{sql_double(self.weights[f'{entity}_ctr'])} * {self.stats.rate_sql(f'{entity}_')}"
        imps_term = self.weights.term(f"{entity}_imps")
        return " + ".join(
            [ctr_term, imps_term, *[f"{attribute}_weight" for attribute in attributes]]
        )
