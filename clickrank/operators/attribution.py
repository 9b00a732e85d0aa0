"""Feature attribution for recommendations, based on the magnitude of each logit term.

These operators take the rankings returned by `ClickModel.recommend_with_profiles`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide

from clickrank.functions.scores import sigmoid, sql_double
from clickrank.operators.features import attach_rates
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.scoring import ClickModel
from clickrank.operators.weights import Weights
from clickrank.schemas import (
    ATTRIBUTES,
    FACETS,
    INTERCEPT,
    NUMERIC_FEATURES,
    PAIR_KEYS,
    SERVING_FEATURES,
)

COLLABORATIVE = ("svd_score", "cf_score")
# Numeric features and attributes in each signal family.
FAMILIES = {
    "personal": (
        "user_ctr",
        "user_imps",
        "user_cat_ctr",
        "user_price_ctr",
        *COLLABORATIVE,
    ),
    "demographic": ("age_cat_ctr", "age_price_ctr", "age_bucket"),
    "popularity": ("item_ctr", "item_imps", "category", "price_bucket"),
}
# Default shares for users with no contributions to attribute.
NEUTRAL_SHARES = {"personal_pct": 0, "demographic_pct": 50, "popularity_pct": 50}


def feature_contributions(model: ClickModel, rankings: DataFrame) -> DataFrame:
    """Return one row per recommended pair and `feature`, with |weight * value| as `contribution`.

    Each attribute is represented by its active one-hot indicator. svd_score is included only if
    the model has latent factors.
    """
    numeric_features = (
        SERVING_FEATURES if model.stats.factors is None else NUMERIC_FEATURES
    )
    magnitudes = _term_sizes(model.weights)
    term_exprs = [
        f"{magnitudes[name]} AS {name}" for name in (*numeric_features, *ATTRIBUTES)
    ]
    pairs = _recommended_pairs(model, rankings).where("item_id IS NOT NULL")
    return pairs.selectExpr(*PAIR_KEYS, *term_exprs).unpivot(
        PAIR_KEYS, None, "feature", "contribution"
    )


def logit_terms(model: ClickModel, rankings: DataFrame) -> DataFrame:
    """Decompose each recommendation's logit into one row per term, with its `value` and `weight`.

    An attribute has value 1 and the weight of its label, or 0 for both if the attribute is null.
    """
    weights = model.weights
    terms = {name: (name, sql_double(weights[name])) for name in NUMERIC_FEATURES}
    terms |= {name: (f"nvl2({name}, 1, 0)", f"{name}_weight") for name in ATTRIBUTES}
    terms[INTERCEPT] = ("1", sql_double(weights[INTERCEPT]))
    struct_exprs = [
        f"struct('{name}' AS feature, double({value}) AS value, {weight} AS weight)"
        for name, (value, weight) in terms.items()
    ]
    pairs = weights.attach(
        attach_rates(explode_rankings(rankings), model.stats), *ATTRIBUTES
    )
    return (
        pairs.withColumn("prob", sigmoid(col("score")))
        .selectExpr(
            "user_id",
            "rank",
            "item_id",
            "prob",
            f"inline(array({', '.join(struct_exprs)}))",
        )
        .withColumn("contribution", F.abs(col("weight") * col("value")))
    )


def signal_shares(
    model: ClickModel, rankings: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each user's `keep` columns and percent contribution per signal family (sum of 100).

    Cold-start users fall back to their age group's preferences, so those terms count as
    demographic and the personal share is zero. The intercept counts as popularity, once per item.
    """
    magnitudes = _term_sizes(model.weights)
    family_sums = {
        name: " + ".join(magnitudes[term] for term in terms)
        for name, terms in FAMILIES.items()
    }
    fallback_sum = " + ".join(magnitudes[facet.user_feature] for facet in FACETS)
    per_pair = _recommended_pairs(model, rankings).selectExpr(
        "user_id",
        *keep,
        f"if(user_imps > 0, {family_sums['personal']}, 0) AS personal",
        f"{family_sums['demographic']} + if(user_imps > 0, 0, {fallback_sum}) AS demographic",
        f"{family_sums['popularity']} + {sql_double(abs(model.weights[INTERCEPT]))} AS popularity",
    )
    family_totals = [F.sum(family) for family in FAMILIES]
    personal, demographic, _ = (
        rint(try_divide(total, sum(family_totals)) * 100).cast("int")
        for total in family_totals
    )
    shares = zip((personal, demographic, 100 - personal - demographic), NEUTRAL_SHARES)
    share_cols = [share.alias(name) for share, name in shares]
    return per_pair.groupBy("user_id", *keep).agg(*share_cols).fillna(NEUTRAL_SHARES)


def _recommended_pairs(model: ClickModel, rankings: DataFrame) -> DataFrame:
    """Explode rankings into user-item pairs with all features. Empty lists yield one null row."""
    pairs = rankings.selectExpr("*", "inline_outer(ranked)")
    return model.weights.attach(attach_rates(pairs, model.stats), *ATTRIBUTES)


def _term_sizes(weights: Weights) -> dict[str, str]:
    """Map each numeric feature and attribute to a SQL expression for its term's magnitude."""
    numeric_exprs = {name: f"abs({weights.term(name)})" for name in NUMERIC_FEATURES}
    return numeric_exprs | {
        attribute: f"abs({attribute}_weight)" for attribute in ATTRIBUTES
    }
