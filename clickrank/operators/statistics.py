"""First training stage: compute user, item and age group statistics from historical sends.

The log is aggregated once into one profile row per user. All rate tables and both collaborative
filtering models are derived from these profiles. Profiles are additive across time slices, which
lets `revision` apply new sends incrementally without rereading older ones.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from clickrank.config import DEFAULTS
from clickrank.functions.scores import total
from clickrank.functions.smoothing import Smoothing
from clickrank.operators.encoding import Catalog
from clickrank.operators.factors import Factors, factorize
from clickrank.operators.joins import join_per_user, join_small_table
from clickrank.operators.log import SendLog
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.profiles import ITEM_FIELDS, Profiles, build_profiles
from clickrank.operators.rates import compute_global_ctr, with_smoothed_rate
from clickrank.operators.similarity import cosine_similarity
from clickrank.schemas import FACETS, STATISTIC_KEYS
from clickrank.session import run_concurrently
from clickrank.sources.scratch import materialize


@dataclass(frozen=True)
class Statistics:
    """Counts and collaborative filtering models fitted on one set of historical sends.

    Attributes:
        profiles: One row per registered user, as produced by `build_profiles`.
        catalog: The item catalog, with `item_imps` and `item_clicks`.
        ages: One row per age_bucket with history, with its `user_tastes` summed as `age_tastes`.
        global_ctr: The overall click-through rate (CTR), or None if the history is empty.
        smoothing: The smoothing applied when computing rates from counts.
        similarity: The triangular matrix from `cosine_similarity`, or None if omitted.
        factors: The latent factors, or None until `with_factors` computes them.
        svd_rank: The requested number of factors; a small history may yield fewer.
    """

    profiles: DataFrame
    catalog: Catalog
    ages: DataFrame
    global_ctr: float | None
    smoothing: Smoothing
    similarity: DataFrame | None
    factors: Factors | None = None
    svd_rank: int = 0

    @property
    def matrix(self) -> ClickMatrix:
        return ClickMatrix(self.catalog, self.profiles.select("user_id", "clicked"))

    @property
    def user_counts(self) -> DataFrame:
        """`imps` and `clicks` for each registered user."""
        return self.profiles.selectExpr(
            "user_id", "user_imps AS imps", "user_clicks AS clicks"
        )

    @property
    def item_counts(self) -> DataFrame:
        """`imps` and `clicks` for each catalog item."""
        items = self.catalog.items
        return items.selectExpr("item_id", "item_imps AS imps", "item_clicks AS clicks")

    @property
    def prior(self) -> Column:
        """The global CTR as a literal column, used as the fallback rate for unseen keys."""
        return lit(self.global_ctr).cast("double")

    def rate_sql(self, prefix: str) -> str:
        """Return SQL for the smoothed CTR computed from `<prefix>imps` and `<prefix>clicks`."""
        return self.smoothing.rate_sql(
            f"{prefix}imps", f"{prefix}clicks", self.global_ctr
        )

    def if_fitted(self, df: DataFrame) -> DataFrame:
        """Return `df`, or an empty DataFrame if the history is empty and rates are undefined."""
        return df.limit(0) if self.global_ctr is None else df

    def with_profiles(self, df: DataFrame) -> DataFrame:
        """Join user profiles and age group preferences to `df`, dropping unknown users."""
        joined_df = join_per_user(df, self.profiles, "inner")
        return join_small_table(joined_df, self.ages, "age_bucket", "left")

    def rates_only(self) -> "Statistics":
        """Return a copy without the collaborative filtering models, to avoid computing them."""
        return replace(self, similarity=None, factors=None, svd_rank=0)

    def with_stored_similarity(self) -> "Statistics":
        """Materialize the similarities for jobs that read them more than once."""
        return replace(self, similarity=materialize(self.similarity, "similarity"))

    def with_factors(self, rank: int = DEFAULTS.svd_rank) -> "Statistics":
        """Add latent factors, reusing the dot products from the similarity computation."""
        materialized = self.with_stored_similarity()
        factors = factorize(
            self.matrix, self.profiles, rank, products=materialized.similarity
        )
        return replace(materialized, factors=factors, svd_rank=rank)

    def rate_tables(self) -> dict[str, DataFrame]:
        """Return the "global" row and the six `STATISTIC_KEYS` tables with imps, clicks and ctr."""
        counts = {"user": self.user_counts, "item": self.item_counts}
        for facet in FACETS:
            labels = self.catalog.labels(facet)
            counts[facet.user_statistic] = _explode_label_counts(
                self.profiles, "user_tastes", labels
            )
            counts[facet.age_statistic] = _explode_label_counts(
                self.ages, "age_tastes", labels
            )
        global_counts = self.item_counts.agg(total("imps"), total("clicks"))
        tables = {
            "global": global_counts.where("imps > 0").withColumn("ctr", self.prior)
        }
        for name, keys in STATISTIC_KEYS.items():
            group_counts = (
                counts[name].select(*keys, "imps", "clicks").where("imps > 0")
            )
            tables[name] = with_smoothed_rate(
                group_counts, self.global_ctr, self.smoothing
            )
        return tables


def fit_statistics(
    history: SendLog, catalog: Catalog, smoothing: Smoothing = DEFAULTS.smoothing
) -> Statistics:
    """Fit the statistics, without latent factors, on all valid rows of `history`."""
    return fit_periods(history, catalog, {"all": lit(True)}, smoothing)["all"]


def fit_periods(
    log: SendLog, catalog: Catalog, periods: Mapping[str, Column], smoothing: Smoothing
) -> dict[str, Statistics]:
    """Fit statistics for multiple, possibly overlapping, periods in one pass."""
    profiles = build_profiles(log, catalog, periods)
    jobs = [
        partial(_aggregate_profiles, period_profiles, catalog, smoothing)
        for period_profiles in profiles.values()
    ]
    return dict(zip(profiles, run_concurrently(log.spark, *jobs)))


def stack_rate_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the `rate_tables` output into one table keyed by `statistic`, `subject` and `label`."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        subject, label = [*map(col, STATISTIC_KEYS.get(name, ())), lit(""), lit("")][:2]
        keys = (
            lit(name).alias("statistic"),
            subject.alias("subject"),
            label.alias("label"),
        )
        return df.select(*keys, "imps", "clicks", "ctr")

    return reduce(
        DataFrame.unionByName, [align_schema(name, df) for name, df in tables.items()]
    )


def age_tastes(profiles: DataFrame) -> DataFrame:
    """Sum the per-label counts in `user_tastes` into `age_tastes` per age_bucket with history."""
    return (
        profiles.dropna(subset="age_bucket")
        .selectExpr("age_bucket", "explode(user_tastes) AS (code, counts)")
        .groupBy("age_bucket", "code")
        .agg(
            expr(
                "struct(sum(counts.imps) AS imps, sum(counts.clicks) AS clicks) AS counts"
            )
        )
        .groupBy("age_bucket")
        .agg(expr("map_from_entries(collect_list(struct(code, counts))) AS age_tastes"))
    )


def _aggregate_profiles(
    period: Profiles, catalog: Catalog, smoothing: Smoothing
) -> Statistics:
    """Aggregate profiles across users.

    The aggregates are materialized so that their actual size determines the join strategy.
    """
    profiles, items = period.users, catalog.items.join(period.items, "slot", "left")
    items, age_groups, global_ctr = run_concurrently(
        profiles.sparkSession,
        lambda: materialize(items.fillna(0, list(ITEM_FIELDS)), "items"),
        lambda: materialize(age_tastes(profiles), "ages"),
        lambda: compute_global_ctr(
            profiles.selectExpr("user_imps AS imps", "user_clicks AS clicks")
        ),
    )
    norms = items.select("slot", "squared_norm")
    similarity = cosine_similarity(ClickMatrix(catalog, profiles), squared_norms=norms)
    catalog_with_counts = Catalog(items.drop("squared_norm"), catalog.size)
    return Statistics(
        profiles, catalog_with_counts, age_groups, global_ctr, smoothing, similarity
    )


def _explode_label_counts(
    df: DataFrame, map_column: str, labels: DataFrame
) -> DataFrame:
    """Explode `map_column` into one row per input row and label, with `imps` and `clicks`."""
    exploded_df = df.selectExpr("*", f"explode({map_column}) AS (code, counts)")
    return join_small_table(exploded_df, labels, "code", "inner").select(
        "*", "counts.*"
    )
