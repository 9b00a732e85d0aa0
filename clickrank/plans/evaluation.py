"""Holdout evaluation using two strategies.

"catalog" evaluates recommendations drawn from all items, most of which users were never sent and
so could not click. "impressions" ranks only the ads that were sent, avoiding that exposure bias.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit

from clickrank.config import DEFAULTS, LIST_LENGTH, ModelConfig
from clickrank.operators import baselines
from clickrank.operators.auc import binned_roc_auc, roc_auc
from clickrank.operators.cohorts import SEGMENTS, segment
from clickrank.operators.diagnostics import coverage
from clickrank.operators.encoding import Catalog
from clickrank.operators.log import SendLog
from clickrank.operators.metrics import (
    click_totals,
    with_list_metrics,
    with_ranking_metrics,
    mean_metrics,
    mean_metrics_by_segment,
)
from clickrank.operators.ranking import collect_top_sends, collect_rankings
from clickrank.operators.scoring import ClickModel
from clickrank.operators.splits import rolling_splits
from clickrank.operators.statistics import Statistics
from clickrank.plans.training import Fold, Holdout, fit_folds, train
from clickrank.schemas import PAIR_KEYS
from clickrank.session import run_concurrently
from clickrank.sources.scratch import materialize

METRICS_SCHEMA = "strategy string, metric string, value double, users bigint"
HEADLINE_METRICS = ("recall", "ndcg", "auc")
PAIR_CLICK_EXPRS = (
    "aggregate(pairs.clicks, 0L, (so_far, n) -> so_far + n) AS clicks",
    "filter(pairs, pair -> pair.clicks > 0).item_id AS clicked_items",
)
COMPARISON_MODELS = (
    ("catalog", "hybrid"),
    ("catalog", "popularity"),
    ("catalog", "svd"),
    ("impressions", "hybrid"),
    ("impressions", "popularity"),
)


def evaluate_catalog(
    model: ClickModel, test: SendLog, k: int = LIST_LENGTH
) -> DataFrame:
    """Return mean recall and NDCG of the recommendations for all, warm and cold test users."""
    user_metrics = with_ranking_metrics(
        model.recommend_with_profiles(test.activity(), k), k
    )
    return mean_metrics_by_segment(
        user_metrics.withColumn("segment", segment(col("user_imps")))
    )


def evaluate_impressions(
    model: ClickModel, test: SendLog, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank each user's sends and return one row: user count, mean recall and NDCG, pooled AUC."""
    return _impression_metrics(_score_test_pairs(model, test), k)


def estimate_auc_by_segment(model: ClickModel, test: SendLog) -> DataFrame:
    """Return exact class counts and AUC (within 0.001) for sends to all, warm and cold users."""
    pairs = model.score_pairs(test.counts(*PAIR_KEYS), "user_imps")
    segments = explode(array(lit("all"), segment(col("user_imps"))))
    return binned_roc_auc(
        pairs.withColumn("segment", segments), "segment", ["all", *SEGMENTS]
    )


def holdout_metrics(
    model: ClickModel,
    test: SendLog,
    rankings: DataFrame | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the five metrics across both strategies, one per row, reusing `rankings` if given."""
    pairs = _score_test_pairs(model, test)
    users = pairs.groupBy("user_id").agg(*click_totals())
    user_rankings = (
        model.recommend(users, k)
        if rankings is None
        else _with_rankings(users, rankings)
    )
    results = {
        "catalog": mean_metrics(with_ranking_metrics(user_rankings, k)),
        "impressions": _impression_metrics(pairs, k),
    }
    metric_dfs = [
        result.unpivot("users", None, "metric", "value").select(
            lit(strategy).alias("strategy"), "metric", "value", "users"
        )
        for strategy, result in results.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def compare_baselines(holdout: Holdout, k: int = LIST_LENGTH) -> DataFrame:
    """Compare mean recall and NDCG of the trained model and the baselines on the same test users.

    All metrics are null if no model can be trained.
    """
    model, pairs = run_concurrently(
        holdout.test.spark,
        lambda: train(holdout),
        lambda: materialize(holdout.test.counts(*PAIR_KEYS), "pairs"),
    )
    users = pairs.groupBy("user_id").agg(*click_totals())
    if model is None:
        null_metrics = users.selectExpr(
            "count(*) AS users", "double(NULL) AS recall", "double(NULL) AS ndcg"
        )
        means = dict.fromkeys(COMPARISON_MODELS, null_metrics)
    else:
        popularity = baselines.popularity_ranking(
            holdout.catalog.items, model.stats.item_counts
        )
        rankings = (
            model.recommend(users, k),
            *_baseline_rankings(model.stats, popularity, users, k),
            _rank_sends(model.score_pairs(pairs), k),
            _rank_sends(baselines.with_popularity(pairs, popularity), k),
        )
        means = {
            name: mean_metrics(with_ranking_metrics(df, k))
            for name, df in zip(COMPARISON_MODELS, rankings)
        }
    metric_dfs = [
        df.select(lit(strategy).alias("strategy"), lit(name).alias("model"), "*")
        for (strategy, name), df in means.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def catalog_coverage(holdout: Holdout, k: int = LIST_LENGTH) -> DataFrame:
    """Compute `coverage` over the test users for the trained model, if any, and both baselines."""
    model = train(holdout)
    stats = (
        model.stats
        if model
        else holdout.statistics().with_factors(holdout.config.svd_rank)
    )
    users = materialize(holdout.test.audience(), "audience")
    popularity = baselines.popularity_ranking(holdout.catalog.items, stats.item_counts)
    popular, latent = _baseline_rankings(stats, popularity, users, k)
    hybrid = model.recommend(users, k) if model else latent.limit(0)
    coverage_dfs = [
        coverage(rankings, stats.catalog).select(lit(name).alias("model"), "*")
        for name, rankings in {
            "hybrid": hybrid,
            "popularity": popular,
            "svd": latent,
        }.items()
    ]
    return reduce(DataFrame.union, coverage_dfs)


def headline_metrics(
    model: ClickModel | None, holdout: Holdout, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with split sizes, test user count, catalog recall and NDCG, and pooled AUC.

    The three metrics are null if there is no model or the history is empty.
    """
    return headline_metrics_per_model([model], holdout, k)[0]


def headline_metrics_per_model(
    models: Sequence[ClickModel | None], holdout: Holdout, k: int = LIST_LENGTH
) -> list[DataFrame]:
    """Compute `headline_metrics` for each model, in a single pass if they share statistics."""
    test_range = holdout.splits.positions["test"]
    valid_models = {
        i: model
        for i, model in enumerate(models)
        if model is not None and test_range.start
    }
    user_metrics = dict(
        zip(
            valid_models,
            _evaluate_users_per_model(list(valid_models.values()), holdout.test, k),
        )
    )

    def aggregate_metrics(i: int) -> DataFrame:
        if i not in user_metrics:
            null_exprs = [f"double(NULL) AS {name}" for name in HEADLINE_METRICS]
            return holdout.test.audience().selectExpr("count(*) AS users", *null_exprs)
        auc = roc_auc(user_metrics[i].select(inline("pairs"))).select("auc").scalar()
        return mean_metrics(user_metrics[i]).withColumn("auc", auc)

    size_exprs = (
        f"{test_range.start}L AS history_rows",
        f"{len(test_range)}L AS test_rows",
    )
    return [
        aggregate_metrics(i).selectExpr(*size_exprs, "*") for i in range(len(models))
    ]


def rolling_backtest(
    log: SendLog,
    starts: Sequence[int] = (60, 70, 80, 90),
    step: int = 10,
    config: ModelConfig = DEFAULTS,
) -> DataFrame:
    """For each start, train on that percentage of the log and evaluate on the next `step` percent.

    The folds share the split boundary search, the catalog and a single aggregation pass over all
    periods. Each fold is fitted only on its own history.
    """
    fractions = [(start / 100, (start + step) / 100) for start in starts]
    all_splits, catalog = run_concurrently(
        log.spark,
        lambda: rolling_splits(log, fractions, config.p1_share),
        lambda: Catalog.of(log.items),
    )

    def evaluate_fold(start: int, holdout: Holdout, fold: Fold) -> DataFrame:
        splits = holdout.splits
        test_range = holdout.splits.positions["test"]
        test_from = lit(splits.cuts[test_range.start].ts if test_range else None).cast(
            "timestamp_ntz"
        )
        return headline_metrics(
            train(holdout, fold) if test_range else None, holdout
        ).select(
            lit(start).alias("history_pct"),
            "history_rows",
            "test_rows",
            test_from.alias("test_from"),
            "users",
            *HEADLINE_METRICS,
        )

    holdouts = [Holdout(splits, catalog, config) for splits in all_splits]
    tasks = [
        partial(evaluate_fold, *args)
        for args in zip(starts, holdouts, fit_folds(holdouts))
    ]
    return reduce(DataFrame.union, run_concurrently(log.spark, *tasks))


def _baseline_rankings(
    stats: Statistics, popularity: DataFrame, users: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the users' catalog rankings from the popularity and latent-factor baselines."""
    popular = baselines.most_popular(
        popularity, stats.catalog.with_ids(stats.matrix.cells()), users, k
    )
    latent = baselines.by_latent_factors(stats.matrix, stats.factors)
    return _with_rankings(users, collect_rankings(popular)), latent.top_items(users, k)


def _score_test_pairs(model: ClickModel, test: SendLog) -> DataFrame:
    """Score and materialize the test pairs so that all test metrics share one scan of the log."""
    return materialize(model.score_pairs(test.counts(*PAIR_KEYS)), "scores")


def _evaluate_users_per_model(
    models: Sequence[ClickModel], test: SendLog, k: int
) -> list[DataFrame]:
    """Return `_evaluate_users` results per model, in one pass if they can share an item broadcast."""
    if not models or not all(
        m.stats is models[0].stats and m.grid.fits_broadcast for m in models
    ):
        return run_concurrently(
            test.spark, *[partial(_evaluate_users, m, test, k) for m in models]
        )
    users = models[0].side_by_side(
        [m.weights for m in models[1:]], test.counts(*PAIR_KEYS), k
    )
    users = users.selectExpr("*", *PAIR_CLICK_EXPRS)
    model_indices = range(len(models))
    for i in model_indices:
        users = with_list_metrics(users.withColumn("items", col(f"items_{i}")), k)
        users = users.withColumnsRenamed({"recall": f"recall_{i}", "ndcg": f"ndcg_{i}"})
    result_cols = [
        f"{name}_{i}" for i in model_indices for name in ("recall", "ndcg", "scores")
    ]
    results = materialize(
        users.select("pairs.imps", "pairs.clicks", *result_cols), "scores"
    )
    return [
        results.withColumnRenamed(f"scores_{i}", "score").selectExpr(
            f"recall_{i} AS recall",
            f"ndcg_{i} AS ndcg",
            "arrays_zip(score, imps, clicks) AS pairs",
        )
        for i in model_indices
    ]


def _evaluate_users(model: ClickModel, test: SendLog, k: int) -> DataFrame:
    """Return the catalog `recall` and `ndcg` and the scored `pairs` for each test user."""
    users = model.score_and_recommend(test.counts(*PAIR_KEYS), k).selectExpr(
        "ranked",
        *PAIR_CLICK_EXPRS,
        "arrays_zip(pairs.score, pairs.imps, pairs.clicks) AS pairs",
    )
    return materialize(
        with_ranking_metrics(users, k).select("recall", "ndcg", "pairs"), "scores"
    )


def _with_rankings(users: DataFrame, rankings: DataFrame) -> DataFrame:
    return users.join(rankings, "user_id", "left")


def _rank_sends(scored_pairs: DataFrame, k: int) -> DataFrame:
    return scored_pairs.groupBy("user_id").agg(
        collect_top_sends(k).alias("ranked"), *click_totals()
    )


def _impression_metrics(scored_pairs: DataFrame, k: int) -> DataFrame:
    means = mean_metrics(with_ranking_metrics(_rank_sends(scored_pairs, k), k))
    return means.withColumn("auc", roc_auc(scored_pairs).select("auc").scalar())
