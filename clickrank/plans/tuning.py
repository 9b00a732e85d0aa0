"""Hyperparameter tuning on validation data, and feature ablation."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from clickrank.config import LIST_LENGTH
from clickrank.functions.scores import log_loss
from clickrank.functions.smoothing import ZERO_CLICK_RULES, Smoothing
from clickrank.operators.attribution import COLLABORATIVE, FAMILIES
from clickrank.operators.auc import roc_auc_by_column
from clickrank.operators.baselines import by_latent_factors
from clickrank.operators.classifier import Variant, fit_click_models
from clickrank.operators.factors import factorize, supports_rank
from clickrank.operators.features import (
    attach_counts,
    build_pair_features,
    build_profiled_pairs,
)
from clickrank.operators.literals import empty_table
from clickrank.operators.metrics import mean_metrics, user_metrics
from clickrank.operators.ranking import rankings_to_lists
from clickrank.operators.splits import split_by_time
from clickrank.operators.weights import with_logits
from clickrank.plans.training import Holdout, train_variants
from clickrank.schemas import PAIR_KEYS, STATISTIC_KEYS
from clickrank.session import run_concurrently
from clickrank.sources.scratch import materialize


def tune_smoothing(
    holdout: Holdout, betas: Sequence[float] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Return the MSE of each p1 rate as a predictor of p2 clicks, per beta and zero-click rule.

    Each send's prediction is its group's rate, or the global rate if the group is missing from p1.
    """
    stats = holdout.statistics(holdout.splits.p1)
    pairs = attach_counts(build_profiled_pairs(holdout.splits.p2, stats), stats)
    # Groups with equal counts have equal rates, so aggregate them before the grid search.
    outcomes = (
        pairs.unpivot(["imps", "clicks"], list(STATISTIC_KEYS), "statistic", "seen")
        .selectExpr("*", "seen.imps AS past_imps", "seen.clicks AS past_clicks")
        .groupBy("statistic", "past_imps", "past_clicks")
        .agg(F.sum("imps").alias("imps"), F.sum("clicks").alias("clicks"))
    )

    def evaluate_smoothing(beta: float, zero_click: str) -> Column:
        rate = Smoothing(beta, zero_click).rate(
            "past_imps", "past_clicks", stats.global_ctr
        )
        rate = coalesce(rate, stats.prior)
        squared_error = (
            col("clicks") * (1 - rate) ** 2 + (col("imps") - col("clicks")) * rate**2
        )
        return struct(
            lit(beta).alias("beta"),
            lit(zero_click).alias("zero_click"),
            (F.sum(squared_error) / F.sum("imps")).alias("mean_squared_error"),
        )

    results = array(
        *[evaluate_smoothing(*params) for params in product(betas, ZERO_CLICK_RULES)]
    )
    errors = outcomes.groupBy("statistic").agg(results.alias("results"))
    return errors.select("statistic", inline("results"))


def tune_regularization(
    holdout: Holdout, c_values: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0)
) -> DataFrame:
    """Return the log loss for each `c`, training on the start of p2 and validating on its end.

    The result is empty if the training set lacks clicked or unclicked sends.
    """
    config = holdout.config
    spark = holdout.splits.log.spark
    stats, p2_splits, vocabulary = run_concurrently(
        spark,
        lambda: holdout.statistics(holdout.splits.p1).with_factors(config.svd_rank),
        lambda: split_by_time(holdout.splits.p2, config),
        lambda: holdout.vocabulary,
    )
    is_validation = col("split") == "test"
    is_clicked = col("clicked") == 1
    pairs = p2_splits.labelled().aggregate(
        PAIR_KEYS,
        count_if(~is_validation).alias("imps"),
        count_if(~is_validation & is_clicked).alias("clicks"),
        count_if(is_validation).alias("held_imps"),
        count_if(is_validation & is_clicked).alias("held_clicks"),
    )
    examples = materialize(build_pair_features(pairs, stats), "examples")
    train_df = examples.where("imps > 0")
    validation_df = examples.where("held_imps > 0")
    variants = [Variant(c) for c in c_values]
    all_weights = fit_click_models(
        train_df, vocabulary, variants, config.max_iterations
    )
    if not all_weights:
        size_fields = "train_rows bigint, validation_rows bigint"
        return empty_table(
            spark, f"c double, {size_fields}, log_loss double, best boolean"
        )

    def evaluate_regularization(c: float, logit_col: str) -> Column:
        loss = log_loss(col(logit_col), col("held_imps"), col("held_clicks"))
        return struct(
            lit(float(c)).alias("c"),
            lit(p2_splits.positions["test"].start).cast("long").alias("train_rows"),
            F.sum("held_imps").alias("validation_rows"),
            (F.sum(loss) / F.sum("held_imps")).alias("log_loss"),
        )

    models = {f"logit_{i}": weights for i, weights in enumerate(all_weights)}
    results = array(*map(evaluate_regularization, c_values, models)).alias("results")
    candidates = (
        with_logits(validation_df, models).agg(results).select(inline("results"))
    )
    return _flag_best_candidate(candidates, col("log_loss"), col("c"))


def tune_svd_rank(
    holdout: Holdout, ranks: Sequence[int] = (5, 10, 20, 40), k: int = LIST_LENGTH
) -> DataFrame:
    """Return p2 recall of the SVD baseline for each rank, reusing a single factorization of p1."""
    p2 = holdout.splits.p2
    matrix, activity, valid_ranks = run_concurrently(
        p2.spark,
        lambda: holdout.click_matrix(holdout.splits.p1),
        lambda: materialize(p2.activity().drop("sent_items"), "activity"),
        lambda: [
            rank for rank in ranks if supports_rank(p2.users, holdout.catalog, rank)
        ],
    )
    factors = factorize(matrix, p2.users, max(valid_ranks, default=0))
    users_with_clicks = activity.where(col("clicks") > 0)

    def evaluate_rank(rank: int) -> DataFrame:
        grid = by_latent_factors(
            matrix, factors.truncated(rank if rank in valid_ranks else 0)
        )
        means = mean_metrics(
            user_metrics(
                rankings_to_lists(grid.top_items(users_with_clicks, k)), activity, k
            )
        )
        return means.select(lit(rank).alias("svd_rank"), "users", "recall")

    results = reduce(
        DataFrame.union,
        run_concurrently(p2.spark, *[partial(evaluate_rank, r) for r in ranks]),
    )
    return _flag_best_candidate(
        results.where(col("users") > 0), -col("recall"), col("svd_rank")
    )


def signal_ablation(holdout: Holdout) -> DataFrame:
    """Retrain the classifier without each feature family in turn and return the test AUCs."""
    families = {"none": (), "collaborative": COLLABORATIVE, **FAMILIES}
    variants = {
        name: Variant(holdout.config.c, dropped) for name, dropped in families.items()
    }
    models = train_variants(holdout, list(variants.values()))
    if not models:
        return empty_table(
            holdout.test.spark, "dropped string, n_inputs int, auc double"
        )

    features = materialize(
        build_pair_features(holdout.test.counts(*PAIR_KEYS), models[0].stats),
        "features",
    )
    pairs = with_logits(
        features, {name: model.weights for name, model in zip(variants, models)}
    )
    input_counts = [
        when(col("dropped") == name, variant.input_count(holdout.vocabulary))
        for name, variant in variants.items()
    ]
    auc_df = roc_auc_by_column(pairs, list(variants), "dropped")
    return auc_df.select("dropped", coalesce(*input_counts).alias("n_inputs"), "auc")


def _flag_best_candidate(candidates: DataFrame, *sort_keys: Column) -> DataFrame:
    """Add a `best` column that is true only for the first row in ascending `sort_keys` order."""
    entry = struct(struct(*sort_keys), struct(*candidates.columns).alias("candidate"))
    ordered = candidates.agg(
        sort_array(collect_list(entry))["candidate"].alias("ordered")
    )
    return ordered.select(posexplode("ordered")).selectExpr("col.*", "pos = 0 AS best")
