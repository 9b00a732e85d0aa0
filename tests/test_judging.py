"""Scoring each user's test sends and ranking the catalog for that user in a single pass."""

import pytest
from pyspark.sql.functions import inline

from clickrank.config import Limit
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.scoring import ClickModel
from clickrank.operators.statistics import Statistics
from clickrank.plans import evaluation
from clickrank.plans.retraining import promote_best_model
from clickrank.plans.training import Holdout, train
from clickrank.schemas import PAIR_KEYS
from tests.comparison import assert_rows


@pytest.fixture(scope="module")
def holdout(odd):
    return Holdout.of(odd.log())


@pytest.mark.parametrize("cells", [20 * 20, Limit.DENSE_CELLS.default])
def test_score_and_recommend_matches_separate_calls(odd, holdout, override, cells):
    override(Limit.DENSE_CELLS, cells)
    model = holdout.model_with(odd.weights())
    pairs_df = holdout.test.counts(*PAIR_KEYS)
    combined_df = model.score_and_recommend(pairs_df)
    assert_rows(
        combined_df.select("user_id", inline("pairs")), model.score_pairs(pairs_df)
    )
    assert_rows(
        explode_rankings(combined_df.drop("pairs")),
        explode_rankings(model.recommend(holdout.test.audience())),
    )


def test_headline_metrics_join_profiles_once(odd, holdout, monkeypatch):
    model = holdout.model_with(odd.weights())
    reference = evaluation.holdout_metrics(model, holdout.test).collect()
    reference = {(row.strategy, row.metric): row.value for row in reference}
    calls = []
    original_join = Statistics.with_profiles
    monkeypatch.setattr(
        Statistics,
        "with_profiles",
        lambda *args: calls.append(1) or original_join(*args),
    )
    metrics_df = evaluation.headline_metrics(model, holdout).select(
        "recall", "ndcg", "auc"
    )
    expected = (
        reference["catalog", "recall"],
        reference["catalog", "ndcg"],
        reference["impressions", "auc"],
    )
    assert_rows(metrics_df, [expected])
    assert len(calls) == 1


@pytest.mark.parametrize("k", [3, 1000])
def test_side_by_side_scores_and_rankings_match_individual_models(odd, holdout, k):
    trained_model = train(holdout)
    pairs_df = holdout.test.counts(*PAIR_KEYS)
    models = [ClickModel(trained_model.stats, odd.weights()), trained_model]
    combined_df = models[0].side_by_side([trained_model.weights], pairs_df, k)
    for n, model in enumerate(models):
        scores_df = combined_df.selectExpr(
            "user_id", f"inline(arrays_zip(pairs.item_id, scores_{n}))"
        )
        assert_rows(scores_df, model.score_pairs(pairs_df).select(*PAIR_KEYS, "score"))
        expected_df = model.recommend(holdout.test.audience(), k).select(
            "user_id", "ranked.item_id"
        )
        assert dict(combined_df.select("user_id", f"items_{n}").collect()) == dict(
            expected_df.collect()
        )


def test_promotion_shares_one_test_profile_join_between_models(
    odd, tmp_path, monkeypatch
):
    profile_df_ids = []
    original_join = Statistics.with_profiles

    def spy_with_profiles(stats, df):
        profile_df_ids.append(id(stats.profiles))
        return original_join(stats, df)

    monkeypatch.setattr(Statistics, "with_profiles", spy_with_profiles)
    comparison_df = promote_best_model(odd.log(), odd.weights(), str(tmp_path))
    assert comparison_df.dropna().count() == 2
    assert len(profile_df_ids) == len(set(profile_df_ids)) == 2
