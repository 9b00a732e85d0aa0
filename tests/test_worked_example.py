"""Test CTRs, scores and recommendations against hand-computed values for a twelve-send history."""

from dataclasses import replace

import pytest

from clickrank import schemas
from clickrank.functions.smoothing import Smoothing
from clickrank.operators.attribution import signal_shares
from clickrank.operators.encoding import Catalog
from clickrank.operators.factors import factorize
from clickrank.operators.features import build_pair_features
from clickrank.operators.log import SendLog
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.scoring import ClickModel
from clickrank.operators.similarity import to_symmetric_item_pairs
from clickrank.operators.statistics import fit_statistics, stack_rate_tables
from clickrank.operators.weights import Weights, with_logits
from clickrank.plans.dashboard import customer_view, live_hit_rates
from clickrank.plans.evaluation import holdout_metrics
from clickrank.sources.model_store import load_model, load_statistics, save_model
from tests.comparison import assert_rows, rows_of
from tests.datasets import START_TIME, make_dataframe

# u3 is warm but never clicked, u4 is cold, u5 is cold in an unseen age group, and i5 is new.
USERS = [
    ("u1", "20-29"),
    ("u2", "20-29"),
    ("u3", "30-39"),
    ("u4", "20-29"),
    ("u5", "40-49"),
]
ITEMS = [
    ("007", "Garden", "low"),
    ("i2", "Garden", "high"),
    ("i3", "Kitchen", "low"),
    ("i4", "Kitchen", "high"),
    ("i5", "Cycling", "middle"),
]
HISTORY_SENDS = (
    "u1 007 1, u1 007 1, u1 i2 1, u1 i3 0, u2 007 1, u2 i3 1,"
    "u2 i4 0, u3 i2 0, u3 i2 0, u3 007 0, u2 i2 0, u1 i4 0"
)
TEST_SENDS = "u1 i3 1, u1 007 1, u2 i4 0, u3 i5 1, u4 007 1, u4 i4 0, u5 i2 0"
WEIGHTS = {
    "intercept": -3.0,
    "user_ctr": 1.0,
    "user_imps": -0.01,
    "item_ctr": 2.0,
    "item_imps": 0.01,
    "user_cat_ctr": 1.0,
    "user_price_ctr": 1.0,
    "age_cat_ctr": 0.5,
    "age_price_ctr": 0.5,
    "svd_score": 0.2,
    "cf_score": 0.1,
}
PRIOR = 5 / 12


@pytest.fixture(scope="module")
def logs(spark):
    dimensions = make_dataframe(spark, schemas.USERS_SCHEMA, USERS), make_dataframe(
        spark, schemas.ITEMS_SCHEMA, ITEMS
    )

    def parse_log(text: str) -> SendLog:
        sends = [
            (u, i, int(clicked), START_TIME)
            for u, i, clicked in map(str.split, text.split(","))
        ]
        return SendLog(make_dataframe(spark, schemas.SENDS_SCHEMA, sends), *dimensions)

    return parse_log(HISTORY_SENDS), parse_log(TEST_SENDS)


@pytest.fixture(scope="module")
def stats(logs):
    return fit_statistics(logs[0], Catalog.of(logs[0].items)).with_factors(rank=1)


@pytest.fixture(scope="module")
def model(spark, stats):
    return ClickModel(
        stats,
        Weights(make_dataframe(spark, schemas.WEIGHTS_SCHEMA, list(WEIGHTS.items()))),
    )


@pytest.fixture(scope="module")
def every_pair(spark):
    pairs = [(user[0], item[0]) for user in USERS for item in ITEMS]
    return make_dataframe(spark, "user_id string, item_id string", pairs)


@pytest.fixture(scope="module")
def features(stats, every_pair):
    return {
        (row.user_id, row.item_id): row
        for row in build_pair_features(every_pair, stats).collect()
    }


@pytest.mark.parametrize("zero_click", ["prior", "smooth"])
def test_smoothed_rates(stats, zero_click):
    tables = replace(stats, smoothing=Smoothing(zero_click=zero_click)).rate_tables()
    rates = {row[:3]: row[-1] for row in rows_of(stack_rate_tables(tables))}
    clicked_rates = {
        ("user", "u1", ""): 61 / 120,
        ("item", "007", ""): 61 / 108,
        ("user_category", "u1", "Garden"): 61 / 96,
        ("user_price", "u2", "low"): 7 / 12,
        ("age_category", "20-29", "Kitchen"): 37 / 108,
    }
    zero_click_rates = {
        ("user", "u3", ""): 25 / 96,
        ("item", "i4", ""): 25 / 84,
        ("age_price", "30-39", "low"): 25 / 72,
    }
    expected = clicked_rates | (
        zero_click_rates
        if zero_click == "smooth"
        else dict.fromkeys(zero_click_rates, PRIOR)
    )
    assert {key: rates[key] for key in expected} == pytest.approx(expected)


def test_affinity_backs_off_from_user_to_age_group_to_global(features):
    assert features["u1", "i3"].user_cat_ctr == pytest.approx(PRIOR)
    assert features["u1", "i3"].age_cat_ctr == pytest.approx(37 / 108)
    assert features["u4", "007"].user_cat_ctr == pytest.approx(73 / 120)
    assert features["u5", "007"].user_cat_ctr == pytest.approx(PRIOR)


def test_similarity_counts_repeated_clicks(stats):
    pairs = to_symmetric_item_pairs(stats.similarity, stats.catalog).select(
        "item_id", "other_id", "sim"
    )
    upper_triangle = [("007", "i2", 0.894427), ("007", "i3", 0.447214)]
    diagonal = [(item, item, 1.0) for item in ("007", "i2", "i3")]
    assert_rows(
        pairs,
        upper_triangle + [(b, a, sim) for a, b, sim in upper_triangle] + diagonal,
        1e-6,
    )


@pytest.mark.parametrize(
    ("user", "cf_scores", "svd_scores"),
    [
        ("u1", [2.894427, 2.788854, 0.894427, 0, 0], [2, 0.8, 0.4, 0, 0]),
        ("u2", [1.447214, 0.894427, 1.447214, 0, 0], [1, 0.4, 0.2, 0, 0]),
        ("u3", [0] * 5, [0] * 5),
    ],
)
def test_collaborative_scores(features, user, cf_scores, svd_scores):
    rows = [features[user, item[0]] for item in ITEMS]
    assert [row.cf_score for row in rows] == pytest.approx(cf_scores, abs=1e-6)
    assert [row.svd_score for row in rows] == pytest.approx(svd_scores, abs=1e-9)


@pytest.mark.parametrize(("rank", "sigma"), [(1, [6**0.5]), (4, [6**0.5, 1]), (5, [])])
def test_components_are_limited_by_matrix_rank_and_shape(stats, rank, sigma):
    assert factorize(
        stats.matrix, stats.profiles, rank
    ).significant().sigma == pytest.approx(sigma)


def test_top_k_recommendations_match_after_save_and_load(spark, model, tmp_path):
    expected = [
        ("u1", 1, "i3", -0.068725),
        ("u1", 2, "i5", -0.458333),
        ("u2", 1, "i2", -0.359063),
        ("u2", 2, "i5", -0.502963),
        ("u3", 1, "007", -0.193704),
        ("u3", 2, "i3", -0.462381),
        ("u4", 1, "007", 0.411296),
        ("u4", 2, "i3", -0.255992),
        ("u5", 1, "007", -0.163704),
        ("u5", 2, "i3", -0.432381),
    ]
    save_model(model, str(tmp_path))
    rebuilt_model = ClickModel(load_statistics(spark, str(tmp_path)), model.weights)
    for variant in model, load_model(spark, str(tmp_path)), rebuilt_model:
        ranks = explode_rankings(variant.recommend(variant.users, k=2))
        assert_rows(ranks.select("user_id", "rank", "item_id", "score"), expected, 1e-6)


def test_pair_scores_equal_weighted_sum_of_features(model, every_pair):
    expected_df = with_logits(
        build_pair_features(every_pair, model.stats), {"logit": model.weights}
    )
    assert_rows(
        model.score_pairs(every_pair), expected_df.select("user_id", "item_id", "logit")
    )


def test_svd_weight_requires_latent_factors(model, every_pair):
    stats_without_factors = replace(model.stats, factors=None)
    with pytest.raises(ValueError, match="svd_score"):
        ClickModel(stats_without_factors, model.weights).score_pairs(every_pair)
    model_with_factors = ClickModel.of(stats_without_factors, model.weights, svd_rank=1)
    assert_rows(
        model_with_factors.score_pairs(every_pair), model.score_pairs(every_pair)
    )


def test_signal_shares(model):
    shares = signal_shares(model, model.recommend_with_profiles(model.users, k=2))
    warm_shares = [("u1", 26, 8, 66), ("u2", 25, 8, 67), ("u3", 22, 7, 71)]
    assert_rows(shares, [*warm_shares, ("u4", 0, 29, 71), ("u5", 0, 24, 76)])


def test_zero_weights_give_neutral_shares(spark, stats):
    model = ClickModel(
        stats, Weights(make_dataframe(spark, schemas.WEIGHTS_SCHEMA, []))
    )
    shares = signal_shares(model, model.recommend_with_profiles(model.users))
    assert_rows(shares, [(user, 0, 50, 50) for user, _ in USERS])


def test_holdout_metrics(model, logs):
    expected = [
        ("catalog", "recall", 0.3, 5),
        ("catalog", "ndcg", 0.322629, 5),
        ("impressions", "recall", 0.6, 5),
        ("impressions", "ndcg", 0.6, 5),
        ("impressions", "auc", 1.0, 5),
    ]
    assert_rows(holdout_metrics(model, logs[1], k=2), expected, 1e-6)


def test_hit_rates(model, logs):
    rates = live_hit_rates(model, logs[1], k=2, baselines={"warm": 10.0, "cold": 25.0})
    assert_rows(
        rates.select("clickers_only", "segment", "users", "hits", "lift"),
        [
            (False, "warm", 3, 1, 10 / 3),
            (False, "cold", 2, 1, 2.0),
            (True, "warm", 2, 1, 5.0),
            (True, "cold", 1, 1, 4.0),
        ],
    )


def test_previously_clicked_item_has_null_rank(model, logs):
    ranks = model.catalog_rank(logs[1].clicks().valid())
    assert_rows(
        ranks, [("u1", "i3", 1), ("u1", "007", None), ("u3", "i5", 4), ("u4", "007", 1)]
    )


def test_customer_view_filters_by_user_ids(model, logs):
    view = customer_view(model, logs[1], user_ids=["u1", "nobody"], k=2)
    assert_rows(view, [("u1", "20-29", "warm", 5, 3, 60.0, "i3 i5", 26, 8, 66, 2, 1)])
