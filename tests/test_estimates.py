"""Check that approximate queries stay within their error bounds of the exact results."""

import numpy as np
import pytest

from clickrank import schemas
from clickrank.operators.encoding import Catalog
from clickrank.operators.log import SendLog
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.shortlist import recommend_from_shortlist
from clickrank.operators.similarity import sampled_similarity
from clickrank.queries import collaborative, periods, quality, rates, recommendations
from clickrank.queries.recommendations_sql import RECOMMEND_TOP_K
from clickrank.queries.shared import build_serving_model
from clickrank.queries.shared_sql import SERVING, VALID
from tests import brute_force as slow
from tests.comparison import assert_rows, rows_of, run_sql
from tests.datasets import START_TIME, make_dataframe


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_within_error_bound(spark, data_dir):
    aggregates = "count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (clicked = 1)"
    exact_sql = f"""{VALID}
        SELECT 'item', item_id, {aggregates} FROM valid GROUP BY item_id UNION ALL
        SELECT 'category', category, {aggregates} FROM valid WHERE category NOTNULL GROUP BY category
        UNION ALL SELECT 'all', '', {aggregates} FROM valid"""
    approx_rows = rows_of(rates.approx_item_reach(spark, data_dir))
    exact_rows = rows_of(run_sql(exact_sql, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    approx, exact = (
        np.array([row[3:] for row in rows]) for rows in (approx_rows, exact_rows)
    )
    assert np.all(np.abs(approx - exact) <= 0.05 * exact)


def test_approx_split_cutoffs_are_within_error_bound(spark, data_dir):
    timestamps = np.array(slow.DenseData(data_dir).times)
    cutoffs = rows_of(periods.approx_split_cutoffs(spark, data_dir))
    assert [row[0] for row in cutoffs] == ["p2", "test"]
    for (_, starts_at, n_valid), quantile in zip(cutoffs, (0.81, 0.9)):
        assert n_valid == len(timestamps) and starts_at in timestamps
        assert (timestamps < starts_at).mean() <= quantile + 0.001
        assert (timestamps <= starts_at).mean() >= quantile - 0.001


def test_approx_auc_by_segment_is_within_error_bound(spark, odd_dir):
    query = f"{SERVING} SELECT * FROM scored_sends JOIN audience USING (user_id)"
    sends = run_sql(query, odd_dir).to_pandas()
    expected = []
    for segment, rows in [("all", sends), *sends.groupby("segment")]:
        labels = rows.clicked.to_numpy()
        auc = slow.auc(rows.logit.to_numpy(), labels)
        expected.append((segment, labels.sum(), len(labels) - labels.sum(), auc))
    assert_rows(quality.approx_roc_auc(spark, odd_dir), expected, 0.001)


def assert_similar_pairs_found(approx_df, item_ids, clicks: np.ndarray) -> np.ndarray:
    """Check recall and accuracy of the similarity estimates and return their relative errors."""
    exact = np.triu(slow.cosine_similarities(clicks), 1)
    approx = {
        (item_ids.index(a), item_ids.index(b)): sim for a, b, sim in rows_of(approx_df)
    }
    errors = np.array([abs(sim / exact[pair] - 1) for pair, sim in approx.items()])
    assert all(0.1 <= sim <= 1 for sim in approx.values())
    assert np.mean([pair in approx for pair in zip(*np.nonzero(exact >= 0.15))]) >= 0.99
    assert np.mean(errors <= 0.3) >= 0.99
    return errors


def test_similarity_of_rarely_clicked_items_is_exact(spark, odd_dir):
    data = slow.DenseData(odd_dir)
    approx_df = collaborative.approx_item_similarity(spark, odd_dir)
    errors = assert_similar_pairs_found(
        approx_df, data.item_ids, data.clicks(data.sends)
    )
    assert np.median(errors) < 1e-9


def test_similarity_of_frequently_clicked_items_is_sampled(spark):
    rng = np.random.default_rng(3)
    clicks = rng.poisson(np.linspace(0.05, 0.8, 8), size=(20_000, 8))
    item_ids = [f"i{n}" for n in range(8)]
    sends = [
        (f"u{user}", item_ids[item], 1, START_TIME)
        for user, item in zip(*np.nonzero(clicks))
        for _ in range(clicks[user, item])
    ]
    log = SendLog(
        make_dataframe(spark, schemas.SENDS_SCHEMA, sends),
        make_dataframe(
            spark,
            schemas.USERS_SCHEMA,
            [(f"u{user}", None) for user in range(len(clicks))],
        ),
        make_dataframe(
            spark, schemas.ITEMS_SCHEMA, [(item, None, None) for item in item_ids]
        ),
    )
    approx_df = sampled_similarity(ClickMatrix.of(log, Catalog.of(log.items)))
    assert np.median(assert_similar_pairs_found(approx_df, item_ids, clicks)) > 1e-4


def test_top_k_is_exact_when_pilot_sample_includes_all_users(spark, odd_dir):
    exact = run_sql(RECOMMEND_TOP_K, odd_dir).drop_columns("prob")
    assert_rows(recommendations.approx_recommend_top_k(spark, odd_dir), exact)


def test_shortlist_precision_with_small_pilot_sample(spark, sample_dir):
    model, test_log = build_serving_model(spark, sample_dir)
    exact = {row[:2]: row[3] for row in rows_of(run_sql(RECOMMEND_TOP_K, sample_dir))}

    def compute_precision_at_k(**kwargs) -> float:
        rows = rows_of(
            explode_rankings(
                recommend_from_shortlist(model, test_log.audience(), **kwargs)
            )
        )
        assert [row[:2] for row in rows] == list(exact)
        return np.mean(
            [score >= exact[user, 10] - 1e-9 for user, _, _, score, *_ in rows]
        )

    assert 0.97 <= compute_precision_at_k(pilot_size=600) < 1
    # Five users are too small a sample to rely on, so scoring falls back to the full catalog.
    assert compute_precision_at_k(pilot_size=5) == 1
