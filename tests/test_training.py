"""Test the factorisation and training queries against a dense brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickrank.operators.lines import well_formed_sends
from clickrank.operators.weights import Weights
from clickrank.plans.retraining import retrain_and_promote
from clickrank.queries import collaborative, rates, training
from clickrank.schemas import ATTRIBUTES, FACETS, NUMERIC_FEATURES, WEIGHTS_SCHEMA
from clickrank.sources.commits import CommitLog
from clickrank.sources.model_store import load_model
from tests import brute_force as slow
from tests.comparison import assert_rows, rows_of
from tests.datasets import START_TIME, make_dataframe, write_tables

TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def data(odd_dir):
    return slow.DenseData(odd_dir)


@pytest.fixture(scope="module")
def early_inputs(data):
    return data.inputs(data.p1)


@pytest.fixture(scope="module")
def inputs(data):
    return data.inputs(data.history)


@pytest.fixture(scope="module")
def weights(data, early_inputs):
    return slow.fit_logistic(early_inputs, data.p2)


@pytest.fixture(scope="module")
def logits(inputs, weights):
    return slow.compute_logits(inputs, weights)


@pytest.fixture(scope="module")
def lists(data, logits):
    return slow.rank_catalog_items(logits, data.clicks(data.history), data.test)


def test_stored_factors_are_the_leading_singular_vectors(spark, odd_dir, data):
    vectors = np.full((len(data.item_ids), 20), np.nan)
    sigma = np.zeros(20)
    for component, item, value, loading in rows_of(
        collaborative.svd_factors(spark, odd_dir)
    ):
        vectors[data.item_at[item], component - 1], sigma[component - 1] = (
            loading,
            value,
        )
    clicks = data.clicks(data.sends)
    assert sigma == pytest.approx(np.linalg.svd(clicks, compute_uv=False)[:20])
    assert vectors.T @ vectors == pytest.approx(np.eye(20), abs=1e-9)
    assert np.allclose(clicks.T @ clicks @ vectors, vectors * sigma**2, atol=TOLERANCE)


def test_svd_scores_match_low_rank_approximation(spark, odd_dir, data, inputs):
    expected = {
        (data.user_ids[user], data.item_ids[item], inputs["svd_score"][user, item])
        for user, item, _ in data.test
    }
    assert_rows(collaborative.svd_scores(spark, odd_dir), expected, TOLERANCE)


def test_svd_baseline_ranks_unclicked_items(spark, odd_dir, data, inputs):
    scores = inputs["svd_score"]
    expected = [
        (data.user_ids[user], rank, data.item_ids[item], scores[user, item])
        for user, items in slow.rank_catalog_items(
            scores, data.clicks(data.history), data.test
        ).items()
        for rank, item in enumerate(items, start=1)
    ]
    assert_rows(collaborative.svd_baseline(spark, odd_dir), expected, TOLERANCE)


def test_stacking_features_for_p2_use_p1_statistics(spark, odd_dir, data, early_inputs):
    def build_row(user: int, item: int, clicked: int, ts) -> tuple:
        labels = data.ages[user], data.categories[item], data.prices[item]
        values = [
            (int if name.endswith("_imps") else float)(early_inputs[name][user, item])
            for name in NUMERIC_FEATURES
        ]
        return data.user_ids[user], data.item_ids[item], clicked, ts, *labels, *values

    expected = [
        build_row(*send, ts) for send, ts in zip(data.p2, data.times[len(data.p1) :])
    ]
    assert_rows(rates.stacking_features(spark, odd_dir), expected, TOLERANCE)


def test_saved_weights_match_reference_fit(spark, odd_dir, weights):
    assert_rows(training.fit_recommender(spark, odd_dir), weights.items(), TOLERANCE)


def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_rows, data, logits, tmp_path
):
    cutoff_ts = data.times[len(data.history)]
    flipped_rows = [
        (user, item, 1 - clicked if ts and ts > cutoff_ts else clicked, ts)
        for user, item, clicked, ts in odd_rows["interactions"]
    ]
    flipped_dir = write_tables(tmp_path, odd_rows | {"interactions": flipped_rows})
    expected = [
        (data.user_ids[user], data.item_ids[item], slow.sigmoid(logits[user, item]))
        for user, item, _ in data.test
    ]
    predictions = training.predict_test_clicks(spark, flipped_dir)
    assert_rows(predictions.select("user_id", "item_id", "prob"), expected, TOLERANCE)


def test_predictions_use_full_history_statistics(spark, odd_dir, data, logits):
    expected = [
        (
            data.user_ids[user],
            data.item_ids[item],
            clicked,
            ts,
            slow.sigmoid(logits[user, item]),
        )
        for (user, item, clicked), ts in zip(data.test, data.times[len(data.history) :])
    ]
    assert_rows(training.predict_test_clicks(spark, odd_dir), expected, TOLERANCE)


def test_batch_run_exports_top_k_unclicked_items(spark, odd_dir, data, lists):
    expected = [
        (data.user_ids[user], " ".join(data.item_ids[item] for item in items))
        for user, items in lists.items()
    ]
    assert_rows(training.train_recommend_export(spark, odd_dir), expected)


def test_holdout_metrics(spark, odd_dir, data, logits, lists):
    catalog_metrics = slow.mean_metrics(lists, data.test)
    impression_metrics = slow.mean_metrics(
        slow.rank_impressions(logits, data.test), data.test
    )
    expected = [
        ("catalog", "recall", catalog_metrics[0]),
        ("catalog", "ndcg", catalog_metrics[1]),
        ("impressions", "recall", impression_metrics[0]),
        ("impressions", "ndcg", impression_metrics[1]),
        ("impressions", "auc", slow.auc(slow.at(logits, data.test), data.test[:, 2])),
    ]
    result = training.train_and_evaluate(spark, odd_dir)
    assert_rows(result, [(*row, len(lists)) for row in expected], TOLERANCE)


def test_signal_shares_of_the_trained_model(
    spark, odd_dir, data, inputs, weights, lists
):
    def sum_contributions(user: int, prefixes: list[str]) -> float:
        names = [name for name in weights if name.startswith(tuple(prefixes))]
        return sum(
            abs(weights[name] * inputs[name][user, lists[user]]).sum() for name in names
        )

    expected = []
    for user in lists:
        is_warm = user in data.history[:, 0]
        fallback_features = [] if is_warm else ["user_cat_ctr", "user_price_ctr"]
        personal = sum_contributions(user, slow.PERSONAL_FEATURES) if is_warm else 0
        demographic = sum_contributions(
            user, slow.DEMOGRAPHIC_FEATURES + fallback_features
        )
        total = (
            personal
            + demographic
            + sum_contributions(user, [*slow.POPULARITY_FEATURES, "intercept"])
        )
        shares = [round(100 * part / total) for part in (personal, demographic)]
        segment = "warm" if is_warm else "cold"
        expected.append((data.user_ids[user], segment, *shares, 100 - sum(shares)))
    assert_rows(training.train_and_explain(spark, odd_dir), expected)


def test_baselines_are_evaluated_on_the_same_users(
    spark, odd_dir, data, inputs, logits, lists
):
    clicks = data.clicks(data.history)
    popularity = np.broadcast_to(clicks.sum(axis=0), clicks.shape)
    model_rankings = {
        ("catalog", "hybrid"): lists,
        ("catalog", "popularity"): slow.rank_catalog_items(
            popularity, clicks, data.test
        ),
        ("catalog", "svd"): slow.rank_catalog_items(
            inputs["svd_score"], clicks, data.test
        ),
        ("impressions", "hybrid"): slow.rank_impressions(logits, data.test),
        ("impressions", "popularity"): slow.rank_impressions(popularity, data.test),
    }
    expected = [
        (*key, len(lists), *slow.mean_metrics(rankings, data.test))
        for key, rankings in model_rankings.items()
    ]
    assert_rows(training.compare_baselines(spark, odd_dir), expected, TOLERANCE)


def test_ablation_retrains_without_each_feature_group(
    spark, odd_dir, data, early_inputs, inputs
):
    feature_groups = {
        "none": [],
        "collaborative": ["cf_score", "svd_score"],
        "personal": slow.PERSONAL_FEATURES,
        "demographic": slow.DEMOGRAPHIC_FEATURES,
        "popularity": slow.POPULARITY_FEATURES,
    }
    expected = []
    for group, prefixes in feature_groups.items():
        features = {
            name: x
            for name, x in early_inputs.items()
            if not name.startswith(tuple(prefixes))
        }
        scores = slow.at(
            slow.compute_logits(inputs, slow.fit_logistic(features, data.p2)), data.test
        )
        expected.append((group, len(features) - 1, slow.auc(scores, data.test[:, 2])))
    assert_rows(training.signal_ablation(spark, odd_dir), expected, TOLERANCE)


def test_regularization_is_tuned_on_p2_validation_split(
    spark, odd_dir, data, early_inputs
):
    train, validation = slow.split(data.p2)
    losses = {}
    for c in 0.001, 0.01, 0.1, 1.0, 10.0:
        scores = slow.compute_logits(
            early_inputs, slow.fit_logistic(early_inputs, train, c)
        )
        prob = slow.sigmoid(slow.at(scores, validation))
        losses[c] = -np.log(np.where(validation[:, 2] == 1, prob, 1 - prob)).mean()
    best_c = min(losses, key=losses.get)
    expected = [
        (c, len(train), len(validation), loss, c == best_c)
        for c, loss in losses.items()
    ]
    assert_rows(training.tune_regularization(spark, odd_dir), expected, TOLERANCE)


def test_svd_rank_is_tuned_on_p2(spark, odd_dir, data):
    clicks, recalls = data.clicks(data.p1), {}
    for rank in 5, 10, 20, 40:
        rankings = slow.rank_catalog_items(
            slow.low_rank_approximation(clicks, rank), clicks, data.p2
        )
        recalls[rank] = slow.mean_metrics(rankings, data.p2)[0]
    best_rank = max(recalls, key=recalls.get)
    expected = [
        (rank, len(rankings), recall, rank == best_rank)
        for rank, recall in recalls.items()
    ]
    assert_rows(training.tune_svd_rank(spark, odd_dir), expected, TOLERANCE)


def test_customer_report_from_the_saved_model(
    spark, odd_dir, data, logits, lists, tmp_path, monkeypatch
):
    (send_counts, history_clicks), test_clicks = data.counts(data.history), data.clicks(
        data.test
    )
    expected = []
    for user, recommended in lists.items():
        ranking = [
            n
            for n in np.argsort(-logits[user].round(9), kind="stable")
            if not history_clicks[user, n]
        ]
        for item in {*recommended, *np.flatnonzero(test_clicks[user])}:
            item_attributes = (
                data.categories[item],
                data.prices[item],
                "active" if send_counts[:, item].any() else "new",
            )
            rank_and_score = (
                ranking.index(item) + 1 if item in ranking else None,
                100 * slow.sigmoid(logits[user, item]),
            )
            outcome = int(test_clicks[user, item]), bool(
                item in recommended and test_clicks[user, item]
            )
            expected.append(
                (
                    data.user_ids[user],
                    data.item_ids[item],
                    *item_attributes,
                    *rank_and_score,
                    *outcome,
                )
            )
    assert_rows(
        training.trained_customer_report(spark, odd_dir, str(tmp_path)),
        expected,
        TOLERANCE,
    )

    monkeypatch.delattr("clickrank.plans.training.train")
    filtered_df = training.trained_customer_report(
        spark, odd_dir, str(tmp_path), ["monitor", "idle"]
    )
    assert_rows(
        filtered_df, [row for row in expected if row[0] == "monitor"], TOLERANCE
    )
    report, user = (
        CommitLog(spark, f"{tmp_path}/report").latest(),
        data.user_at["monitor"],
    )
    row_counts = [
        report.read(table).count() for table in ("lists", "test_clicks", "history")
    ]
    assert row_counts == [
        len(lists[user]),
        test_clicks[user].sum(),
        send_counts[user].sum(),
    ]


def test_explanations_for_requested_users_include_every_logit_term(
    spark, odd_rows, odd_dir, data, inputs, weights, logits
):
    requested_users = [
        [data.user_at[user]]
        for _, user, _ in odd_rows["user_requests"]
        if user in data.user_at
    ]
    expected = []
    for user, items in slow.rank_catalog_items(
        logits, data.clicks(data.history), np.array(requested_users)
    ).items():
        for rank, item in enumerate(items, start=1):
            names = "intercept", *NUMERIC_FEATURES
            terms = {
                name: (float(inputs[name][user, item]), weights[name]) for name in names
            }
            for name, label in zip(
                ATTRIBUTES, (data.ages[user], data.categories[item], data.prices[item])
            ):
                terms[name] = (1.0, weights[f"{name}_{label}"]) if label else (0.0, 0.0)
            entry = (
                data.user_ids[user],
                rank,
                data.item_ids[item],
                slow.sigmoid(logits[user, item]),
            )
            expected += [
                (*entry, name, x, w, abs(w * x)) for name, (x, w) in terms.items()
            ]
    assert_rows(training.explain_requested_users(spark, odd_dir), expected, TOLERANCE)


def test_cold_users_fall_back_to_age_group_preferences(spark, odd_dir, data, inputs):
    expected = []
    for user in set(data.test[:, 0]) - set(data.history[:, 0]):
        for facet, labels in zip(FACETS, (data.categories, data.prices)):
            ctr = {
                label: rate
                for label, rate in zip(labels, inputs[facet.age_feature][user])
                if label
            }
            ranking = sorted(ctr, key=lambda label: (-round(ctr[label], 9), label))
            key = data.user_ids[user], data.ages[user], facet.attribute
            expected += [
                (*key, label, ctr[label], rank) for rank, label in enumerate(ranking, 1)
            ]
    assert_rows(rates.cold_user_preferences(spark, odd_dir), expected)
    filtered_df = rates.cold_user_preferences(
        spark, odd_dir, user_ids=["new2", "monitor"]
    )
    assert_rows(filtered_df, [row for row in expected if row[0] == "new2"])


def test_calibration_by_segment_and_probability_bin(spark, odd_dir, data, logits):
    prob = slow.sigmoid(slow.at(logits, data.test))
    labels = data.test[:, 2]
    segments = np.where(np.isin(data.test[:, 0], data.history[:, 0]), "warm", "cold")
    expected = []
    for segment in "warm", "cold":
        for bin_index in range(10):
            in_bin = (segments == segment) & (
                np.floor(10 * prob).clip(max=9) == bin_index
            )
            means = (
                (prob[in_bin].mean(), labels[in_bin].mean())
                if in_bin.any()
                else (None, None)
            )
            expected.append(
                (segment, bin_index, in_bin.sum(), labels[in_bin].sum(), *means)
            )
    assert_rows(training.calibration_report(spark, odd_dir), expected, TOLERANCE)


def test_coverage_of_the_model_and_both_baselines(spark, odd_dir, data, inputs, logits):
    send_counts, clicks = data.counts(data.history)
    popularity = np.broadcast_to(clicks.sum(axis=0), clicks.shape)
    expected = []
    for name, scores in {
        "hybrid": logits,
        "popularity": popularity,
        "svd": inputs["svd_score"],
    }.items():
        recommended = sum(
            slow.rank_catalog_items(scores, clicks, data.test).values(), []
        )
        exposure = np.bincount(recommended, minlength=len(data.item_ids))
        gini = abs(exposure[:, None] - exposure).sum() / (
            2 * len(exposure) * len(recommended)
        )
        new_item_share = exposure[~send_counts.any(axis=0)].sum() / len(recommended)
        expected.append(
            (
                name,
                len(recommended),
                len(set(recommended)),
                np.mean(exposure > 0),
                gini,
                new_item_share,
            )
        )
    assert_rows(training.catalog_coverage(spark, odd_dir), expected, TOLERANCE)


def compute_expected_metrics(
    data: slow.DenseData, history: np.ndarray, test: np.ndarray, weights=None
) -> tuple:
    """Return user count, recall, NDCG and AUC, training on the history if no weights are given."""
    p1, p2 = slow.split(history)
    scores = slow.compute_logits(
        data.inputs(history), weights or slow.fit_logistic(data.inputs(p1), p2)
    )
    rankings = slow.rank_catalog_items(scores, data.clicks(history), test)
    return (
        len(rankings),
        *slow.mean_metrics(rankings, test),
        slow.auc(slow.at(scores, test), test[:, 2]),
    )


def test_each_backtest_fold_trains_on_its_own_history(spark, odd_dir, data):
    expected = []
    for history_pct in 60, 70, 80, 90:
        start, stop = (
            len(data.sends) * pct // 100 for pct in (history_pct, history_pct + 10)
        )
        metrics = compute_expected_metrics(
            data, data.sends[:start], data.sends[start:stop]
        )
        expected.append((history_pct, start, stop - start, data.times[start], *metrics))
    assert_rows(training.rolling_backtest(spark, odd_dir), expected, TOLERANCE)


def test_retraining_promotes_best_model_without_double_counting_sends(
    spark, odd, odd_rows, tmp_path
):
    sends = odd_rows["interactions"] + rows_of(well_formed_sends(odd.read("log_lines")))
    combined = slow.DenseData(
        write_tables(tmp_path / "grown", odd_rows | {"interactions": sends})
    )
    models = {"current": dict(odd_rows["serving_weights"]), "retrained": None}
    metrics = {
        name: compute_expected_metrics(
            combined, combined.history, combined.test, model_weights
        )
        for name, model_weights in models.items()
    }
    best_model = max(metrics, key=lambda name: metrics[name][1])
    split_sizes = (
        len(combined.history),
        len(combined.test),
    )
    expected = [
        (name, *split_sizes, *metrics[name], name == best_model) for name in models
    ]
    assert_rows(
        training.retrain_and_promote(spark, odd.folder, f"{tmp_path}/store"),
        expected,
        TOLERANCE,
    )
    published = load_model(spark, f"{tmp_path}/store/model")
    assert (published.weights["intercept"] == -3.0) == (best_model == "current")
    file_row_counts = [
        (file.parent.name, pq.read_metadata(file).num_rows)
        for file in (tmp_path / "store").rglob("*.parquet")
        if {"clicked", "ts"} <= set(pq.read_schema(file).names)
    ]
    assert sum(n for table, n in file_row_counts if table == "quarantine") == 11
    assert sum(n for _, n in file_row_counts) < len(combined.sends) / 5

    inverse_popularity_weights = Weights(
        make_dataframe(spark, WEIGHTS_SCHEMA, [("item_imps", -1.0)])
    )
    rerun_df = retrain_and_promote(
        odd.log(),
        odd.read("log_lines"),
        inverse_popularity_weights,
        f"{tmp_path}/store",
    )
    assert_rows(
        rerun_df.where("published"),
        [("retrained", *split_sizes, *metrics["retrained"], True)],
        TOLERANCE,
    )
    assert load_model(spark, f"{tmp_path}/store/model").weights["svd_score"] != 0


@pytest.fixture(scope="module")
def unclicked_dir(odd_rows, tmp_path_factory):
    sends = [send for send in odd_rows["interactions"] if send[2] != 1]
    return write_tables(
        tmp_path_factory.mktemp("unclicked"), odd_rows | {"interactions": sends}
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_recommend_export,
        training.tune_regularization,
        training.trained_customer_report,
        collaborative.svd_factors,
    ],
)
def test_queries_return_no_rows_without_clicks(spark, unclicked_dir, query):
    assert query(spark, unclicked_dir).isEmpty()


def test_baseline_metrics_are_null_without_a_model(spark, unclicked_dir):
    rows = rows_of(training.compare_baselines(spark, unclicked_dir))
    n_users = len(set(slow.DenseData(unclicked_dir).test[:, 0]))
    assert [row[2:] for row in rows] == [(n_users, None, None)] * 5


@pytest.mark.parametrize("n_sends", [0, 1])
def test_reports_return_all_rows_when_history_is_empty(
    spark, odd_rows, tmp_path, n_sends
):
    overrides = {"interactions": [("7", "2", 1, START_TIME)] * n_sends, "log_lines": []}
    data_dir = write_tables(tmp_path, odd_rows | overrides)
    counts_and_metrics = (0, n_sends, n_sends, None, None, None)
    promotion_df = training.retrain_and_promote(spark, data_dir)
    assert_rows(
        promotion_df,
        [
            ("retrained", *counts_and_metrics, False),
            ("current", *counts_and_metrics, True),
        ],
    )
    folds_df = training.rolling_backtest(spark, data_dir).select(
        "history_pct", "test_rows", "recall"
    )
    assert_rows(
        folds_df, [(60, 0, None), (70, 0, None), (80, 0, None), (90, n_sends, None)]
    )
    coverage_df = training.catalog_coverage(spark, data_dir).select("model", "slots")
    assert_rows(
        coverage_df,
        [("hybrid", 0), ("popularity", 10 * n_sends), ("svd", 10 * n_sends)],
    )
