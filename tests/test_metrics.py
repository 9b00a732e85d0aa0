import numpy as np
import pytest

from clickrank.operators.auc import binned_roc_auc, roc_auc
from clickrank.operators.metrics import user_metrics
from tests import brute_force as slow
from tests.comparison import assert_rows
from tests.datasets import make_dataframe

SCORED_SCHEMA = "score double, imps bigint, clicks bigint"


def test_recall_and_ndcg(spark):
    # Each case is (ranked items, clicked items, expected recall, expected NDCG).
    cases = {
        "a lower rank earns less": ("abc", "b", 1.0, 0.630930),
        "a partial hit": ("abc", "cd", 0.5, 0.306574),
        "repeated clicks all count": ("abc", "aa", 0.5, 0.613147),
        "the ideal is as short as the list": ("a", "abc", 1 / 3, 1.0),
        "a repeated item earns twice": ("aab", "a", 1.0, 1.630930),
        "ranks past k are ignored": ("abcd", "d", 0.0, 0.0),
        "no click": ("abc", "", 0.0, 0.0),
        "an empty list": ("", "a", 0.0, 0.0),
        "no list": (None, "a", 0.0, 0.0),
    }
    rankings = [
        (name, list(case[0])) for name, case in cases.items() if case[0] is not None
    ]
    activity = [
        (name, len(case[1]), sorted(set(case[1]))) for name, case in cases.items()
    ]
    metrics_df = user_metrics(
        make_dataframe(spark, "user_id string, items array<string>", rankings),
        make_dataframe(
            spark,
            "user_id string, clicks bigint, clicked_items array<string>",
            activity,
        ),
        k=3,
    )
    expected = [(name, *case[2:]) for name, case in cases.items()]
    assert_rows(metrics_df.select("user_id", "recall", "ndcg"), expected, 1e-6)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(0.9, 1, 1), (0.7, 2, 1), (0.4, 1, 0), (0.2, 1, 1), (0.1, 1, 0)],
            (13 / 18, 3, 3),
        ),
        ([(1e-12, 1, 1), (-1e-12, 1, 0)], (0.5, 1, 1)),
        ([(0.3, 2, 2)], (None, 2, 0)),
        ([], (None, 0, 0)),
        (
            [(1.0, 4 * 10**12, 3 * 10**12), (0.0, 10**12, 0)],
            (0.75, 3 * 10**12, 2 * 10**12),
        ),
    ],
    ids=[
        "ties count half",
        "rounding noise ties",
        "one class",
        "no rows",
        "trillions of sends",
    ],
)
def test_auc(spark, rows, expected):
    assert_rows(roc_auc(make_dataframe(spark, SCORED_SCHEMA, rows)), [expected])


def random_scores(spread: float) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=3000)
    return (rng.normal(labels) * spread).round(9), labels


def test_auc_is_exact_across_range_partitions(spark, override):
    override("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores, labels = random_scores(1e-7)
    scored_df = make_dataframe(
        spark,
        SCORED_SCHEMA,
        [(score, 1, label) for score, label in zip(scores, labels)],
    )
    assert roc_auc(scored_df).first().auc == pytest.approx(
        slow.auc(scores, labels), abs=1e-12
    )


@pytest.mark.parametrize("spread", [1.0, 1e-4, 1e-8])
def test_binned_auc_is_within_error_bound_at_any_score_spread(spark, spread):
    scores, labels = random_scores(spread)
    rows = [("all", score, 1, label) for score, label in zip(scores, labels)]
    approx_df = binned_roc_auc(
        make_dataframe(spark, f"segment string, {SCORED_SCHEMA}", rows),
        "segment",
        ["all"],
    )
    assert approx_df.first().auc == pytest.approx(slow.auc(scores, labels), abs=0.001)
