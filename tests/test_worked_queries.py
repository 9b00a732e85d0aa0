"""Test the built-in queries against hand-computed results for forty synthetic sends."""

import math
from datetime import timedelta

import pytest

from clickrank.queries.listing import all_queries
from tests.comparison import assert_rows
from tests.datasets import START_TIME, write_tables

P1, P2, TEST = (START_TIME + timedelta(days=n) for n in range(3))
# User d first appears in the test period, user e has no valid sends, and item w is new.
USERS = [("a", "young"), ("b", "young"), ("c", "old"), ("d", "old"), ("e", None)]
LABELS = {
    "w": (None, "high"),
    "x": ("Garden", "low"),
    "y": ("Garden", "high"),
    "z": ("Toys", "low"),
}
# (timestamp, user, item, sends, clicks). CTR is 0.25 in both p1 and the history, and 0.3 overall.
SENDS = [
    (P1, "a", "x", 10, 6),
    (P1, "a", "z", 5, 0),
    (P1, "b", "y", 5, 1),
    (P1, "b", "z", 7, 1),
    (P1, "c", "x", 5, 0),
    (P2, "a", "x", 1, 1),
    (P2, "b", "y", 1, 0),
    (P2, "c", "x", 1, 0),
    (P2, "c", "y", 1, 0),
    (TEST, "a", "y", 2, 2),
    (TEST, "b", "x", 1, 0),
    (TEST, "d", "w", 1, 1),
]
LOG = [
    (u, i, int(n < clicks), ts) for ts, u, i, imps, clicks in SENDS for n in range(imps)
]
EXPORT = [("a", "x y y"), ("b", "x gone"), ("c", "y " * 11)]
# The svd_score weight is ignored at serving time.
WEIGHTS = {
    "intercept": -1.0,
    "item_ctr": 4.0,
    "user_imps": -0.01,
    "category_Toys": 0.1,
    "age_bucket_old": 0.5,
    "svd_score": 5.0,
}
# Nonzero absolute logit terms. In history, x has 7 clicks in 17 sends, y 1 in 7, and z 1 in 12.
LOGIT_TERMS = {
    "a": {"user_imps": 0.16},
    "b": {"user_imps": 0.13},
    "d": {"age_bucket": 0.5},
    "w": {"item_ctr": 1.0},
    "x": {"item_ctr": 1.5},
    "y": {"item_ctr": 0.75},
    "z": {"item_ctr": 9 / 17, "category": 0.1},
}
# User, rank, item, logit, and whether it was clicked in the test period.
RECOMMENDATIONS = [
    ("a", 1, "w", -0.16, False),
    ("a", 2, "y", -0.41, True),
    ("a", 3, "z", 9 / 17 - 1.06, False),
    ("b", 1, "x", 0.37, False),
    ("b", 2, "w", -0.13, False),
    ("d", 1, "x", 1.0, False),
    ("d", 2, "w", 0.5, True),
    ("d", 3, "y", 0.25, False),
    ("d", 4, "z", 9 / 17 - 0.4, False),
]
FEATURES = (
    "user_ctr user_imps item_ctr item_imps user_cat_ctr user_price_ctr age_cat_ctr age_price_ctr "
    "cf_score age_bucket category price_bucket"
).split()
# The p1 (sends, clicks) counts for each p2 send's group. Only the first p2 send is clicked.
P1_GROUPS = {
    "user": [(15, 6), (12, 2), (5, 0), (5, 0)],
    "item": [(15, 6), (5, 1), (15, 6), (5, 1)],
    "user_category": [(10, 6), (5, 1), (5, 0), (5, 0)],
    "user_price": [(15, 6), (5, 1), (5, 0), (0, 0)],
    "age_category": [(15, 7), (15, 7), (5, 0), (5, 0)],
    "age_price": [(22, 7), (5, 1), (5, 0), (0, 0)],
}


def sigmoid(logit: float) -> float:
    return 1 / (1 + math.exp(-logit))


def squared_error(groups: list[tuple[int, int]], beta: int, zero_click: str) -> float:
    rates = [
        (c + beta / 4) / (n + beta) if c or zero_click == "smooth" else 1 / 4
        for n, c in groups
    ]
    return sum((rate - label) ** 2 for rate, label in zip(rates, (1, 0, 0, 0))) / 4


EXPECTED = {
    "user_ctr": [
        ("a", 18, 9, 10.5 / 23, 10.5 / 23),
        ("b", 14, 2, 3.5 / 19, 3.5 / 19),
        ("c", 7, 0, 0.3, 1.5 / 12),
        ("d", 1, 1, 2.5 / 6, 2.5 / 6),
    ],
    "item_ctr": [
        ("w", 1, 1, 2.5 / 6, 2.5 / 6),
        ("x", 18, 7, 8.5 / 23, 8.5 / 23),
        ("y", 9, 3, 4.5 / 14, 4.5 / 14),
        ("z", 12, 1, 2.5 / 17, 2.5 / 17),
    ],
    "user_category_ctr": [
        ("a", "Garden", 13, 9, 10.5 / 18, 10.5 / 18),
        ("a", "Toys", 5, 0, 0.3, 0.15),
        ("b", "Garden", 7, 1, 2.5 / 12, 2.5 / 12),
        ("b", "Toys", 7, 1, 2.5 / 12, 2.5 / 12),
        ("c", "Garden", 7, 0, 0.3, 0.125),
    ],
    "user_price_ctr": [
        ("a", "high", 2, 2, 0.5, 0.5),
        ("a", "low", 16, 7, 8.5 / 21, 8.5 / 21),
        ("b", "high", 6, 1, 2.5 / 11, 2.5 / 11),
        ("b", "low", 8, 1, 2.5 / 13, 2.5 / 13),
        ("c", "high", 1, 0, 0.3, 0.25),
        ("c", "low", 6, 0, 0.3, 1.5 / 11),
        ("d", "high", 1, 1, 2.5 / 6, 2.5 / 6),
    ],
    "age_category_ctr": [
        ("old", "Garden", 7, 0, 0.3, 0.125),
        ("young", "Garden", 20, 10, 0.46, 0.46),
        ("young", "Toys", 12, 1, 2.5 / 17, 2.5 / 17),
    ],
    "age_price_ctr": [
        ("old", "high", 2, 1, 2.5 / 7, 2.5 / 7),
        ("old", "low", 6, 0, 0.3, 1.5 / 11),
        ("young", "high", 8, 3, 4.5 / 13, 4.5 / 13),
        ("young", "low", 24, 8, 9.5 / 29, 9.5 / 29),
    ],
    "top_categories_by_age": [
        ("old", "Garden", 7, 0, 0.3, 1),
        ("old", "Toys", 0, 0, 0.3, 2),
        ("young", "Garden", 20, 10, 0.46, 1),
        ("young", "Toys", 12, 1, 2.5 / 17, 2),
    ],
    "top_prices_by_age": [
        ("old", "high", 2, 1, 2.5 / 7, 1),
        ("old", "low", 6, 0, 0.3, 2),
        ("young", "high", 8, 3, 4.5 / 13, 1),
        ("young", "low", 24, 8, 9.5 / 29, 2),
    ],
    "validate_export": [
        ("a", "already_clicked"),
        ("a", "repeated_item"),
        ("b", "unknown_item"),
        ("c", "extra_user"),
        ("c", "repeated_item"),
        ("c", "too_long"),
        ("d", "missing_user"),
    ],
    "exposure_bias_report": [
        (1, 2, 1, 0, 0.5, 0.0),
        (2, 2, 1, 1, 0.5, 1.0),
        (3, 1, 1, 1, 1.0, 1.0),
        *[(rank, 0, 0, 0, None, None) for rank in range(4, 11)],
    ],
    "export_drift": [("a", 3, 3, 1, 1), ("b", 2, 2, 1, 1), ("d", 0, 4, 0, 0)],
    "matched_items": [("a", ["y"], 1)],
    "tune_smoothing": [
        (statistic, beta, zero_click, squared_error(groups, beta, zero_click))
        for statistic, groups in P1_GROUPS.items()
        for beta in (1, 2, 5, 10, 20)
        for zero_click in ("prior", "smooth")
    ],
    "dataset_profile": [(5, 4, 41, 40, 12, 0.3, 3, 4 / 3, 1.0, 1 / 3)],
    "split_summary": [
        ("p1", 32, 8, 3, 3, 0.25, P1, P1),
        ("p2", 4, 1, 3, 2, 0.25, P2, P2),
        ("test", 4, 3, 3, 3, 0.75, TEST, TEST),
    ],
    "metric_upper_bounds": [(3, 2, 2 / 3, 2 / 3, 0.1)],
    "ground_truth": [
        ("a", 2, ["y", "y"], ["y"], True),
        ("b", 1, [], [], False),
        ("d", 1, ["w"], ["w"], True),
    ],
    "item_status": [
        ("w", None, "high", "new", 0, 1),
        ("x", "Garden", "low", "active", 17, 1),
        ("y", "Garden", "high", "active", 7, 2),
        ("z", "Toys", "low", "active", 12, 0),
    ],
    "user_history": [
        (user, item, *LABELS[item], ("ignored", "clicked")[clicked], ts)
        for user, item, clicked, ts in LOG[:36]
    ],
    "user_profile": [
        ("a", "young", "warm", 16, 7, 43.75),
        ("b", "young", "warm", 13, 2, 200 / 13),
        ("c", "old", "warm", 7, 0, 0.0),
        ("d", "old", "cold", 0, 0, 0.0),
        ("e", None, "cold", 0, 0, 0.0),
    ],
    "recommendation_report": [
        (
            user,
            rank,
            item,
            *LABELS[item],
            100 * sigmoid(logit),
            "new" if item == "w" else "active",
            hit,
        )
        for user, rank, item, logit, hit in RECOMMENDATIONS
    ],
    "clicked_item_report": [
        *[("a", "y", 2, True, "Garden", "high", TEST)] * 2,
        ("d", "w", 2, True, None, "high", TEST),
    ],
    "feature_contributions": [
        (user, item, feature, (LOGIT_TERMS[user] | LOGIT_TERMS[item]).get(feature, 0.0))
        for user, _, item, _, _ in RECOMMENDATIONS
        for feature in FEATURES
    ],
    "cold_start_top_k": [
        (age, rank, item, sigmoid(logit + age_weight))
        for age, age_weight in (("young", 0), ("old", 0.5))
        for rank, item, logit in (
            (1, "x", 0.5),
            (2, "w", 0),
            (3, "y", -0.25),
            (4, "z", 9 / 17 - 0.9),
        )
    ],
    "id_index": [
        *[("user", user, n) for n, user in enumerate("abcde")],
        *[("item", item, n) for n, item in enumerate("wxyz")],
    ],
    "one_hot": [
        *[("user", user, [0.0, 1.0]) for user in "ab"],
        *[("user", user, [1.0, 0.0]) for user in "cd"],
        ("user", "e", [0.0, 0.0]),
        ("item", "w", [0.0, 0.0, 1.0, 0.0]),
        ("item", "x", [1.0, 0.0, 0.0, 1.0]),
        ("item", "y", [1.0, 0.0, 1.0, 0.0]),
        ("item", "z", [0.0, 1.0, 0.0, 1.0]),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "interactions": [*LOG, ("e", "gone", 1, P1)],
        "ad_users": USERS,
        "ad_items": [(item, *labels) for item, labels in LABELS.items()],
        "exported_lists": EXPORT,
        "serving_weights": list(WEIGHTS.items()),
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_rows(all_queries()[name](spark, folder), EXPECTED[name])


@pytest.mark.parametrize(
    "name",
    [
        "user_history",
        "recommendation_report",
        "clicked_item_report",
        "feature_contributions",
    ],
)
def test_report_filters_by_user_ids(spark, folder, name):
    filtered_df = all_queries()[name](spark, folder, user_ids=["a", "nobody"])
    assert_rows(filtered_df, [row for row in EXPECTED[name] if row[0] == "a"])
