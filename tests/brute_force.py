"""Brute-force reference model on dense NumPy arrays, used to validate the Spark jobs."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from clickrank.schemas import NUMERIC_FEATURES

PERSONAL_FEATURES = [
    "user_ctr",
    "user_imps",
    "user_cat_ctr",
    "user_price_ctr",
    "cf_score",
    "svd_score",
]
DEMOGRAPHIC_FEATURES = ["age_cat_ctr", "age_price_ctr", "age_bucket_"]
POPULARITY_FEATURES = ["item_ctr", "item_imps", "category_", "price_bucket_"]


class DenseData:
    """Valid sends sorted by timestamp, as rows of user index, item index and label."""

    def __init__(self, data_dir: str) -> None:
        def read_rows(table_name: str) -> list[tuple]:
            rows = pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
            return [tuple(row.values()) for row in rows]

        self.user_ids, self.ages = zip(*sorted(read_rows("ad_users")))
        self.item_ids, self.categories, self.prices = zip(
            *sorted(read_rows("ad_items"))
        )
        self.user_at = {user: i for i, user in enumerate(self.user_ids)}
        self.item_at = {item: i for i, item in enumerate(self.item_ids)}
        sorted_sends = sorted(
            (ts, self.user_at[user], self.item_at[item], clicked)
            for user, item, clicked, ts in read_rows("interactions")
            if user in self.user_at
            and item in self.item_at
            and clicked in (0, 1)
            and ts
        )
        self.times = [row[0] for row in sorted_sends]
        self.sends = np.array([row[1:] for row in sorted_sends])
        self.history, self.test = split(self.sends)
        self.p1, self.p2 = split(self.history)

    def counts(self, sends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return user-item matrices of impression and click counts."""
        imps, clicks = np.zeros((2, len(self.user_ids), len(self.item_ids)))
        np.add.at(imps, (sends[:, 0], sends[:, 1]), 1)
        np.add.at(clicks, (sends[:, 0], sends[:, 1]), sends[:, 2])
        return imps, clicks

    def clicks(self, sends: np.ndarray) -> np.ndarray:
        return self.counts(sends)[1]

    def inputs(self, history: np.ndarray) -> dict[str, np.ndarray]:
        """Return a user-item matrix for the intercept and each numeric and one-hot feature."""
        imps, clicks = self.counts(history)
        prior = history[:, 2].mean()

        def compute_smoothed_ctr(
            user_mask: np.ndarray, item_mask: np.ndarray, fallback
        ) -> np.ndarray:
            n = user_mask @ imps @ item_mask
            c = user_mask @ clicks @ item_mask
            return np.where(
                n == 0, fallback, np.where(c == 0, prior, (c + 5 * prior) / (n + 5))
            )

        same_user = _same_label_matrix(self.user_ids)
        same_item = _same_label_matrix(self.item_ids)
        same_age = _same_label_matrix(self.ages)
        same_category = _same_label_matrix(self.categories)
        same_price = _same_label_matrix(self.prices)
        numeric_features = {
            "user_ctr": compute_smoothed_ctr(same_user, np.ones_like(same_item), prior),
            "user_imps": imps.sum(axis=1, keepdims=True),
            "item_ctr": compute_smoothed_ctr(np.ones_like(same_user), same_item, prior),
            "item_imps": imps.sum(axis=0),
            "user_cat_ctr": compute_smoothed_ctr(
                same_user,
                same_category,
                compute_smoothed_ctr(same_age, same_category, prior),
            ),
            "user_price_ctr": compute_smoothed_ctr(
                same_user, same_price, compute_smoothed_ctr(same_age, same_price, prior)
            ),
            "age_cat_ctr": compute_smoothed_ctr(same_age, same_category, prior),
            "age_price_ctr": compute_smoothed_ctr(same_age, same_price, prior),
            "cf_score": clicks @ cosine_similarities(clicks),
            "svd_score": low_rank_approximation(clicks, 20),
        }
        features = {
            "intercept": 1.0,
            **{name: numeric_features[name] for name in NUMERIC_FEATURES},
        }
        for attribute, labels in (
            ("age_bucket", np.array(self.ages, dtype=object)[:, None]),
            ("category", np.array(self.categories, dtype=object)),
            ("price_bucket", np.array(self.prices, dtype=object)),
        ):
            for label in set(labels.ravel()) - {None}:
                features[f"{attribute}_{label}"] = labels == label
        return {
            name: np.broadcast_to(values, imps.shape)
            for name, values in features.items()
        }


def split(sends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return sends[: len(sends) * 9 // 10], sends[len(sends) * 9 // 10 :]


def at(matrix: np.ndarray, sends: np.ndarray) -> np.ndarray:
    return matrix[sends[:, 0], sends[:, 1]]


def cosine_similarities(clicks: np.ndarray) -> np.ndarray:
    normalized = clicks / np.maximum(np.linalg.norm(clicks, axis=0), 1)
    return normalized.T @ normalized


def low_rank_approximation(clicks: np.ndarray, rank: int) -> np.ndarray:
    if min(clicks.shape) <= rank:
        return np.zeros_like(clicks)
    u, sigma, vt = np.linalg.svd(clicks, full_matrices=False)
    return u[:, :rank] * sigma[:rank] @ vt[:rank]


def fit_logistic(
    features: dict[str, np.ndarray], sends: np.ndarray, c: float = 0.1
) -> dict:
    """Fit logistic regression to convergence with damped Newton steps, using one row per send."""
    design = np.column_stack([at(values, sends) for values in features.values()])
    penalty = np.diag([float(name != "intercept") for name in features])
    weights = np.zeros(len(features))
    for _ in range(100):
        prob = sigmoid(design @ weights)
        gradient = c * design.T @ (prob - sends[:, 2]) + penalty @ weights
        hessian = c * (design.T * (prob * (1 - prob))) @ design + penalty
        weights -= np.linalg.solve(hessian, gradient) / 2
    return dict(zip(features, weights))


def compute_logits(
    features: dict[str, np.ndarray], weights: dict[str, float]
) -> np.ndarray:
    return sum(
        features[name] * weight for name, weight in weights.items() if name in features
    )


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logit))


def rank_catalog_items(
    scores: np.ndarray, clicks: np.ndarray, sends: np.ndarray
) -> dict[int, list]:
    """Return the top 10 unclicked items for each user in `sends`."""
    rankings = {}
    for user in set(sends[:, 0]):
        ranked_items = np.argsort(-scores[user].round(9), kind="stable")
        rankings[user] = list(ranked_items[clicks[user, ranked_items] == 0][:10])
    return rankings


def rank_impressions(scores: np.ndarray, sends: np.ndarray) -> dict[int, list]:
    """Return the items of the 10 highest-scoring sends for each user in `sends`."""
    scored_items = defaultdict(list)
    for user, item, _ in sends:
        scored_items[user].append((-round(scores[user, item], 9), item))
    return {
        user: [item for _, item in sorted(pairs)[:10]]
        for user, pairs in scored_items.items()
    }


def mean_metrics(rankings: dict[int, list], sends: np.ndarray) -> tuple[float, float]:
    """Return recall and NDCG averaged over users."""
    totals = np.zeros(2)
    for user, items in rankings.items():
        relevant = sends[(sends[:, 0] == user) & (sends[:, 2] == 1), 1]
        if len(relevant) and items:
            discounts = np.array(
                [1 / math.log2(rank + 2) for rank in range(len(items))]
            )
            recall = len(np.intersect1d(items, relevant)) / len(relevant)
            totals += (
                recall,
                discounts @ np.isin(items, relevant) / discounts[: len(relevant)].sum(),
            )
    return tuple(totals / len(rankings))


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC by comparing every clicked send with every unclicked send."""
    scores = scores.round(9)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def _same_label_matrix(labels) -> np.ndarray:
    """Return an indicator matrix that is 1 where two rows share a non-null label."""
    labels = np.array(labels, dtype=object)
    return ((labels[:, None] == labels) & np.not_equal(labels, None)).astype(float)
