"""Classifier convergence on inputs that are hard to optimise."""

import numpy as np
import pytest

from clickrank.operators.classifier import Variant, fit_click_models
from clickrank.operators.encoding import Vocabulary
from clickrank.schemas import ATTRIBUTES, INTERCEPT, NUMERIC_FEATURES
from tests.datasets import make_dataframe

SCHEMA = ", ".join(
    [
        *[f"{name} string" for name in ATTRIBUTES],
        *[f"{name} double" for name in NUMERIC_FEATURES],
        "imps bigint, clicks bigint",
    ]
)


def fit(
    spark, features: np.ndarray, imps: np.ndarray, clicks: np.ndarray, **kwargs
) -> np.ndarray:
    """Fit a model with null categorical features and return its intercept and numeric weights."""
    rows = [(None, None, None, *x, n, c) for x, n, c in zip(features, imps, clicks)]
    examples_df = make_dataframe(spark, SCHEMA, rows)
    vocabulary = Vocabulary.of(examples_df, examples_df)
    (weights,) = fit_click_models(examples_df, vocabulary, [Variant(c=1.0)], **kwargs)
    return np.array([weights[name] for name in (INTERCEPT, *NUMERIC_FEATURES)])


def objective(
    weights: np.ndarray, features: np.ndarray, imps: np.ndarray, clicks: np.ndarray
):
    logit = weights[0] + features @ weights[1:]
    loss = clicks @ np.logaddexp(0, -logit) + (imps - clicks) @ np.logaddexp(0, logit)
    return loss + weights[1:] @ weights[1:] / 2


def make_hard_examples(kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    features = rng.random((200, len(NUMERIC_FEATURES)))
    imps = np.ones(200, dtype=int)
    clicks = rng.binomial(1, features[:, 0])
    if kind == "separable":
        features[:, 1] = 1000 * clicks
    else:
        features[0, 1], imps[0], clicks[0] = 1e11, 100, 100
    return features, imps, clicks


@pytest.mark.parametrize("kind", ["separable", "one enormous count"])
def test_fitted_weights_are_coordinate_wise_optimal(spark, kind):
    data = make_hard_examples(kind)
    weights = fit(spark, *data)
    fitted_loss = objective(weights, *data)
    perturbations = np.diag(0.01 / np.concatenate([[1], data[0].max(axis=0)]))
    for perturbation in [*perturbations, *-perturbations]:
        assert objective(weights + perturbation, *data) >= fitted_loss * (1 - 1e-7)


def test_logs_non_convergence_at_max_iterations(spark, caplog):
    weights = fit(spark, *make_hard_examples("separable"), max_iterations=2)
    assert np.isfinite(weights).all()
    assert "did not converge" in caplog.text
