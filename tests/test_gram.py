"""Sparse and dense code paths for computing a task's partial Gram matrix of user clicks."""

import numpy as np
import pytest

from clickrank.kernels import gram
from tests.test_kernels import make_user_batch

CLICKS = np.random.default_rng(0).poisson(0.4, (100, 20))


def compute_gram_sums(width: int) -> np.ndarray:
    sums = np.zeros((20, 20))
    for tile_origin in [
        (top, left) for top in range(0, 20, width) for left in range(top, 20, width)
    ]:
        for partial_sums in gram.partial_gram(
            [make_user_batch(CLICKS)], width, tile_origin, False
        ):
            sums[partial_sums["slot"], partial_sums["other_slot"]] += partial_sums[
                "dot"
            ]
    return sums


def test_skips_dense_product_for_users_with_few_clicks(monkeypatch):
    monkeypatch.delattr(gram, "_products")
    assert np.array_equal(compute_gram_sums(20), np.triu(CLICKS.T @ CLICKS))


@pytest.mark.parametrize("width", [7, 20])
@pytest.mark.parametrize("few", [0, 6])
def test_sparse_and_dense_paths_sum_to_gram_matrix(monkeypatch, few, width):
    monkeypatch.setattr(gram, "FEW_CLICKS", few)
    assert np.array_equal(compute_gram_sums(width), np.triu(CLICKS.T @ CLICKS))
