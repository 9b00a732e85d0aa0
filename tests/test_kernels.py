"""Compare the executor-side matrix kernels with dense NumPy on random matrices with many ties."""

import subprocess
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from clickrank.kernels import blocks, gram, logistic, scoring, sparse

CLICKED_TYPE = pa.list_(pa.struct([("slot", pa.int32()), ("n", pa.int64())]))
TRAITS_TYPE = pa.list_(pa.struct([("code", pa.int32()), ("value", pa.float64())]))

hypothesis_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)


@st.composite
def click_matrices(draw) -> np.ndarray:
    shape = draw(st.integers(1, 120)), draw(st.integers(1, 25))
    rng = np.random.default_rng(draw(st.integers(0, 1000)))
    return rng.poisson(draw(st.sampled_from([0.0, 0.05, 0.5, 4.0])), size=shape)


def make_user_batch(clicks: np.ndarray) -> pa.RecordBatch:
    """Build a batch of users with every item as a scoring target. Trait 1 matches no item."""
    slots = range(clicks.shape[1])
    clicked = [[(slot, row[slot]) for slot in slots if row[slot]] for row in clicks]
    return pa.record_batch(
        {
            "user_id": [f"u{user:03}" for user in range(len(clicks))],
            "clicked": pa.array(clicked, CLICKED_TYPE),
            "traits": pa.array(
                [[(0, user % 3), (1, 9.0)] for user in range(len(clicks))], TRAITS_TYPE
            ),
            "targets": [[{"slot": slot} for slot in slots]] * len(clicks),
        }
    )


def make_block_and_scores(clicks: np.ndarray) -> tuple[scoring.Block, np.ndarray]:
    """Build an item block and its expected scores.

    Items cycle through three trait values, and adjacent items have a similarity of 0.5.
    """
    n_items = clicks.shape[1]
    slots = np.arange(n_items)
    tables = {
        "items": pa.table(
            {
                "slot": slots,
                "item_id": [f"i{slot:02}" for slot in slots],
                "traits": pa.array(
                    [[(0, float(slot % 3))] for slot in slots], TRAITS_TYPE
                ),
            }
        ).take(slots[::-1]),
        "similarity": pa.table(
            {
                "slot": slots[:-1],
                "other_slot": slots[1:],
                "sim": np.full(n_items - 1, 0.5),
            }
        ),
    }
    similarity = (np.eye(n_items, k=1) + np.eye(n_items, k=-1)) / 2
    scores = np.outer(np.arange(len(clicks)) % 3, slots % 3) - 2 * clicks @ similarity
    return scoring.build_block(tables, n_items, cf_weight=-2, svd_weight=1), scores


def rank_unclicked_items(scores: np.ndarray, clicks: np.ndarray) -> list[int]:
    return [n for n in np.argsort(-scores, kind="stable") if not clicks[n]]


@hypothesis_settings
@given(click_matrices(), st.integers(0, 12))
def test_top_items(clicks, k):
    block, scores = make_block_and_scores(clicks)
    for user, ranked in enumerate(
        scoring.top_items(block, make_user_batch(clicks), k).to_pylist()
    ):
        top_slots = rank_unclicked_items(scores[user], clicks[user])[:k]
        expected = [(f"i{slot:02}", scores[user, slot]) for slot in top_slots]
        assert [(entry["item_id"], entry["score"]) for entry in ranked] == expected


@hypothesis_settings
@given(click_matrices())
def test_scores_target_pairs_without_computing_full_grid(clicks):
    block, scores = make_block_and_scores(clicks)
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(scoring, "score_steps")
        patch.setattr(sparse, "PRODUCTS_PER_STEP", 50)
        actual = scoring.scores_at(block, make_user_batch(clicks)).to_pylist()
    assert [
        [entry["score"] for entry in entries] for entries in actual
    ] == scores.tolist()


@hypothesis_settings
@given(click_matrices())
def test_items_ahead(clicks):
    block, scores = make_block_and_scores(clicks)
    for user, counts in enumerate(
        scoring.items_ahead(block, make_user_batch(clicks)).to_pylist()
    ):
        ranked_slots = rank_unclicked_items(scores[user], clicks[user])
        assert [counts[slot]["ahead"] for slot in ranked_slots] == list(
            range(len(ranked_slots))
        )


@hypothesis_settings
@given(click_matrices(), st.integers(1, 9), st.integers(0, 12))
def test_merged_sparse_block_results_match_single_dense_block(clicks, block_width, k):
    n_items = clicks.shape[1]
    users = make_user_batch(clicks)
    tables = [
        pa.table(
            {
                "block": [blocks.USERS_BLOCK_ID] * len(users),
                "user": users.to_struct_array(),
            }
        )
    ]
    for start in range(0, n_items, block_width):
        slots = range(start, min(start + block_width, n_items))
        traits = pa.array([[(0, float(slot % 3))] for slot in slots], TRAITS_TYPE)
        items = pa.table(
            {"slot": slots, "item_id": [f"i{n:02}" for n in slots], "traits": traits}
        )
        adjacency = [
            [{"slot": n, "sim": 0.5} for n in slots if abs(n - m) == 1]
            for m in range(n_items)
        ]
        adjacency = pa.table(
            {
                "block": [start] * n_items,
                "slot": range(n_items),
                "neighbours": adjacency,
            }
        )
        tables.append(
            pa.table({"block": [start] * len(slots), "item": items.to_struct_array()})
        )
        tables.append(
            adjacency.filter(
                [len(neighbours) > 0 for neighbours in adjacency["neighbours"]]
            )
        )
    batches = (
        pa.concat_tables(tables, promote_options="default")
        .combine_chunks()
        .to_batches(7)
    )

    reader = blocks.BlockReader(n_items, None, -2, 1)
    dense_block = make_block_and_scores(clicks)[0]
    top_k_fns = partial(scoring.top_items, k=k), partial(blocks.best_of, k=k)
    for kernel, merge in top_k_fns, (scoring.scores_at, blocks.all_of):
        (actual,) = reader.reduce(
            batches, partial(blocks.per_user, kernel=kernel, merge=merge)
        )
        assert actual["entries"].to_pylist() == kernel(dense_block, users).to_pylist()


def test_ties_break_by_smaller_item_id_regardless_of_block_order():
    rankings = [
        pa.array([[{"item_id": item_id, "score": 1.0}]]) for item_id in ("é", "z")
    ]
    for left, right in rankings, rankings[::-1]:
        assert blocks.best_of(left, right, 1).to_pylist() == [
            [{"item_id": "z", "score": 1.0}]
        ]


@hypothesis_settings
@given(click_matrices(), st.integers(1, 5))
def test_top_users_returns_bounded_superset_of_top_k(clicks, k):
    block, scores = make_block_and_scores(clicks)
    shuffled_users = make_user_batch(clicks).take(
        np.random.default_rng(0).permutation(len(clicks))
    )
    candidates = scoring.top_users(block, shuffled_users, k).to_pylist()
    for slot in range(clicks.shape[1]):
        actual = {
            int(row["user_id"][1:])
            for row in candidates
            if row["item_id"] == f"i{slot:02}"
        }
        eligible = rank_unclicked_items(scores[:, slot], clicks[:, slot])
        assert set(eligible[:k]) <= actual <= set(eligible)
        assert len(actual) <= 2 * k + scoring.USERS_PER_STEP


@hypothesis_settings
@given(
    click_matrices(),
    st.sampled_from([4, 25, 1000]),
    st.sampled_from([0, gram.MAX_PENDING]),
)
def test_gram_tiles_sum_to_upper_triangle(clicks, width, max_pending):
    n_items = clicks.shape[1]
    users = make_user_batch(clicks)
    tile_origins = [
        (top, left)
        for top in range(0, n_items, width)
        for left in range(top, n_items, width)
    ]
    sums = np.zeros((n_items, n_items, 2))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(gram, "MAX_PENDING", max_pending)
        for tile_origin in tile_origins:
            for partial_sums in gram.partial_gram(
                [users[:50], users[50:]], width, tile_origin, True
            ):
                for cell in partial_sums.to_pylist():
                    sums[cell["slot"], cell["other_slot"]] += (
                        cell["dot"],
                        cell["co_users"],
                    )
    assert np.array_equal(sums[..., 0], np.triu(clicks.T @ clicks))
    assert np.array_equal(sums[..., 1], np.triu(np.sign(clicks).T @ np.sign(clicks)))


def test_gradient_and_hessian_match_finite_differences():
    batch = pa.record_batch(
        {
            "x": [0.5, -2.0, 1.0],
            "label": [2, None, 3],
            "imps": [1, 4, 2],
            "clicks": [1, 1, 0],
        }
    )
    step = 1e-6
    weights = np.array([0.3, -0.7, 0.2, 1.1])
    models = np.vstack([weights, weights + step * np.eye(4)])
    (partial_sums,) = logistic.partial_derivatives(
        [batch[:1], batch[1:]], ["x"], ["label"], models
    )
    sums = partial_sums["value"].to_numpy().reshape(len(models), -1)
    finite_diffs = (sums[1:] - sums[0]) / step
    assert finite_diffs[:, 0] == pytest.approx(sums[0, 1:5], abs=1e-5)
    assert finite_diffs[:, 1:5].ravel() == pytest.approx(sums[0, 5:], abs=1e-5)


def test_kernels_unpickle_without_package_installed():
    pickled_kernels = cloudpickle.dumps(
        (blocks.BlockReader, scoring.top_items, gram.partial_gram)
    )
    script = "import pickle, sys; sys.modules['clickrank'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_kernels, check=True)


@pytest.mark.parametrize("density", [0, 0.02, 0.9])
def test_sparse_dense_product_matches_numpy_at_any_density(density):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 5, (40, 60)) * (rng.random((40, 60)) < density)
    rows, columns = np.nonzero(counts)
    csr = sparse.SparseRows(
        np.searchsorted(rows, np.arange(41)), columns, counts[rows, columns]
    )
    matrix = rng.random((60, 50))
    row_slice = slice(5, 35)
    np.testing.assert_allclose(
        csr.times_dense(row_slice, matrix), counts[row_slice] @ matrix, 1e-12
    )
