import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickrank.llm import exact_search, queries
from clickrank.llm.exact_search import top_k_inner_products, quantise
from clickrank.llm.kernels import norm_buckets
from clickrank.llm.kernels.leaders import LONG, TopKAccumulator
from clickrank.llm.kernels.norm_buckets import Vectors
from tests.llm.corpus import run_named_sql, table


def embeddings(spark, rows, element_type=pa.int64()):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(element_type))


def brute_force(rows, query_ids, k, with_own=False):
    results = []
    for query_id in query_ids:
        scores = rows @ rows[query_id]
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable") if with_own or n != query_id
        ]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:k], 1)
        ]
    return results


def listed(df):
    return sorted(map(tuple, df.collect()))


def generate_vectors(n_vectors, dimension, length_spread, seed=0, scale=300):
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n_vectors, dimension))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.rint(
        rows * scale * rng.lognormal(0, length_spread, (n_vectors, 1))
    ).astype(int)


def assert_kernel_is_exact(rows, n_queries, k):
    vectors = Vectors(np.arange(len(rows)), rows, np.linalg.norm(rows, axis=1))
    min_scores = np.full(n_queries, LONG.min)
    actual = norm_buckets.search(
        vectors.take(slice(n_queries)), min_scores, vectors, k
    ).settle()
    expected = brute_force(rows, range(n_queries), k, with_own=True)
    assert list(zip(*actual)) == [(query, n, score) for query, _, n, score in expected]


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-9, 9))), st.integers(1, 4))
def test_top_k_accumulator_ignores_insertion_order_and_duplicates(pairs, k):
    top_k = TopKAccumulator(np.zeros(3, np.int64), k)
    for query, candidate in pairs:
        top_k.add(*np.array([[query], [candidate], [candidate % 3 - 1]]))
    for query in range(3):
        candidates = {n for query_id, n in pairs if query_id == query and n % 3}
        expected = sorted(candidates, key=lambda n: (-(n % 3), n))[:k]
        assert [
            n for query_id, n, _ in zip(*top_k.settle()) if query_id == query
        ] == expected


@pytest.mark.parametrize("scale", [0.5, 3, 1e4])
@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(st.integers(1, 6), st.sampled_from([0, 0.1, 1]), st.integers(1, 9))
def test_pruning_preserves_top_k_and_ties(scale, dimension, length_spread, k):
    assert_kernel_is_exact(
        generate_vectors(2500, dimension, length_spread, k, scale), 30, k
    )


@pytest.mark.parametrize(
    "dimension, length_spread, by_coordinates", [(3, 0, True), (48, 1, False)]
)
def test_each_pruning_strategy_skips_most_inner_products(
    monkeypatch, dimension, length_spread, by_coordinates
):
    shapes = []
    compute_products = norm_buckets._exactly

    def compute_products_spy(*args):
        shapes.append((products := compute_products(*args)).shape)
        return products

    monkeypatch.setattr(norm_buckets, "_exactly", compute_products_spy)
    assert_kernel_is_exact(generate_vectors(30_000, dimension, length_spread), 50, 5)
    assert sum(map(math.prod, shapes)) < 0.1 * 50 * 30_000
    pairwise_shapes = [shape for shape in shapes if len(shape) == 1 and shape[0]]
    assert (len(pairwise_shapes) > 0.8 * len(shapes)) == by_coordinates


@pytest.mark.parametrize("length_spread, task_cells", [(0, 1 << 22), (0.5, 8 * 40)])
def test_sharded_search_matches_brute_force_with_duplicates(
    spark, length_spread, task_cells
):
    rows = generate_vectors(1500, 8, length_spread, scale=6)
    rows[::3], rows[10] = rows[0], 0
    vectors = embeddings(spark, enumerate(rows))
    actual = top_k_inner_products(
        vectors.where("vec_id % 10 = 0"), vectors, 5, task_cells
    )
    assert listed(actual) == brute_force(rows, range(0, 1500, 10), 5)


def test_queries_skip_low_norm_shards(spark, monkeypatch):
    counts = []
    search_shards = exact_search.search_shards

    def search_shards_spy(probes, shards, *args):
        counts.extend([probes.count(), shards.select("shard").distinct().count()])
        return search_shards(probes, shards, *args)

    monkeypatch.setattr(exact_search, "search_shards", search_shards_spy)
    rows = generate_vectors(6000, 8, 1)
    vectors = embeddings(spark, enumerate(rows))
    actual = top_k_inner_products(
        vectors.where("vec_id < 100"), vectors, task_cells=8 * 150
    )
    assert listed(actual) == brute_force(rows, range(100), 5)
    n_probes, n_shards = counts
    assert n_shards >= 40 and n_probes < 0.15 * 100 * n_shards


def test_scores_are_exact_beyond_double_precision_and_clamped_on_long_overflow(spark):
    rows = [[2**30, 1], [2**30, 2], [2**30, 3], [2**40, 0], [-(2**63), 0]]
    vectors = embeddings(spark, enumerate(rows))
    actual = listed(top_k_inner_products(vectors.where("vec_id = 0"), vectors))
    expected = [(3, LONG.max), (2, 2**60 + 3), (1, 2**60 + 2), (4, LONG.min)]
    assert [row[2:] for row in actual] == expected


def test_handles_edge_case_rows(spark):
    invalid = [None, [1, None], [1, math.nan], [-math.inf, 1]]
    valid = [
        (10, [1, -0.001]),
        (10, [1, -0.001]),
        (11, []),
        (12, [0, 0]),
        (13, [0, 1, 7]),
    ]
    raw_df = embeddings(spark, [*enumerate(invalid), *valid, (None, [9])], pa.float32())
    vectors = quantise(
        raw_df.withColumns(dict.fromkeys(("shard", "length", "score"), lit("mine")))
    )
    assert listed(top_k_inner_products(vectors.where("vec_id <= 11"), vectors)) == [
        (10, 1, 11, 0),
        (10, 2, 12, 0),
        (10, 3, 13, -256),
        (11, 1, 10, 0),
        (11, 2, 12, 0),
        (11, 3, 13, 0),
    ]
    assert listed(top_k_inner_products(vectors.limit(0), vectors)) == []
    assert listed(top_k_inner_products(vectors, vectors.limit(0))) == []
    with pytest.raises(TypeError, match="quantise"):
        top_k_inner_products(raw_df, raw_df)


def test_sample_data_rankings_match_sql(spark, sample_dir):
    actual = listed(queries.exact_neighbours(spark, sample_dir))
    assert actual and actual == run_named_sql(sample_dir, "exact_neighbours")
