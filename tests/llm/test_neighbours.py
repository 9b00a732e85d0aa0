import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from clickrank.llm import neighbours, queries
from clickrank.llm.kernels.stable_hashing import HashFamily, Reranker, perturbations
from clickrank.llm.neighbours import SearchSettings, nearest_neighbours
from tests.llm.corpus import stored, table


def embeddings(spark, rows):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def generate_clustered_vectors(n_vectors, cluster_std):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))
    return (
        centres[rng.integers(40, size=n_vectors)]
        + cluster_std * rng.normal(size=(n_vectors, 24))
    ).astype("f")


def recall(results, vectors, k, every=20):
    """Validate each query's ranked results and return recall@k against exact search."""
    rows_by_query = defaultdict(list)
    vectors = np.array(vectors, float)
    hits = 0
    for row in sorted(results.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), every))
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            scores[[row.vec_id for row in rows]], abs=1e-11
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(rows_by_query))


def test_perturbations_start_at_query_bucket_and_never_cross_both_slot_boundaries():
    masks = perturbations(6, 48)
    assert [list(np.flatnonzero(mask)) for mask in masks[:5]] == [
        [],
        [0],
        [1],
        [0, 1],
        [2],
    ]
    assert not (masks & masks[:, ::-1]).any() and len(np.unique(masks, axis=0)) == len(
        masks
    )


def test_more_probes_improve_recall_while_scanning_few_vectors():
    vectors = generate_clustered_vectors(4000, 0.5).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    family = HashFamily(24, 4, 16, 48, 0)
    nearest = np.argsort(-vectors[:50] @ vectors.T)
    keys = family.bucket_keys(vectors)
    probes = family.probes(vectors[:50])

    def compute_recall_and_scan_ratio(n_probes):
        candidates = [
            np.flatnonzero(np.isin(keys, probe_keys[:n_probes]).any(axis=1))
            for probe_keys in probes
        ]
        hits = [
            np.isin(ranked_ids[:20], rows)
            for ranked_ids, rows in zip(nearest, candidates)
        ]
        return np.mean(hits), np.mean([len(rows) for rows in candidates]) / len(vectors)

    (base_recall, _), (multiprobe_recall, scan_ratio) = compute_recall_and_scan_ratio(
        4
    ), compute_recall_and_scan_ratio(190)
    assert multiprobe_recall > base_recall + 0.3 and scan_ratio < 0.1


@pytest.mark.parametrize("scale", [1e-60, 1, 1e60])
def test_reranker_is_exact_for_vectors_indistinguishable_in_float32(scale):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=48) + 1e-7 * rng.normal(size=(500, 48))) * scale
    rows = pa.table({"vec_id": range(500), "embedding": list(vectors)})
    reranker = Reranker(rows.slice(0, 1), 48, 10)
    reranker.show_all(rows.slice(1))
    results = reranker.found()
    assert results["vec_id"].to_pylist() == list(
        np.argsort(-vectors[1:] @ vectors[0])[:10] + 1
    )


@pytest.mark.parametrize("task_cells", [1 << 22, 24 * 70])
def test_recall_with_varying_norms_and_duplicate_vectors(spark, task_cells):
    vectors = generate_clustered_vectors(1500, 0.7) * np.random.default_rng(
        1
    ).lognormal(0, 0.4, (1500, 1)).astype("f")
    vectors[::3] = vectors[0]
    rows = embeddings(spark, enumerate(vectors))
    results = nearest_neighbours(
        rows.where("vec_id % 20 = 0"), rows, SearchSettings(10, task_cells=task_cells)
    )
    assert recall(results, vectors, 10) >= 0.95


def test_search_cost_scales_linearly_on_clusters_and_tolerates_norm_outlier(
    spark, monkeypatch
):
    metrics = []
    search_shards = neighbours.search_shards

    def search_shards_spy(shard_queries, entries, *args):
        probes = shard_queries.select(explode("keys").alias("key"))
        metrics.append(
            (probes.count() + entries.count(), probes.join(entries, "key").count())
        )
        return search_shards(shard_queries, entries, *args)

    monkeypatch.setattr(neighbours, "search_shards", search_shards_spy)
    small = generate_clustered_vectors(3000, 0.2)
    large = generate_clustered_vectors(12_000, 0.2)
    with_outlier = small * np.where(np.arange(3000) == 7, 10, 1).astype("f")[:, None]
    for vectors in small, large, with_outlier:
        # Tuning samples at most a sixth of the queries, and the shard count grows with table size.
        rows = embeddings(spark, enumerate(vectors))
        settings = SearchSettings(10, sample_queries=100, task_cells=24 * 750)
        results = nearest_neighbours(rows.where("vec_id % 5 = 0"), rows, settings)
        assert recall(results, vectors, 10, every=5) >= 0.92
        assert results.where("exhaustive").count() < len(vectors) / 20
    (shuffled_small, scanned_small), (shuffled_large, _), (_, scanned_with_outlier) = (
        metrics
    )
    assert (
        shuffled_large < 5 * shuffled_small
        and scanned_with_outlier < 2 * scanned_small < 0.3 * 600 * 3000
    )


def test_unreachable_recall_target_raises_and_exact_search_has_full_recall(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 24)).astype("f")
    rows = embeddings(spark, enumerate(vectors))
    query_rows = rows.where("vec_id % 20 = 0")
    with pytest.raises(ValueError, match="probes_per_table or set exact"):
        nearest_neighbours(
            query_rows, rows, SearchSettings(recall=1, n_tables=1, probes_per_table=1)
        )
    results = nearest_neighbours(
        query_rows, rows, SearchSettings(exact=True, task_cells=24 * 20)
    )
    assert recall(results, vectors, 20) == 1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    valid_vector_rows = [
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [2]),
        (12, [2, 5]),
        (13, [-1, 0]),
        (None, [9, 9]),
    ]
    rows = embeddings(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows]
    ).withColumns({"shard": lit(1), "band": lit(1), "score": lit(1)})
    results = nearest_neighbours(rows.where("vec_id <= 10"), rows)
    expected = [(10, 1, 11, 2, True), (10, 2, 12, 2, True), (10, 3, 13, -1, True)]
    assert sorted(map(tuple, results.collect())) == expected
    assert nearest_neighbours(rows.limit(0), rows).collect() == []
    assert nearest_neighbours(rows, rows.limit(0)).collect() == []


def test_recall_on_sample_tables(spark, sample_dir):
    vectors = [
        row["embedding"]
        for row in sorted(stored(sample_dir, "embeddings"), key=lambda r: r["vec_id"])
    ]
    assert recall(queries.embedding_neighbours(spark, sample_dir), vectors, 20) >= 0.9
