import itertools
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pmod,
    xxhash64,
)

from clickrank.config import Limit
from clickrank.llm import queries
from clickrank.llm.kernels.splitting import Node, descend, hypergeometric
from clickrank.llm.mixing import MixSettings, cycling_weights, mixed_documents, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    index_by_id,
    make_edge_case_documents,
    run_named_sql,
    table,
)

SETTINGS = MixSettings(block_words=12, min_shards=300)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = (
        ["web"] * 900
        + ["books"] * 300
        + [None] * 200
        + ["rare"] * 20
        + ["unwanted"] * 50
    )
    rows = [(n, "w " * rng.randint(0, 12), source) for n, source in enumerate(sources)]
    weights = [
        ("web", 1),
        ("web", 0.5),
        ("books", 2),
        (None, 1),
        ("rare", 5),
        ("absent", 9),
        ("unwanted", None),
    ]
    return (
        table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()),
        table(spark, weights, source=pa.string(), weight=pa.float64()),
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(*corpus, SETTINGS)


def test_split_tree_assigns_each_draw_once_with_hypergeometric_variance():
    counts = np.array([30_000, 10_000, 7])
    root = Node(0, 0, 401, np.cumsum(counts) - counts, counts)
    leaves = [
        leaf for node in descend(root, 3, seed=1) for leaf in descend(node, 99, seed=1)
    ]
    draws = [
        [
            d
            for start, n in zip(leaf.firsts, leaf.counts)
            for d in range(start, start + n)
        ]
        for leaf in leaves
    ]
    assert [leaf.low for leaf in leaves] == list(range(401))
    assert sorted(d for shard in draws for d in shard) == list(range(counts.sum()))
    assert {len(shard) for shard in draws} == {99, 100}
    first_block_counts = [sum(d < counts[0] for d in shard) for shard in draws]
    assert np.var(first_block_counts) == pytest.approx(100 * 0.75 * 0.25, rel=0.2)


def test_hypergeometric_matches_exact_distribution_and_supports_large_counts():
    rng = np.random.default_rng(0)
    blocks = [0, 0, 0, 1, 1, 2]
    subsets = [
        tuple(np.bincount(subset, minlength=3))
        for subset in itertools.combinations(blocks, 3)
    ]
    observed = Counter(
        tuple(hypergeometric(rng, np.bincount(blocks), 3)) for _ in range(20_000)
    )
    assert observed == pytest.approx(Counter(subsets * 1000), rel=0.1)
    large_sample = hypergeometric(rng, np.array([3 * 10**12, 10**12]), 10**12)
    assert large_sample.sum() == 10**12 and large_sample[1] == pytest.approx(
        10**12 / 4, rel=1e-4
    )


def test_mix_matches_sequential_scan_of_each_shuffled_source(mix):
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    block = pmod(xxhash64("doc_id", lit(0)), ceil(col("source_size") / 12))
    candidates = mix.targets.where("size > 0").withColumn(
        "epoch", explode(lit([0, 1, 2]))
    )
    sort_keys = (
        "epoch",
        xxhash64(source_key, block, "epoch", lit(0)),
        xxhash64(lit(0), "doc_id"),
    )
    words_by_source, expected = Counter(), []
    for row in candidates.orderBy(*sort_keys).collect():
        if words_by_source[row.source] + row.size / 2 <= row.target:
            expected.append((row.doc_id, row.epoch))
        words_by_source[row.source] += row.size
    assert sorted(mix.placements.select("doc_id", "epoch").collect()) == sorted(
        expected
    )


def test_excess_from_capped_sources_is_redistributed_by_weight(mix):
    sizes = dict(mix.targets.select("source", "source_size").collect())
    words_per_weight = (sum(sizes.values()) - 3 * sizes["rare"]) / 4
    expected = {
        "web": words_per_weight,
        "books": 2 * words_per_weight,
        None: words_per_weight,
        "rare": 3 * sizes["rare"],
        "unwanted": 0,
    }
    assert dict(mix.targets.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_sources_reach_targets_and_sample_documents_evenly(mix):
    sample_counts = Counter(row.doc_id for row in mix.placements.collect())
    rows_by_source = defaultdict(list)
    for row in mix.targets.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        counts = [sample_counts[row.doc_id] for row in rows if row.size]
        assert max(counts) <= min(3, min(counts) + 1)
        assert (
            abs(
                sum(sample_counts[row.doc_id] * row.size for row in rows)
                - rows[0].target
            )
            <= 12 / 2
        )
        assert not any(sample_counts[row.doc_id] for row in rows if not row.size)


def test_every_shard_has_contiguous_ordered_positions(mix):
    shards = defaultdict(list)
    for row in mixed_documents(mix).collect():
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(300))
    assert all(
        [row.position for row in rows] == list(range(len(rows)))
        for rows in shards.values()
    )
    assert (
        max(
            Counter(
                (r.doc_id, r.epoch) for rows in shards.values() for r in rows
            ).values()
        )
        == 1
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus, mix, override):
    docs, weights = corpus
    placements = set(mix.placements.collect())
    reseeded_settings = MixSettings(block_words=12, min_shards=300, seed=1)
    assert (
        set(plan_mix(docs, weights, reseeded_settings).placements.collect())
        != placements
    )
    override(Limit.TASK_ROWS, 10)
    assert (
        set(plan_mix(docs.repartition(7), weights, SETTINGS).placements.collect())
        == placements
    )


def test_exceeding_source_limit_requires_more_trees_and_selects_same_documents(
    corpus, mix
):
    with pytest.raises(ValueError, match="n_trees"):
        plan_mix(*corpus, replace(SETTINGS, max_tree_sources=2))
    multi_tree_mix = plan_mix(*corpus, replace(SETTINGS, max_tree_sources=2, n_trees=3))
    samples = [
        plan.placements.select("doc_id", "epoch").collect()
        for plan in (mix, multi_tree_mix)
    ]
    assert sorted(samples[0]) == sorted(samples[1])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert dict(cycling_weights(docs, (1, 2, 3)).collect()) == {
        "": 1,
        "a": 2,
        "b": 3,
        None: 1,
    }
    plan = queries.standard_mix(docs)
    assert sorted(index_by_id(plan.targets)) == EDGE_CASE_IDS
    rows = mixed_documents(plan).collect()
    assert Counter(row.doc_id for row in rows) == {-6: 1, 4: 3, 5: 3, 2**62: 3}
    assert {(row.size, row.epoch) for row in rows} == {
        ("mine", 0),
        ("mine", 1),
        ("mine", 2),
    }
    assert mixed_documents(queries.standard_mix(docs.limit(0))).collect() == []


def test_sample_data_mix_targets_match_sql(spark, sample_dir):
    rows = sorted(queries.source_mix(spark, sample_dir).collect())
    assert np.array([row[:4] for row in rows]) == pytest.approx(
        np.array(run_named_sql(sample_dir, "mix_targets"))
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
