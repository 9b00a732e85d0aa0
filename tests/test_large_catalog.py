"""Scoring a 20,000-item catalog under the default limits."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, spark_partition_id

from clickrank.config import Limit
from clickrank.operators.encoding import Catalog
from clickrank.operators.factors import Factors
from clickrank.operators.grid import ScoreGrid
from clickrank.operators.item_blocks import (
    MAX_CELLS_PER_NON_ZERO,
    ItemBlocks,
    store_users,
)
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.ranking import explode_rankings
from clickrank.operators.similarity import cosine_similarity
from clickrank.sources.scratch import materialize
from tests.comparison import assert_rows, rows_of
from tests.datasets import make_dataframe

N_ITEMS, N_USERS = 20_000, 300


@pytest.fixture(scope="module")
def clicks():
    """Generate a user-item click matrix with a few popular items and a long tail."""
    click_rates = np.where(np.arange(N_ITEMS) % 500 == 0, 0.2, 0.001)
    return np.random.default_rng(0).poisson(click_rates, (N_USERS, N_ITEMS))


@pytest.fixture(scope="module")
def loadings():
    return np.random.default_rng(1).normal(size=(N_ITEMS, 3)) / 10


@pytest.fixture(scope="module")
def scores(clicks, loadings):
    normalized = clicks / np.maximum(np.linalg.norm(clicks, axis=0), 1)
    return clicks @ normalized.T @ normalized + 2 * clicks @ loadings @ loadings.T


@pytest.fixture(scope="module")
def grid(spark, clicks, loadings):
    items_df = spark.range(N_ITEMS).selectExpr(
        "int(id) AS slot", "lpad(id, 5, '0') AS item_id"
    )
    clicked = [
        [{"slot": s, "n": row[s]} for s in np.flatnonzero(row)] for row in clicks
    ]
    rows = pa.table({"user_id": list(map(str, range(N_USERS))), "clicked": clicked})
    schema = "user_id string, clicked array<struct<slot int, n bigint>>"
    matrix = ClickMatrix(
        Catalog(items_df, N_ITEMS), spark.createDataFrame(rows, schema)
    )
    vectors_df = spark.createDataFrame(
        pa.table({"slot": range(N_ITEMS), "factors": list(loadings)})
    )
    similarity_df = materialize(cosine_similarity(matrix), "similarity")
    factors = Factors((3.0, 2.0, 1.0), vectors_df)
    return ScoreGrid(
        matrix.catalog, matrix.rows_of, None, similarity_df, factors, svd_weight=2
    )


def rank_unclicked_items(scores, clicks):
    ranked_items = np.argsort(-scores.round(9), kind="stable")
    return ranked_items[clicks[ranked_items] == 0]


def test_top_items_writes_users_once_and_never_collects_similarity(
    spark, grid, clicks, scores, monkeypatch
):
    users_df = spark.range(N_USERS).selectExpr("string(id) AS user_id")
    written_cols = []
    collected_cols = []

    def spy_on(cls, method, callback):
        original = getattr(cls, method)
        monkeypatch.setattr(
            cls,
            method,
            lambda self, *args, **kwargs: callback(self)
            or original(self, *args, **kwargs),
        )

    spy_on(
        DataFrameWriter,
        "parquet",
        lambda writer: written_cols.extend(writer._df.columns),
    )
    for method in "toArrow", "collect":
        spy_on(type(users_df), method, lambda df: collected_cols.extend(df.columns))
    expected = [
        (str(user), rank, f"{item:05}", scores[user, item])
        for user in range(N_USERS)
        for rank, item in enumerate(
            rank_unclicked_items(scores[user], clicks[user])[:10], 1
        )
    ]
    rankings_df = explode_rankings(grid.top_items(users_df, 10))
    assert_rows(rankings_df.select("user_id", "rank", "item_id", "score"), expected)
    assert written_cols.count("user_id") == 1
    assert not {"sim", "neighbours"} & set(collected_cols)


def test_scores_and_ranks_pairs_across_blocks(spark, grid, clicks, scores):
    ranked = list(rank_unclicked_items(scores[7], clicks[7]))
    items = [
        ranked[0],
        ranked[500],
        min(ranked),
        max(ranked),
        np.flatnonzero(clicks[7])[0],
    ]
    pairs_df = make_dataframe(
        spark, "user_id string, item_id string", [("7", f"{n:05}") for n in items]
    )
    rank_by_item = {item: rank for rank, item in enumerate(ranked, 1)}
    expected = [(f"{n:05}", rank_by_item.get(n), scores[7, n]) for n in items]
    assert_rows(
        grid.scores_at(grid.ranks_at(pairs_df)).select("item_id", "rank", "score"),
        expected,
    )
    assert grid.scores_at(pairs_df.limit(0)).isEmpty()


def test_blocks_are_sized_by_non_zero_count(grid, override):
    override(Limit.DENSE_CELLS, 200**2)
    blocks = ItemBlocks.of(grid.catalog.items, grid.similarity, N_ITEMS)
    sizes = (
        blocks.links.selectExpr("block", "size(neighbours) AS n")
        .groupBy("block")
        .sum("n")
    )
    sizes = [size for _, size in rows_of(sizes)]
    diagonal_count = grid.similarity.where("slot = other_slot").count()
    assert sum(sizes) == 2 * grid.similarity.count() - diagonal_count
    assert (
        len(sizes) < 120
        and max(sizes) < 200**2 / MAX_CELLS_PER_NON_ZERO + diagonal_count
    )


def test_each_shard_reads_all_blocks_in_one_partition_without_shuffle(
    spark, grid, override, capsys
):
    override(Limit.TASK_ROWS, 100)
    users_df = spark.range(N_USERS).selectExpr("string(id) AS user_id")
    blocks = ItemBlocks.of(grid.catalog.items, grid.similarity, N_ITEMS)
    sharded_df = blocks.per_shard(
        store_users(grid.describe_users(users_df)), lambda df: df
    )
    sharded_df.explain()
    assert " Exchange" not in capsys.readouterr().out
    count_exprs = count("user.user_id"), count("item.slot")
    partition_counts = rows_of(
        sharded_df.groupBy(spark_partition_id()).agg(*count_exprs)
    )
    assert sum(n_users for _, n_users, _ in partition_counts) == N_USERS
    assert all(
        n_users <= 110 and n_items == N_ITEMS
        for _, n_users, n_items in partition_counts
    )


def test_top_items_are_correct_when_block_scan_is_split(
    spark, grid, clicks, scores, override
):
    override("spark.sql.files.maxPartitionBytes", 20_000)
    rankings_df = explode_rankings(
        grid.top_items(make_dataframe(spark, "user_id string", [("7",)]), 10)
    )
    top_items = rank_unclicked_items(scores[7], clicks[7])[:10]
    assert_rows(
        rankings_df.select("rank", "item_id"),
        [(rank, f"{item:05}") for rank, item in enumerate(top_items, 1)],
    )
