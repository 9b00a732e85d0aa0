"""Lower each size limit to force its fallback strategy and check that results are unchanged."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from clickrank.config import Limit
from clickrank.operators.baselines import by_latent_factors
from clickrank.operators.classifier import Variant, fit_click_models
from clickrank.operators.encoding import Catalog, Vocabulary
from clickrank.operators.factors import Factors, factorize
from clickrank.operators.joins import lookup
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.ordering import with_row_number
from clickrank.schemas import ATTRIBUTES, ITEMS_SCHEMA, NUMERIC_FEATURES, PAIR_KEYS
from tests import brute_force as slow
from tests.comparison import assert_rows, rows_of
from tests.datasets import make_dataframe
from tests.test_queries_match_sql import assert_query_matches_sql


@pytest.fixture
def nothing_is_small(override):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    override("spark.sql.adaptive.coalescePartitions.enabled", "false")
    override(Limit.SMALL_TABLE_BYTES, 0)
    override(Limit.UNSALTED_BYTES, 0)
    override(Limit.TASK_ROWS, 40)


@pytest.mark.parametrize(
    "name",
    [
        "similar_items_top_k",
        "recommend_top_k",
        "top_users_per_item",
        "score_catalog_by_item",
        "clicked_item_report",
        "score_impressions",
    ],
)
def test_query_matches_sql_when_catalog_exceeds_broadcast_limit(
    spark, odd_dir, override, name
):
    override(Limit.DENSE_CELLS, 20 * 20)
    assert_query_matches_sql(spark, name, odd_dir)


def test_latent_factors_of_large_catalog_fit_in_broadcast(spark):
    matrix = ClickMatrix(Catalog(spark.range(0), size=100_000), spark.range(0))
    assert by_latent_factors(matrix, Factors.none(spark)).fits_broadcast


def test_factors_match_reference_when_catalog_exceeds_dense_limit(
    odd, odd_dir, override
):
    override(Limit.DENSE_CELLS, 20 * 20)
    data, log = slow.DenseData(odd_dir), odd.log()
    matrix = ClickMatrix.of(log, Catalog.of(log.items))
    grid = by_latent_factors(matrix, factorize(matrix, log.users, rank=6))
    scores = slow.low_rank_approximation(data.clicks(data.sends), 6)
    expected = {
        (data.user_ids[u], data.item_ids[i], scores[u, i]) for u, i, _ in data.sends
    }
    assert_rows(
        grid.scores_at(log.valid().select(*PAIR_KEYS)).select(*PAIR_KEYS, "score"),
        expected,
        1e-6,
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name", ["enrich_impressions", "temporal_split", "one_hot", "item_cf_scores"]
)
def test_query_matches_sql_with_shuffle_joins_and_distributed_sort(
    spark, odd_dir, name
):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_spreads_hot_key_across_partitions(spark, override, hot_key):
    override(Limit.TASK_ROWS, 500)
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS key"
    facts = spark.range(24_000, numPartitions=24).selectExpr(key_expr)
    lookup_table = spark.range(12_000).selectExpr("id AS key", "-id AS value")
    joined = lookup(facts, lookup_table, ["key"], "left")
    assert_rows(joined, facts.join(lookup_table, "key", "left"))
    partition_sizes = [
        size for _, size in rows_of(joined.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 24_000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joins_small_fact_table_to_large_lookup_table(spark, how):
    facts = make_dataframe(spark, "key bigint", [(1,), (1,), (-5,), (None,)])
    lookup_table = spark.range(2_000_000).selectExpr("id AS key", "-id AS value")
    matches = make_dataframe(spark, "key bigint, value bigint", [(1, -1)])
    assert_rows(
        lookup(facts, lookup_table, ["key"], how), facts.join(matches, "key", how)
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_row_numbers_are_contiguous_with_many_duplicate_rows(spark):
    rows = spark.range(3000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, id, 1500) AS key"
    )
    keys = sorted(key for (key,) in rows_of(rows))
    assert_rows(with_row_number(rows, ["key"], "pos"), zip(keys, range(3000)))


def test_mllib_weights_match_newton_solver(spark, override):
    rng = np.random.default_rng(5)
    columns = [f"{name} string" for name in ATTRIBUTES]
    columns += [f"{name} double" for name in NUMERIC_FEATURES]
    rows = []
    for values in rng.normal(size=(300, len(NUMERIC_FEATURES))):
        categories = rng.choice(np.array(["a", "b", None]), size=len(ATTRIBUTES))
        clicks = rng.binomial(3, slow.sigmoid(values[0] + (categories[1] == "a")))
        rows.append((*categories, *values, 3, clicks))
    examples = make_dataframe(
        spark, ", ".join([*columns, "imps bigint", "clicks bigint"]), rows
    )
    vocabulary = Vocabulary.of(examples, examples)
    variants = [Variant(c=0.5, dropped=("item_ctr", "age_bucket"))]

    (newton_model,) = fit_click_models(examples, vocabulary, variants)
    override(Limit.NEWTON_INPUTS, 0)
    (mllib_model,) = fit_click_models(examples, vocabulary, variants)
    assert_rows(mllib_model.table, newton_model.table, 1e-5)
    assert newton_model["item_ctr"] == 0
    assert newton_model["user_ctr"] == pytest.approx(1, abs=0.3)


@pytest.mark.parametrize("repeats", [5_000_000, 50_000_000])
@pytest.mark.parametrize("n_items, dense_cells", [(60, 3600), (60, 0), (150, 0)])
def test_factorization_is_numerically_stable_with_outlier_click_count(
    spark, override, repeats, n_items, dense_cells
):
    override(Limit.DENSE_CELLS, dense_cells)
    clicks = np.random.default_rng(2).poisson(0.3, size=(400, n_items))
    clicks[5, 30] = repeats
    items = [(f"i{n:03}", None, None) for n in range(n_items)]
    rows = [
        {
            "user_id": str(user),
            "clicked": [{"slot": s, "n": n} for s, n in enumerate(row) if n],
        }
        for user, row in enumerate(clicks.tolist())
    ]
    schema = "user_id string, clicked array<struct<slot int, n bigint>>"
    catalog = Catalog.of(make_dataframe(spark, ITEMS_SCHEMA, items))
    matrix = ClickMatrix(
        catalog, spark.createDataFrame(pa.Table.from_pylist(rows), schema)
    )
    factors = sorted(factorize(matrix, matrix.rows, rank=20).items.collect())
    vectors = np.array([row.factors for row in factors])
    # The outlier cell needs rtol because its floating-point resolution is about 1e-8.
    scores = clicks @ vectors @ vectors.T
    assert np.allclose(
        scores, slow.low_rank_approximation(clicks, 20), rtol=1e-14, atol=1e-7
    )


def test_oversized_model_raises_instead_of_truncating(odd, override):
    log = odd.log()
    matrix = ClickMatrix.of(log, Catalog.of(log.items))
    for limit in Limit.DENSE_CELLS, Limit.FACTOR_CELLS, Limit.MODEL_LABELS:
        override(limit, 10)
    with pytest.raises(ValueError, match="maxFactorCells"):
        factorize(matrix, log.users, rank=6)
    with pytest.raises(ValueError, match="maxModelLabels"):
        assert Vocabulary.of(log.users, log.items).features


def test_large_catalog_without_clicks_has_no_factors(odd, override):
    override(Limit.DENSE_CELLS, 0)
    log = odd.log().where(col("clicked") == 0)
    assert (
        factorize(ClickMatrix.of(log, Catalog.of(log.items)), log.users, rank=6).sigma
        == ()
    )
