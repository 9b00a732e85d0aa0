"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from clickrank.config import Limit
from clickrank.operators.scoring import ClickModel
from clickrank.operators.splits import split_by_time
from clickrank.plans.training import Holdout
from clickrank.queries.rates import cold_user_preferences
from clickrank.queries.recommendations import recommend_top_k, score_impressions
from clickrank.queries.training import (
    rolling_backtest,
    train_and_evaluate,
    trained_customer_report,
)
from clickrank.sources.model_store import load_statistics
from clickrank.sources.tables import TableReader
from clickrank.streaming import monitors
from clickrank.streaming.ingestion import build_line_ingestion_job
from clickrank.streaming.serving import build_recommendation_job, build_send_scoring_job

SLOW_OPERATOR_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture
def plan_of(capsys, override):
    override("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def model(odd):
    return Holdout.of(odd.log()).model_with(odd.weights())


def test_splits_avoid_shuffles_and_later_periods_skip_log_scan(odd, plan_of):
    splits = split_by_time(odd.log())
    assert "Exchange" not in plan_of(splits.p1.rows)
    for period in splits.p2, splits.test:
        plan = plan_of(period.valid())
        assert re.search(r"PartitionFilters: \[[^\]]*stretch", plan)
        assert not re.search("Exchange|interactions", plan)


@pytest.fixture
def scans_of(spark, odd_dir, override, monkeypatch):
    """Return a function that counts a query's log scans with small-table optimizations disabled."""
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    override(Limit.UNSALTED_BYTES, 0)
    rows_read = spark.sparkContext.accumulator(0)
    original_read = TableReader.read
    n_rows = TableReader(spark, odd_dir).read("interactions").count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_with_row_count(reader, name):
        df = original_read(reader, name)
        return df.mapInArrow(count_rows, df.schema) if name == "interactions" else df

    def count_scans(query, *args) -> float:
        rows_read.value = 0
        assert query(spark, odd_dir, *args).collect()
        return rows_read.value / n_rows

    monkeypatch.setattr(TableReader, "read", read_with_row_count)
    return count_scans


@pytest.mark.parametrize(
    "query", [score_impressions, recommend_top_k, train_and_evaluate, rolling_backtest]
)
def test_log_is_scanned_at_most_four_times(scans_of, query):
    assert 1 <= scans_of(query) <= 4


def test_reports_from_saved_model_scan_log_at_most_once(scans_of, tmp_path):
    scans_of(trained_customer_report, str(tmp_path), ["u01"])
    assert scans_of(trained_customer_report, str(tmp_path), ["monitor"]) == 1
    assert scans_of(cold_user_preferences, f"{tmp_path}/model") == 0


def test_preferences_are_fitted_once_and_without_similarities(
    spark, scans_of, odd, tmp_path
):
    assert [scans_of(cold_user_preferences, str(tmp_path)) > 0 for _ in range(2)] == [
        True,
        False,
    ]
    stats = load_statistics(spark, str(tmp_path))
    with pytest.raises(ValueError, match="needs statistics with similarities"):
        ClickModel(stats, odd.weights()).recommend(stats.profiles.select("user_id"))


def test_sends_are_aggregated_before_user_join(odd, plan_of, override):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(odd.log().counts("user_id", "category"))
    assert plan.index("SortMergeJoin [user_id") < plan.index("partial_count")


def test_recommend_does_not_materialize_user_item_pairs(model, plan_of):
    plan = plan_of(model.recommend(model.users))
    assert not re.search(f"{SLOW_OPERATOR_PATTERN}|Generate|Window", plan)


def test_similarity_avoids_self_join_on_user_id(model, plan_of):
    plan = plan_of(model.stats.similarity)
    assert not re.search(f"{SLOW_OPERATOR_PATTERN}|user_id", plan)


def test_top_users_per_item_are_limited_before_shuffle(model, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(model.best_receivers(model.users))
    )


def has_unfiltered_shuffle(plan, in_shuffle: bool = False) -> bool:
    """Return whether a Range scan reaches an exchange without first passing a broadcast join."""
    name, children = plan.nodeName(), plan.children()
    if name == "Range":
        return in_shuffle
    in_shuffle = "Exchange" in name or in_shuffle and name != "BroadcastHashJoin"
    return any(
        has_unfiltered_shuffle(children.apply(i), in_shuffle)
        for i in range(children.size())
    )


def test_streams_do_not_shuffle_large_user_table_for_small_batch(
    spark, odd, model, tmp_path
):
    user_ids = spark.range(2_000_000_000).selectExpr("string(id) AS user_id")
    dimensions = user_ids.selectExpr("*", "left(user_id, 1) AS age_bucket"), odd.read(
        "ad_items"
    )
    lists = user_ids.selectExpr("*", "array(user_id) AS items")
    folder = str(tmp_path)
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in model.stats.profiles.dtypes[1:]
    }
    large_model = replace(
        model, stats=replace(model.stats, profiles=user_ids.withColumns(null_columns))
    )
    jobs = [
        (monitors.build_item_rates_job(*dimensions, folder), "interactions"),
        (monitors.build_daily_rates_job(*dimensions, folder), "interactions"),
        (monitors.build_click_counts_job(*dimensions, folder), "interactions"),
        (monitors.build_list_hits_job(*dimensions, lists, folder), "interactions"),
        (build_line_ingestion_job(*dimensions, folder), "log_lines"),
        (build_send_scoring_job(large_model, folder), "interactions"),
        (build_recommendation_job(large_model, folder), "user_requests"),
    ]
    results = [
        user_ids.distinct(),
        *[job.transform(odd.read(table)) for job, table in jobs],
    ]
    plans = [df._jdf.queryExecution().executedPlan().initialPlan() for df in results]
    assert [has_unfiltered_shuffle(plan) for plan in plans] == [True] + [False] * len(
        jobs
    )
