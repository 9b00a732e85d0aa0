"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import importlib
from datetime import timedelta

import pytest

from clickrank.queries.listing import all_queries
from tests.comparison import assert_matches_sql
from tests.datasets import START_TIME, write_tables

QUERIES = all_queries()


def get_sql_statement(name: str) -> str | None:
    """Return the query's reference SQL from its sibling `_sql` module, or None if undefined."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_sql_statement(name), data_dir
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["recommend_top_k", "top_users_per_item", "clicked_item_report"]
)
def test_matches_sql_on_full_catalog(spark, sample_dir, override, name):
    override("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "split_summary",
        "dataset_profile",
        "top_categories_by_age",
        "item_similarity",
        "cohort_dashboard",
        "stream_recommend_requests",
    ],
)
def test_matches_sql_without_valid_sends(spark, odd_rows, tmp_path, name):
    tables = odd_rows | {"interactions": [("gone", "2", 1, START_TIME)]}
    assert_query_matches_sql(spark, name, write_tables(tmp_path, tables))


@pytest.mark.parametrize(
    "name",
    [
        "fit_stats",
        "item_cf_top_k",
        "score_catalog_by_item",
        "user_drilldown",
        "evaluate_impressions",
        "roc_auc_by_signal",
    ],
)
def test_matches_sql_with_one_test_send_and_no_history(spark, odd_rows, tmp_path, name):
    tables = odd_rows | {"interactions": [("7", "2", 1, START_TIME)]}
    assert_query_matches_sql(spark, name, write_tables(tmp_path, tables))


@pytest.mark.parametrize(
    "name",
    ["score_catalog_by_item", "user_drilldown", "refresh_recommendations", "one_hot"],
)
def test_matches_sql_with_null_attributes_and_no_candidate_items(
    spark, odd_rows, tmp_path, name
):
    tables = {
        "ad_users": [("7", None)],
        "ad_items": [("a", None, None), ("b", None, None)],
        "interactions": [
            ("7", "ab"[n % 2], 1, START_TIME + timedelta(days=n)) for n in range(10)
        ],
    }
    assert_query_matches_sql(spark, name, write_tables(tmp_path, odd_rows | tables))
