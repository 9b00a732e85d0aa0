"""Queries that read, write and audit exported recommendations and evaluate them by cohort."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import audits
from clickrank.operators import cohorts as cohort_operators
from clickrank.operators.metrics import user_metrics
from clickrank.operators.ranking import (
    rankings_to_lists,
    explode_lists,
    pack_lists,
    unpack_lists,
)
from clickrank.operators.splits import Splits, split_by_time
from clickrank.plans import dashboard
from clickrank.plans.serving import ListTable
from clickrank.queries.shared import build_serving_model
from clickrank.sources.csv_files import read_export, write_export
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader


def read_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the exported lists through CSV and explode them to one row per user and rank."""
    export_dir = _export(TableReader(spark, data_dir).read("exported_lists"))
    return explode_lists(unpack_lists(read_export(spark, export_dir)))


def write_recommendations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write one CSV row of up to 10 item IDs per test user and read the rows back."""
    lists, splits = _load_lists_and_splits(spark, data_dir)
    return read_export(spark, _export(pack_lists(lists, splits.test.audience()), store))


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export format violations and mismatches with the test audience, per user."""
    lists, splits = _load_lists_and_splits(spark, data_dir)
    return audits.find_export_problems(lists, splits.history, splits.test)


def exposure_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported items with a test impression at each rank; only these can count as hits."""
    lists, splits = _load_lists_and_splits(spark, data_dir)
    return audits.exposure_by_rank(lists, splits.test)


def recall_ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall@10 and NDCG@10 for each test user's exported list."""
    lists, splits = _load_lists_and_splits(spark, data_dir)
    return user_metrics(lists, splits.test.activity())


def matched_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who clicked an item on their exported list, with the matching items."""
    lists, splits = _load_lists_and_splits(spark, data_dir)
    return cohort_operators.matched_items(lists, splits.test)


def cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test user to a cohort (warm/cold, hit/miss) and add the cohort size."""
    lists, splits = _load_lists_and_splits(spark, data_dir)
    user_cohorts = cohort_operators.assign_cohorts(
        lists, splits.history.counts("user_id"), splits.test
    )
    return cohort_operators.with_cohort_size(user_cohorts)


def cohort_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and lift for warm and cold users from the CSV export."""
    tables = TableReader(spark, data_dir)
    return dashboard.cohort_dashboard(
        tables.log(), _export(tables.read("exported_lists"))
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each test user's exported and live recommendations."""
    model, test_log = build_serving_model(spark, data_dir)
    exported_lists = unpack_lists(TableReader(spark, data_dir).read("exported_lists"))
    return audits.list_drift(
        exported_lists, rankings_to_lists(model.recommend(test_log.audience()))
    )


def refresh_recommendations(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert new lists for the test users into a table seeded from the export, and return it."""
    table = ListTable(spark, store or create_scratch_folder(spark, "lists"))
    if not table.exists():
        table.replace(TableReader(spark, data_dir).read("exported_lists"))
    model, test_log = build_serving_model(spark, data_dir)
    table.upsert(pack_lists(rankings_to_lists(model.recommend(test_log.audience()))))
    return table.read()


def _load_lists_and_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Splits]:
    tables = TableReader(spark, data_dir)
    return unpack_lists(tables.read("exported_lists")), split_by_time(tables.log())


def _export(packed_lists: DataFrame, store: str | None = None) -> str:
    export_dir = store or create_scratch_folder(packed_lists.sparkSession, "export")
    write_export(packed_lists, export_dir)
    return export_dir
