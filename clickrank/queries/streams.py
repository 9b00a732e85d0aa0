"""Streaming jobs that run until all available data in the source table is processed."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.lines import well_formed_sends
from clickrank.operators.ranking import unpack_lists
from clickrank.operators.scoring import ClickModel
from clickrank.plans.serving import ensure_serving_model
from clickrank.sources.model_store import load_model
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader
from clickrank.streaming import monitors
from clickrank.streaming.ingestion import build_line_ingestion_job
from clickrank.streaming.serving import build_recommendation_job, build_send_scoring_job


def stream_ingest_log_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append valid lines from incoming files to a log table and summarise it by date."""
    tables = TableReader(spark, data_dir)
    job = build_line_ingestion_job(
        *tables.dimensions(), store or create_scratch_folder(spark, "log")
    )
    return job.catch_up(tables.stream("log_lines"))


def stream_item_ctr(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update each item's smoothed CTR from the stream of sends."""
    tables = TableReader(spark, data_dir)
    job = monitors.build_item_rates_job(
        *tables.dimensions(), store or create_scratch_folder(spark, "items")
    )
    return job.catch_up(tables.stream("interactions"))


def stream_daily_ctr(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute daily CTR by age bucket and category, including late-arriving sends."""
    tables = TableReader(spark, data_dir)
    job = monitors.build_daily_rates_job(
        *tables.dimensions(), store or create_scratch_folder(spark, "days")
    )
    return job.catch_up(tables.stream("interactions"))


def stream_click_matrix(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert click counts per user-item pair from the stream of sends."""
    tables = TableReader(spark, data_dir)
    job = monitors.build_click_counts_job(
        *tables.dimensions(), store or create_scratch_folder(spark, "clicks")
    )
    return job.catch_up(tables.stream("interactions"))


def stream_list_hits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally track users who clicked an item from their exported recommendation list."""
    tables = TableReader(spark, data_dir)
    recommendations = unpack_lists(tables.read("exported_lists"))
    job = monitors.build_list_hits_job(
        *tables.dimensions(),
        recommendations,
        store or create_scratch_folder(spark, "hits"),
    )
    return job.catch_up(tables.stream("interactions"))


def stream_score_impressions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score sends from incoming files using a saved model built on the full log."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "scoring")
    job = build_send_scoring_job(
        _ensure_and_load_model(tables, f"{store_dir}/model"), f"{store_dir}/scores"
    )
    return job.after(well_formed_sends).catch_up(tables.stream("log_lines"))


def stream_recommend_requests(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return one response per streamed request using a saved model built on the full log."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "requests")
    job = build_recommendation_job(
        _ensure_and_load_model(tables, f"{store_dir}/model"), f"{store_dir}/answers"
    )
    return job.catch_up(tables.stream("user_requests"))


def _ensure_and_load_model(tables: TableReader, model_dir: str) -> ClickModel:
    ensure_serving_model(tables.log(), tables.weights(), model_dir)
    return load_model(tables.spark, model_dir)
