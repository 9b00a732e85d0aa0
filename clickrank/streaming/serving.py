"""Streaming inference with a fixed model. Item data is prepared once and shared by all batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clickrank.config import LIST_LENGTH
from clickrank.functions.lists import join_ids
from clickrank.operators.log import SendLog
from clickrank.operators.scoring import ClickModel
from clickrank.schemas import SEND_COLUMNS, SENDS_SCHEMA
from clickrank.sources.commits import CommitLog
from clickrank.streaming.job import StreamJob
from clickrank.streaming.sinks import AppendTable


def build_send_scoring_job(model: ClickModel, output_dir: str) -> StreamJob:
    """Build a job that appends each valid send for a known user and item, with its `prob`."""

    def score_batch(sends_df: DataFrame) -> DataFrame:
        send_log = SendLog(sends_df, model.users, model.stats.catalog.items)
        return model.score_sends(send_log).select(*SEND_COLUMNS, "prob")

    commit_log = CommitLog(model.users.sparkSession, output_dir)
    return StreamJob(
        score_batch, AppendTable(commit_log, f"{SENDS_SCHEMA}, prob double")
    )


def build_recommendation_job(
    model: ClickModel, output_dir: str, k: int = LIST_LENGTH
) -> StreamJob:
    """Build a job that appends a row per request: "ok" with joined item IDs, or "unknown_user"."""

    def build_responses(requests_df: DataFrame) -> DataFrame:
        return model.recommend_for_requests(requests_df, k).select(
            "request_id",
            "user_id",
            when(col("ranked").isNull(), "unknown_user")
            .otherwise("ok")
            .alias("status"),
            join_ids(col("ranked.item_id")).alias("recommended_items"),
        )

    schema = (
        "request_id bigint, user_id string, status string, recommended_items string"
    )
    return StreamJob(
        build_responses,
        AppendTable(CommitLog(model.users.sparkSession, output_dir), schema),
    )
