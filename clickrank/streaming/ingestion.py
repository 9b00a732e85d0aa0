"""Streaming ingestion of send log files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, to_date

from clickrank.functions.scores import send_counts
from clickrank.operators.lines import classify_lines
from clickrank.sources.log_store import LogStore
from clickrank.streaming.job import StreamJob


def build_line_ingestion_job(
    users: DataFrame, items: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that ingests a stream of lines into a `LogStore` and reports daily counts."""
    store = LogStore(users.sparkSession, output_dir)
    return StreamJob(
        lambda lines: classify_lines(lines, users, items), store, _count_sends_per_day
    )


def _count_sends_per_day(sends: DataFrame) -> DataFrame:
    return sends.groupBy(to_date("ts").alias("send_date")).agg(
        *send_counts(), count_distinct("file_name").alias("n_files")
    )
