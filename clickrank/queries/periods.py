"""Queries that order the log chronologically, split it by time and profile the three splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import cohorts, metrics, reports, sketches, splits
from clickrank.operators.splits import split_by_time
from clickrank.sources.archive import SendArchive
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader


def chronological_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid impression with its exact position in chronological order."""
    return splits.chronological_position(TableReader(spark, data_dir).log())


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid impression to a split: p1 (oldest 81%), p2 (next 9%) or test (the rest)."""
    return split_by_time(TableReader(spark, data_dir).log()).labelled().valid()


def approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the start timestamps of the p2 and test splits in a single pass."""
    return sketches.split_cutoffs(TableReader(spark, data_dir).log())


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, CTR, reach and time range of each split."""
    return reports.split_summary(split_by_time(TableReader(spark, data_dir).log()))


def split_archived_log(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Archive the log and new log files by day, then summarise the splits of the full archive."""
    tables = TableReader(spark, data_dir)
    archive = SendArchive(spark, store or create_scratch_folder(spark, "archive"))
    archive.start_from(tables.log())
    archive.add_lines(tables.read("log_lines"), *tables.dimensions())
    return reports.split_summary(split_by_time(archive.read(*tables.dimensions())))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with table row counts, overall CTR and test user activity."""
    return reports.dataset_profile(split_by_time(TableReader(spark, data_dir).log()))


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's clicked items, used to evaluate rankings."""
    return metrics.ground_truth(split_by_time(TableReader(spark, data_dir).log()).test)


def metric_upper_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper bounds on recall@10, NDCG@10 and precision@10 for the test split."""
    return metrics.upper_bounds(split_by_time(TableReader(spark, data_dir).log()).test)


def item_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item as new (no history available to the model) or active."""
    return reports.item_status(split_by_time(TableReader(spark, data_dir).log()))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered user's age bucket, segment, impressions, clicks and unsmoothed CTR."""
    return cohorts.user_profile(
        split_by_time(TableReader(spark, data_dir).log()).history
    )


def user_history(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return historical impressions with item attributes, marked as clicked or ignored."""
    history = split_by_time(TableReader(spark, data_dir).log()).history
    return reports.user_history(history.of_users(user_ids))
