"""Queries that read, validate and encode the input data."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import encoding
from clickrank.operators.lines import well_formed_sends
from clickrank.plans.ingestion import RunningStatistics, ingest_lines
from clickrank.plans.validation import validate
from clickrank.sources.csv_files import ITEMS_CSV, USERS_CSV, CsvLayout
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the users table through CSV, reading IDs as strings."""
    return _round_trip_csv(TableReader(spark, data_dir).read("ad_users"), USERS_CSV)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the item catalog through CSV, reading IDs and price buckets as strings."""
    return _round_trip_csv(TableReader(spark, data_dir).read("ad_items"), ITEMS_CSV)


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the raw log files into typed impressions."""
    return well_formed_sends(TableReader(spark, data_dir).read("log_lines"))


def validate_inputs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Separate valid from invalid impressions and count violations per rule."""
    store_dir = store or create_scratch_folder(spark, "validation")
    return validate(TableReader(spark, data_dir).log(), store_dir).violations


def ingest_log_files(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the raw log files into a table and return each file's line counts by outcome."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "log")
    return ingest_lines(
        tables.read("log_lines"), *tables.dimensions(), store_dir
    ).accounts()


def merge_new_log_into_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge new log files into stored user and item click statistics, seeded from the log."""
    tables = TableReader(spark, data_dir)
    statistics = RunningStatistics(
        spark, store or create_scratch_folder(spark, "statistics")
    )
    if not statistics.exists():
        statistics.start_from(tables.log())
    statistics.merge(tables.read("log_lines"), *tables.dimensions())
    return statistics.read()


def enrich_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's age bucket and the item's attributes to every impression, valid or not."""
    return TableReader(spark, data_dir).log().enriched()


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user and item IDs to contiguous matrix indices."""
    return encoding.id_index(*TableReader(spark, data_dir).dimensions())


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted categorical values that define the model's one-hot features."""
    labels = encoding.Vocabulary.of(*TableReader(spark, data_dir).dimensions()).labels
    return labels.select("attribute", "label", "idx", "feature", "members")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each user's and item's attributes, keeping all levels."""
    return encoding.one_hot(*TableReader(spark, data_dir).dimensions())


def _round_trip_csv(rows: DataFrame, layout: CsvLayout) -> DataFrame:
    path = f"{create_scratch_folder(rows.sparkSession, 'delivery')}/{layout.file_name}"
    layout.write(rows, path)
    return layout.read(rows.sparkSession, path)
