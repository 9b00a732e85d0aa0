"""Read incoming send logs as raw lines, so that a malformed line cannot affect adjacent lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from clickrank.operators.ordering import exclusive_running_sum

FILE_SPLIT_COLUMNS = ("file_path", "file_block_start")


def read_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every file in the directory as rows of `file_name`, 1-based `line_no` and `line`."""
    return number_lines(_with_file_metadata(spark.read.text(input_dir)))


def stream_log_files(
    spark: SparkSession, input_dir: str, **options: str | int
) -> DataFrame:
    """Stream lines from files as they arrive. Pass each micro-batch to `number_lines`."""
    return _with_file_metadata(spark.readStream.options(**options).text(input_dir))


def number_lines(scanned: DataFrame) -> DataFrame:
    """Assign per-file line numbers to rows that come directly from a file scan.

    A large file is read as multiple splits by separate tasks. Each split's lines are numbered in
    scan order, then offset by the number of lines in the preceding splits.
    """
    lines = scanned.withColumn("serial", monotonically_increasing_id())
    split_stats = lines.groupBy(*FILE_SPLIT_COLUMNS).agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    n_preceding = exclusive_running_sum(
        "size", Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = split_stats.select(
        *FILE_SPLIT_COLUMNS, (n_preceding + 1 - col("first")).alias("shift")
    )
    return lines.join(offsets, list(FILE_SPLIT_COLUMNS)).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        *[f"_metadata.{name}" for name in (*FILE_SPLIT_COLUMNS, "file_name")],
        col("value").alias("line"),
    )
