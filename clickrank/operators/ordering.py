"""Row numbering and ranking without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from clickrank.config import Limit
from clickrank.functions.scores import rank_key
from clickrank.sources.scratch import materialize


def with_row_number(
    df: DataFrame,
    sort_cols: Sequence[str],
    output_col: str,
    at_most: int | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Add `output_col`, a consecutive zero-based row number in ascending `sort_cols` order.

    Range partitions are sorted in parallel and offset by the sizes of the preceding partitions.
    If `at_most`, an upper bound on the row count, is small enough, a single task is used. With
    `copies`, each row spans the number of positions given by that column and is assigned the first.
    """
    if at_most is not None and at_most <= Limit.TASK_ROWS.of(df.sparkSession):
        return _number_within_partitions(
            df.coalesce(1), sort_cols, output_col, copies
        ).drop("_range")

    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    numbered = _number_within_partitions(
        _range_partition(df, sort_cols), sort_cols, output_col, copies
    )
    numbered = materialize(numbered, "ranges")
    size = F.sum(copies) if copies else count("*")
    partition_offsets = (
        numbered.groupBy("_range")
        .agg(size.alias("size"), F.min(output_col).alias("first"))
        .withColumn(
            "_shift",
            exclusive_running_sum("size", Window.orderBy("_range")) - col("first"),
        )
        .select("_range", "_shift")
    )
    joined = numbered.join(broadcast(partition_offsets), "_range")
    return joined.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def cluster_by_range(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range partition and sort so each output file and page covers a narrow `sort_cols` range."""
    return _range_partition(df, sort_cols).sortWithinPartitions(*sort_cols)


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Return the running sum of `column`, excluding the current row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding), lit(0))


def rank_within_group(
    df: DataFrame,
    group_col: str | Column,
    score_col: str,
    tie_break_col: str,
    k: int | None = None,
) -> DataFrame:
    """Add a one-based `rank` by descending score within each group, keeping the top `k` if given.

    With `k`, Spark applies the group limit in each input partition before the shuffle.
    """
    window = Window.partitionBy(group_col).orderBy(
        rank_key(col(score_col)).desc(), tie_break_col
    )
    ranked = df.withColumn("rank", row_number().over(window))
    return ranked if k is None else ranked.where(col("rank") <= k)


def _range_partition(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range partition, breaking ties by input partition id to avoid skew from duplicate rows."""
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.repartitionByRange(*sort_cols, "_origin").drop("_origin")


def _number_within_partitions(
    df: DataFrame, sort_cols: Sequence[str], output_col: str, copies: str | None
) -> DataFrame:
    """Add `_range`, the partition id, and `output_col`, consecutive within each partition."""
    df = df.withColumn("_range", spark_partition_id())
    if copies:
        window = Window.partitionBy("_range").orderBy(*sort_cols)
        return df.withColumn(output_col, exclusive_running_sum(copies, window))
    return df.sortWithinPartitions(*sort_cols).withColumn(
        output_col, monotonically_increasing_id()
    )
