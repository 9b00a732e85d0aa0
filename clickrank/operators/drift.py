"""Feature drift between train and test data, measured by exact Wasserstein distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lead,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from clickrank.functions.scores import total
from clickrank.operators.ordering import exclusive_running_sum
from clickrank.sources.scratch import materialize

SIDES = ("train", "test")
# Below this training standard deviation a feature is treated as constant and drift is undefined.
MIN_STDDEV = 1e-5


def compare_distributions(
    train: DataFrame, test: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return `distance`, `drift` and each split's count, mean and population stddev per `feature`.

    Rows are weighted by `imps`. `distance` is the Wasserstein-1 distance (the area between the two
    CDFs), and `drift` is that distance divided by the training standard deviation. The result is
    empty if either split is empty.

    Distinct values are range-partitioned. Cumulative sums run in parallel, offset by the totals of
    preceding partitions, so no single task has to sort all values of a feature.
    """

    def unpivot_features(df: DataFrame, split: str) -> DataFrame:
        feature_cols = [col(name).cast("double") for name in features]
        wide = df.select(col("imps").alias(split), *feature_cols)
        return wide.unpivot(split, list(features), "feature", "value")

    combined = unpivot_features(train, "train").unionByName(
        unpivot_features(test, "test"), allowMissingColumns=True
    )
    value_counts = combined.groupBy("feature", "value").agg(*map(total, SIDES))
    partitioned = value_counts.repartitionByRange("feature", "value")
    value_counts = materialize(
        partitioned.withColumn("range", spark_partition_id()), "levels"
    )

    window = Window.partitionBy("feature", "range").orderBy("value")
    value = col("value")

    def cdf(split: str) -> Column:
        cumulative = (
            col(f"{split}_before") + exclusive_running_sum(split, window) + col(split)
        )
        return try_divide(cumulative, f"{split}_rows")

    def weighted_stddev(split: str) -> Column:
        sum_of_squares = F.sum(col(split) * (value - col(f"{split}_mean")) ** 2)
        return sqrt(try_divide(sum_of_squares, F.sum(split))).alias(f"{split}_std")

    interval_width = coalesce(lead(value).over(window), "next_range", value) - value
    # Guard against rounding error: identical distributions must have distance 0, and the distance
    # must otherwise be at least the absolute difference in means.
    area = F.sum("area")
    mean_diff = F.abs(col("train_mean") - col("test_mean"))
    distance = when(area > 0, greatest(area, mean_diff)).otherwise(area)
    drift = when(col("train_std") >= MIN_STDDEV, col("distance") / col("train_std"))
    return (
        value_counts.join(
            materialize(_range_offsets(value_counts), "ranges"), ["feature", "range"]
        )
        .where("train_rows > 0 AND test_rows > 0")
        .withColumn("area", F.abs(cdf("train") - cdf("test")) * interval_width)
        .groupBy("feature", "train_rows", "test_rows", "train_mean", "test_mean")
        .agg(*map(weighted_stddev, SIDES), distance.alias("distance"))
        .withColumn("drift", drift)
    )


def _range_offsets(levels: DataFrame) -> DataFrame:
    """Compute each split's cumulative count offset per feature and range partition.

    Also returns the next partition's minimum value and each split's overall count and mean.
    """
    sums = [F.sum(col(split) * col("value")).alias(f"{split}_sum") for split in SIDES]
    range_stats = levels.groupBy("feature", "range").agg(
        F.min("value").alias("lowest"), *map(total, SIDES), *sums
    )
    window = Window.partitionBy("feature")
    columns = {"next_range": lead("lowest").over(window.orderBy("range"))}
    for split in SIDES:
        row_count, value_sum = (
            F.sum(name).over(window) for name in (split, f"{split}_sum")
        )
        columns[f"{split}_before"] = exclusive_running_sum(
            split, window.orderBy("range")
        )
        columns |= {
            f"{split}_rows": row_count,
            f"{split}_mean": try_divide(value_sum, row_count),
        }
    return range_stats.withColumns(columns).select("feature", "range", *columns)
