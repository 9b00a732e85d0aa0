"""Pooled ROC AUC: the probability a clicked send outscores an unclicked one (ties count half)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, spark_partition_id, try_divide, when

from clickrank.functions.scores import or_zero, rank_key, total
from clickrank.kernels.scoring import RANK_SCALE
from clickrank.operators.literals import constant_table
from clickrank.operators.ordering import exclusive_running_sum
from clickrank.sources.scratch import materialize

# The last width equals the score comparison precision, so it gives an exact result.
BIN_WIDTHS = (1e-5, 1e-7, 1 / RANK_SCALE)


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute exact `auc`, `positives` and `negatives` from `score`, `imps` and `clicks`.

    Returns one row per group, or exactly one row if `group_cols` is empty. `auc` is null when only
    one class is present.

    Distinct scores are range-partitioned. Pairs are counted within each partition in parallel, then
    across partitions using one summary row each, which avoids sorting all scores in a single task.
    """
    score_counts = scored.groupBy(
        *group_cols, rank_key(col("score")).alias("level")
    ).agg(
        F.sum("clicks").alias("positives"),
        F.sum(col("imps") - col("clicks")).alias("negatives"),
    )
    ties = col("positives").cast("double") * col("negatives") / 2
    partitioned = score_counts.repartitionByRange(*group_cols, "level").withColumns(
        {"range": spark_partition_id(), "wins": ties}
    )
    pooled = _merge_partial_aucs(
        _merge_partial_aucs(partitioned, [*group_cols, "range"], order="level"),
        group_cols,
        order="range",
    )
    auc = try_divide("wins", col("positives").cast("double") * col("negatives"))
    return pooled.select(*group_cols, auc.alias("auc"), "positives", "negatives")


def roc_auc_by_column(
    pairs: DataFrame, score_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Compute one `roc_auc` row per column in `score_cols`, with the column name in `name_col`."""
    numeric_pairs = pairs.withColumns(
        {score: col(score).cast("double") for score in score_cols}
    )
    unpivoted = numeric_pairs.unpivot(
        ["imps", "clicks"], list(score_cols), name_col, "score"
    )
    return _roc_auc_per_group(unpivoted, name_col, score_cols)


def binned_roc_auc(
    scored: DataFrame, group_col: str, groups: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Approximate `roc_auc` to within `max_error` for each of the `groups` in `group_col`.

    Scores are binned, so only a histogram is shuffled and sorted. Pairs in the same bin count as
    ties, which bounds the error. If the bound exceeds `max_error`, narrower bins are used.
    """
    score_key = rank_key(col("score"))
    positives = col("clicks").cast("double")
    negatives = col("imps") - col("clicks")
    ambiguous_pairs = F.sum(when(col("mixed"), positives * negatives))
    error_bound = try_divide(ambiguous_pairs, 2 * F.sum(positives) * F.sum(negatives))
    for width in BIN_WIDTHS:
        bins = scored.groupBy(
            group_col, rint(score_key / (width * RANK_SCALE)).alias("bin")
        ).agg(
            total("imps"),
            total("clicks"),
            (F.min(score_key) < F.max(score_key)).alias("mixed"),
        )
        bins = materialize(bins, "histogram")
        if not any(
            row[1]
            for row in bins.groupBy(group_col).agg(error_bound > max_error).collect()
        ):
            break
    return _roc_auc_per_group(bins.withColumnRenamed("bin", "score"), group_col, groups)


def _roc_auc_per_group(
    scored: DataFrame, group_col: str, groups: Sequence[str]
) -> DataFrame:
    return (
        constant_table(scored.sparkSession, **{group_col: list(groups)})
        .join(roc_auc(scored, [group_col]), group_col, "left")
        .select(group_col, "auc", or_zero("positives"), or_zero("negatives"))
    )


def _merge_partial_aucs(
    partials: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge counts from disjoint score ranges: a positive outranks all lower-range negatives."""
    negatives_below = exclusive_running_sum(
        "negatives", Window.partitionBy(*group_cols).orderBy(order)
    )
    concordant_pairs = col("wins") + col("positives").cast("double") * negatives_below
    return (
        partials.withColumn("wins", concordant_pairs)
        .groupBy(*group_cols)
        .agg(total("wins"), total("positives"), total("negatives"))
    )
