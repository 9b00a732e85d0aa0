"""Smoothed click-through rates (CTR) for any grouping of the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from clickrank.config import DEFAULTS
from clickrank.functions.scores import total
from clickrank.functions.smoothing import Smoothing
from clickrank.operators.joins import join_small_table
from clickrank.operators.log import SendLog
from clickrank.operators.ordering import with_row_number, rank_within_group
from clickrank.session import run_concurrently
from clickrank.sources.scratch import materialize


def compute_global_ctr(counts: DataFrame) -> float | None:
    """Return the overall CTR of groups that cover the log exactly once, or None without sends."""
    return counts.agg(try_divide(F.sum("clicks"), F.sum("imps"))).first()[0]


def with_smoothed_rate(
    counts: DataFrame,
    global_ctr: float | None,
    smoothing: Smoothing,
    output_col: str = "ctr",
) -> DataFrame:
    """Add a smoothed CTR column to groups with `imps` and `clicks`."""
    return counts.withColumn(output_col, smoothing.rate("imps", "clicks", global_ctr))


def smoothed_ctr(
    log: SendLog, keys: Sequence[str], smoothing: Smoothing = DEFAULTS.smoothing
) -> DataFrame:
    """Compute `imps`, `clicks`, the model's `ctr` and `ctr_smooth` (plain smoothing) per group.

    Rows with a null key are excluded from the output but count toward the global CTR. The log is
    scanned once.
    """
    counts = materialize(log.counts(*keys), "counts")
    global_ctr = compute_global_ctr(counts)
    rates = with_smoothed_rate(counts.dropna(subset=list(keys)), global_ctr, smoothing)
    return with_smoothed_rate(
        rates, global_ctr, Smoothing(smoothing.beta, "smooth"), "ctr_smooth"
    )


def preferences_by_age(
    log: SendLog, attribute: str, smoothing: Smoothing = DEFAULTS.smoothing
) -> DataFrame:
    """Rank an item attribute's labels by smoothed CTR per age group, including unsent labels."""
    keys = ["age_bucket", attribute]
    counts = materialize(log.counts(*keys), "counts")
    ages = log.users.select("age_bucket")
    labels = log.items.select(attribute)
    grid = build_age_label_grid(ages.dropna(), labels.dropna())
    dense_counts = (
        counts.unionByName(grid, allowMissingColumns=True)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(total("imps"), total("clicks"))
    )
    rates = with_smoothed_rate(dense_counts, compute_global_ctr(counts), smoothing)
    return rank_within_group(rates, "age_bucket", "ctr", attribute)


def build_age_label_grid(ages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the Cartesian product of the distinct rows of `ages` and `labels`.

    Index pairs are generated from a range and joined to both sides, so neither side has to fit in
    a single task.
    """

    def index_distinct(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
        df = materialize(df.distinct(), "labels")
        n_rows = df.count()
        return with_row_number(df, df.columns, index_col, at_most=n_rows), n_rows

    (ages, n_ages), (labels, n_labels) = run_concurrently(
        ages.sparkSession,
        lambda: index_distinct(ages, "line"),
        lambda: index_distinct(labels, "column"),
    )
    grid = ages.sparkSession.range(n_ages * n_labels).selectExpr(
        f"id div {max(n_labels, 1)} AS line", f"id % {max(n_labels, 1)} AS column"
    )
    grid = join_small_table(
        join_small_table(grid, ages, "line", "inner"), labels, "column", "inner"
    )
    return grid.drop("line", "column")
