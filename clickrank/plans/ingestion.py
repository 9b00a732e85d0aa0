"""Incremental file ingestion. Files are tracked by name, and each is ingested only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from clickrank.config import DEFAULTS
from clickrank.functions.scores import send_counts, total
from clickrank.functions.smoothing import Smoothing
from clickrank.operators.lines import (
    classify_lines,
    filter_new_files,
    well_formed_sends,
)
from clickrank.operators.log import SendLog
from clickrank.operators.rates import compute_global_ctr, with_smoothed_rate
from clickrank.schemas import PAIR_KEYS
from clickrank.sources.commits import CommitLog
from clickrank.sources.log_store import LogStore

COUNTS_SCHEMA = "kind string, id string, imps bigint, clicks bigint, new_imps bigint"


def ingest_lines(
    lines: DataFrame, users: DataFrame, items: DataFrame, folder: str
) -> LogStore:
    """Append lines to the store in `folder`, skipping files that were already ingested."""
    store = LogStore(lines.sparkSession, folder)
    new_lines = filter_new_files(lines, store.accounts())
    if not new_lines.isEmpty():
        store.add(classify_lines(new_lines, users, items))
    return store


class RunningStatistics:
    """Persisted send and click counts per user and per item, updated incrementally.

    Only counts are stored. Rates are computed on read, because every merge changes the global
    CTR and therefore the smoothed CTR of every id.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._commits = CommitLog(spark, folder)

    def exists(self) -> bool:
        return bool(self._commits.current())

    def start_from(self, log: SendLog) -> None:
        """Overwrite the stored state with the counts from `log`."""
        counts = _counts_per_id(log).withColumn("new_imps", lit(0).cast("long"))
        with self._commits.commit(replace=True) as commit:
            commit.write({"counts": counts})

    def merge(self, lines: DataFrame, users: DataFrame, items: DataFrame) -> None:
        """Merge valid sends from new files into the counts without rereading the existing log."""
        merged_files = self._commits.read("files", "file_name string")
        new_lines = filter_new_files(lines, merged_files)
        if new_lines.isEmpty():
            return
        new_counts = _counts_per_id(SendLog(well_formed_sends(new_lines), users, items))
        counts = (
            self._commits.read("counts", COUNTS_SCHEMA)
            .unionByName(new_counts.withColumn("new_imps", col("imps")))
            .groupBy("kind", "id")
            .agg(total("imps"), total("clicks"), total("new_imps"))
        )
        files = merged_files.union(new_lines.select("file_name").distinct())
        with self._commits.commit(replace=True) as commit:
            commit.write({"counts": counts, "files": files})

    def read(self, smoothing: Smoothing = DEFAULTS.smoothing) -> DataFrame:
        """Return `imps`, `clicks`, `new_imps` (since initialization) and `ctr` by `kind` and `id`."""
        counts = self._commits.read("counts", COUNTS_SCHEMA)
        return with_smoothed_rate(
            counts, compute_global_ctr(counts.where(col("kind") == "item")), smoothing
        )


def _counts_per_id(log: SendLog) -> DataFrame:
    counts = (
        log.valid()
        .groupingSets([["user_id"], ["item_id"]], *PAIR_KEYS)
        .agg(*send_counts())
    )
    kind = when(col("item_id").isNull(), "user").otherwise("item")
    return counts.select(
        kind.alias("kind"), coalesce(*PAIR_KEYS).alias("id"), "imps", "clicks"
    )
