"""An append-only send log, validated on write and partitioned by day for partition pruning.

Each append is one commit containing day-partitioned sends and daily row counts. A time-based split
reads only those counts and the partitions containing a split boundary. Files are sorted by user,
so user filters skip most of each file. Commits are never compacted, so the archive can be read as
of any earlier version, or incrementally from one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, monotonically_increasing_id, when

from clickrank.functions.scores import total
from clickrank.operators.lines import SKIP_REASONS, classify_lines, filter_new_files
from clickrank.operators.log import DayPartitionedLog, SendLog, send_day
from clickrank.operators.validation import with_violated_rules
from clickrank.schemas import LOG_LINES_SCHEMA, SENDS_SCHEMA
from clickrank.sources.commits import Commit, CommitLog

VALID = "sends/valid=true"
INVALID = "sends/valid=false"
# These columns have high cardinality within a file, so dictionary encoding wastes time and space.
NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in ("user_id", "ts")
}


class ArchiveMismatchError(FileNotFoundError):
    """The archive cannot identify which sends a model has processed, risking double counting."""


class SendArchive:
    """A versioned archive of sends.

    Sends are validated against the users and items known at ingestion and are never revalidated.
    """

    def __init__(self, spark: SparkSession, archive_dir: str) -> None:
        self.spark = spark
        self._commits = CommitLog(spark, archive_dir)

    @property
    def versions(self) -> list[str]:
        """Version IDs, one per completed commit and unique across archives."""
        return [commit.name for commit in self._commits.current()]

    def start_from(self, log: SendLog) -> None:
        """Initialise the archive from an existing log, unless it already has commits."""
        if not self.versions:
            classified_rows = with_violated_rules(log).withColumn(
                "reason", array_join("rules", ",")
            )
            self._add(classified_rows.drop("rules"))

    def add_lines(self, lines: DataFrame, users: DataFrame, items: DataFrame) -> None:
        """Append lines from files that have not already been ingested."""
        new_lines = filter_new_files(
            lines, self._commits.read("files", "file_name string")
        )
        if not new_lines.isEmpty():
            rejected_text = when(col("reason").isNotNull(), col("line"))
            classified_rows = classify_lines(new_lines, users, items).drop("outcome")
            self._add(classified_rows.withColumn("line", rejected_text))

    def read(
        self,
        users: DataFrame,
        items: DataFrame,
        since: str | None = None,
        until: str | None = None,
    ) -> SendLog:
        """Read valid sends, optionally from version `since` (exclusive) to `until` (inclusive)."""
        commits = self._commits.current()
        version_offsets = {
            commit.name: offset for offset, commit in enumerate(commits, 1)
        } | {None: None}
        if since not in version_offsets or until not in version_offsets:
            raise ArchiveMismatchError(
                f"{self._commits.root} is not the archive that the model has seen"
            )
        commits = commits[version_offsets[since] : version_offsets[until]]
        valid_rows = self._scan(commits, VALID, SENDS_SCHEMA)
        daily_counts = self._commits.read("days", "day int, count bigint", commits)
        version = commits[-1].name if commits else since
        partitioned_log = DayPartitionedLog(
            valid_rows, daily_counts.groupBy("day").agg(total("count")), version
        )
        return SendLog(
            valid_rows.drop("day"), users, items, validated=True, days=partitioned_log
        )

    def unseen(
        self, users: DataFrame, items: DataFrame, last_seen_version: str | None
    ) -> SendLog:
        """Read the sends appended after the last version a model processed.

        Pass None for a model fitted outside this archive. The archive must then contain only
        ingested files, because the model may already have been trained on an initial log.
        """
        if last_seen_version is None and not all(
            commit.has("files") for commit in self._commits.current()[:1]
        ):
            raise ArchiveMismatchError(
                f"{self._commits.root} starts with a log; train the model on it"
            )
        return self.read(users, items, since=last_seen_version)

    def rejected(self) -> DataFrame:
        """Return rejected sends and lines with a `reason`; lines include location and raw text."""
        invalid_rows = self._scan(
            self._commits.current(),
            INVALID,
            f"{SENDS_SCHEMA}, {LOG_LINES_SCHEMA}, reason string",
        )
        return invalid_rows.where(~col("reason").isin(*SKIP_REASONS)).drop("day")

    def _scan(self, commits: list[Commit], table: str, schema: str) -> DataFrame:
        # This option lets a single scan discover day partitions across multiple commits.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
        paths = [commit.path(table) for commit in commits if commit.has(table)]
        return reader.schema(f"{schema}, day int").parquet(*paths)

    def _add(self, classified_rows: DataFrame) -> None:
        with self._commits.commit(replace=False) as commit:
            writer = _sort_for_write(classified_rows).write.options(
                **NO_DICTIONARY_OPTIONS
            )
            writer.partitionBy("valid", "day").parquet(commit.path("sends"))
            written_rows = commit.read(
                "sends", "file_name string, valid boolean, day int"
            )
            metadata_tables = {
                "days": written_rows.where("valid").groupBy("day").count()
            }
            if "file_name" in classified_rows.columns:
                metadata_tables["files"] = written_rows.select("file_name").distinct()
            commit.write(metadata_tables)


def _sort_for_write(classified_rows: DataFrame) -> DataFrame:
    """Add `valid` and `day`, and sort within partitions by those columns, then by `user_id`."""
    is_valid = col("reason").isNull()
    # Rebalancing splits a skewed day partition across as many files as needed.
    rebalanced = classified_rows.withColumn("day", when(is_valid, send_day())).hint(
        "rebalance", "day"
    )
    # Sorting is fast only with a high-cardinality leading key, and each task holds just a few days.
    # Sorting by user first leaves little work for the final sort on the partition columns.
    sorted_by_user = rebalanced.sortWithinPartitions("user_id")
    indexed = sorted_by_user.withColumns(
        {"valid": is_valid, "place": monotonically_increasing_id()}
    )
    return indexed.sortWithinPartitions("valid", "day", "place").drop("place")
