"""Storage for ingested sends, quarantined lines and audit counts that cover every input line."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickrank import schemas
from clickrank.functions.scores import total
from clickrank.operators.lines import OUTCOMES, count_outcomes
from clickrank.sources.commits import FULL_BYTES, MAX_PENDING, CommitLog

COUNT_COLUMNS = ("n_lines", *OUTCOMES)
PARSED_LINES_SCHEMA = (
    f"{schemas.LOG_LINES_SCHEMA}, {schemas.SENDS_SCHEMA}, reason string, outcome string"
)


class LogStore:
    """Commits sends, rejected lines and audit counts atomically, so they stay consistent."""

    def __init__(
        self, spark: SparkSession, path: str, max_pending: int = MAX_PENDING
    ) -> None:
        self.commits = CommitLog(spark, path)
        self._max_pending = max_pending

    def add(self, classified_lines: DataFrame, batch_id: int | None = None) -> None:
        """Write the output of `classify_lines` in a single pass, partitioned by outcome."""
        rejected_text = when(col("outcome") != "accepted", col("line"))
        lines = classified_lines.withColumn("line", rejected_text)
        if to_compact := self.commits.due_for_folding(self._max_pending, FULL_BYTES):
            existing_dfs = [
                commit.read("lines", PARSED_LINES_SCHEMA) for commit in to_compact
            ]
            lines = reduce(DataFrame.unionByName, existing_dfs, lines).hint(
                "rebalance", "outcome"
            )
        with self.commits.commit(replace=to_compact, number=batch_id) as commit:
            lines.write.partitionBy("outcome").parquet(commit.path("lines"))
            written_lines = commit.read("lines", "file_name string, outcome string")
            commit.write({"accounts": count_outcomes(written_lines)})

    def read(self) -> DataFrame:
        """Return the accepted sends as typed columns, with their source file and line number."""
        schema = f"{schemas.SENDS_SCHEMA}, file_name string, line_no bigint"
        return self.commits.read("lines/outcome=accepted", schema)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection `reason`."""
        schema = f"{schemas.LOG_LINES_SCHEMA}, reason string"
        snapshot = self.commits.current()
        malformed = self.commits.read("lines/outcome=malformed", schema, snapshot)
        return malformed.union(
            self.commits.read("lines/outcome=unknown_ids", schema, snapshot)
        )

    def accounts(self) -> DataFrame:
        """Return audit counts per `file_name`: the total `n_lines` and a count for each outcome."""
        schema = ", ".join(
            ["file_name string", *[f"{name} bigint" for name in COUNT_COLUMNS]]
        )
        return (
            self.commits.read("accounts", schema)
            .groupBy("file_name")
            .agg(*map(total, COUNT_COLUMNS))
        )
