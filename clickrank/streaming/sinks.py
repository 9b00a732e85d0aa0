"""Table sinks that write one commit per micro-batch."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame

from clickrank.sources.commits import FULL_BYTES, MAX_PENDING, CommitLog


class Sink(Protocol):
    """A table that uses micro-batch IDs as commit numbers."""

    commits: CommitLog

    def add(self, df: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class AppendTable:
    """An append-only sink that compacts consecutive small commits."""

    commits: CommitLog
    schema: str
    max_pending: int = MAX_PENDING

    def add(self, df: DataFrame, batch_id: int) -> None:
        if to_compact := self.commits.due_for_folding(self.max_pending, FULL_BYTES):
            df = (
                self.commits.read("rows", self.schema, to_compact)
                .unionByName(df)
                .hint("rebalance")
            )
        with self.commits.commit(replace=to_compact, number=batch_id) as commit:
            commit.write({"rows": df})

    def read(self) -> DataFrame:
        return self.commits.read("rows", self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A sink with one row per key, aggregating other columns with `merges` (e.g. sum, min, max).

    Each batch must have at most one row per key. Only those rows are written, so the cost does not
    grow with the table. Commits are merged on read, and those of similar size are compacted.
    """

    commits: CommitLog
    schema: str
    keys: Sequence[str]
    merges: Mapping[str, Callable[[str], Column]]
    max_pending: int = MAX_PENDING

    def add(self, df: DataFrame, batch_id: int) -> None:
        if to_compact := self.commits.due_for_folding(self.max_pending):
            df = self._merged(
                self.commits.read("rows", self.schema, to_compact).unionByName(df)
            )
        with self.commits.commit(replace=to_compact, number=batch_id) as commit:
            commit.write({"rows": df})

    def read(self) -> DataFrame:
        active_commits = self.commits.current()
        df = self.commits.read("rows", self.schema, active_commits)
        return self._merged(df) if len(active_commits) > 1 else df

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.merges.items()
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs)
