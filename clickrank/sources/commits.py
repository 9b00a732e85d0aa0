"""Output directories with atomic commits.

Each write goes to a new numbered subdirectory and becomes visible only once an empty marker file of
the same name exists in `_commits`. An interrupted job leaves an uncommitted subdirectory that
readers ignore. Nothing is overwritten or deleted, so readers of an earlier commit are unaffected.
An output directory supports only one writer at a time.

A commit may supersede a contiguous range of preceding commits, which is how small micro-batches are
compacted. Markers are grouped into pages, so resolving the current snapshot lists only the pages
that contain its commits.
"""

import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickrank.session import run_concurrently
from clickrank.sources.folders import Folder

COMMIT_NAME = re.compile(r"\d{10}-from-\d+-[0-9a-f]+")
MARKERS_PER_PAGE = 500
# A commit is compacted only with later commits that total at least this fraction of its size.
FOLD_SHARE = 0.5
MAX_PENDING = 16
# Append-only data does not benefit from compaction beyond this commit size.
FULL_BYTES = 1 << 30
STREAM_CHECKPOINT = "_checkpoint"


class ConflictingWriter(RuntimeError):
    """Another job writes to the same directory, so continuing could lose or duplicate rows."""


class NoCommitError(FileNotFoundError):
    """The directory does not exist or has no completed commit."""


@dataclass(frozen=True)
class Commit:
    """A subdirectory named `<number>-from-<first>-<random>` containing any number of tables."""

    spark: SparkSession
    root: str
    name: str

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def first(self) -> int:
        """The commit number from which this commit supersedes earlier ones, inclusive."""
        return int(self.name.split("-")[2])

    def path(self, table: str) -> str:
        return f"{self.root}/{self.name}/{table}"

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables as Parquet concurrently."""
        writes = [
            partial(df.write.parquet, self.path(table)) for table, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table))


class CommitLog:
    """The commit log of an output directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)
        self._markers = Folder(spark, f"{self.root}/_commits")

    def current(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first."""
        return list(self._newest_first())[::-1]

    def latest(self) -> Commit:
        commit = next(self._newest_first(), None)
        if commit is None:
            raise NoCommitError(f"{self.root} holds no completely written output")
        return commit

    def next_number(self) -> int:
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    def due_for_folding(
        self, max_pending: int, target_bytes: float = math.inf
    ) -> list[Commit]:
        """Return the latest commits to compact, or an empty list if at most `max_pending` qualify.

        A commit is rewritten only when it can grow by `FOLD_SHARE`, so write amplification is
        logarithmic. Commits of at least `target_bytes`, and all earlier ones, are excluded.
        """
        candidates, n_eligible, newer_bytes = [], 0, 0
        for commit in self._newest_first():
            size = Folder(self.spark, f"{self.root}/{commit.name}").size()
            if size >= target_bytes:
                break
            candidates.append(commit)
            if newer_bytes >= FOLD_SHARE * size:
                n_eligible = len(candidates)
            newer_bytes += size
        return candidates[:n_eligible][::-1] if n_eligible > max_pending else []

    @contextmanager
    def commit(
        self, *, replace: bool | Sequence[Commit], number: int | None = None
    ) -> Iterator[Commit]:
        """Yield a new commit to write to, and publish it if the block exits without an error.

        `replace` selects what it supersedes: all earlier commits, none, or the given latest commits.
        Only streaming jobs pass `number`, which is their batch ID.
        """
        if number is None:
            if self._folder.has(STREAM_CHECKPOINT):
                raise ConflictingWriter(f"{self.root} belongs to a stream")
            number = self.next_number()
        first_number = 0 if replace is True else replace[0].first if replace else number
        name = f"{number:010d}-from-{first_number}-{uuid.uuid4().hex[:12]}"
        yield Commit(self.spark, self.root, name)
        if self.next_number() > number:
            raise ConflictingWriter(
                f"Another job has written to {self.root} in the meantime"
            )
        self._markers.touch(f"{number - number % MARKERS_PER_PAGE:010d}/{name}")

    def stream_checkpoint(self) -> str:
        """Return the checkpoint location of the stream that writes to this directory."""
        if self.current() and not self._folder.has(STREAM_CHECKPOINT):
            raise ConflictingWriter(
                f"{self.root} has commits, but no checkpoint to resume from"
            )
        return f"{self.root}/{STREAM_CHECKPOINT}"

    def read(
        self, table: str, schema: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame:
        """Read the table from the `commits` that contain it, defaulting to the current snapshot."""
        commits = self.current() if commits is None else commits
        matching = [
            commit for commit in commits if self._folder.has(f"{commit.name}/{table}")
        ]
        return self.spark.read.schema(schema).parquet(
            *[commit.path(table) for commit in matching]
        )

    def obsolete(self) -> list[str]:
        """Return the paths of superseded or abandoned commits, for a retention job to delete."""
        active = self.current()
        latest = max((commit.number for commit in active), default=-1)
        unused = set(self._listed_in(self._folder)) - set(active)
        return sorted(
            f"{self.root}/{commit.name}" for commit in unused if commit.number <= latest
        )

    def _newest_first(self) -> Iterator[Commit]:
        replaced_from = math.inf
        for page in reversed(self._markers.names()):
            if int(page) < replaced_from:
                markers = Folder(self.spark, f"{self.root}/_commits/{page}")
                for commit in reversed(self._listed_in(markers)):
                    if commit.number < replaced_from:
                        replaced_from = commit.first
                        yield commit

    def _listed_in(self, folder: Folder) -> list[Commit]:
        names = filter(COMMIT_NAME.fullmatch, folder.names())
        return [Commit(self.spark, self.root, name) for name in names]
