"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickrank.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Per session: the number of threads inside `store`, and the original config value to restore.
_writers: dict[SparkSession, tuple[int, str]] = {}
_writers_lock = threading.Lock()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    Intended for repeated work that persists its own results, such as streaming micro-batches.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


class RollingCheckpoint:
    """Retains only the latest step's tables in a sequence of materialized steps."""

    def __init__(self) -> None:
        self._kept = ExitStack()
        if (scope := _scope.get()) is not None:
            scope.callback(lambda: self._kept.close())

    @contextmanager
    def next(self) -> Iterator[None]:
        """Start a step. On exit, delete this thread's scratch directories from the previous step."""
        previous_scope, self._kept = self._kept, ExitStack()
        with previous_scope:
            previous_scope.callback(_scope.reset, _scope.set(self._kept))
            yield


def create_scratch_folder(
    spark: SparkSession, purpose: str, lasting: bool = False
) -> str:
    """Create a scratch directory accessible to all executors and return its path.

    It is deleted on application exit or, unless `lasting` is set, when its `scratch_scope` exits.
    """
    path = f"{_shared_root(spark).rstrip('/')}/clickrank-{purpose}-{uuid.uuid4().hex}"
    cleanup = Folder(spark, path).create_for_this_run()
    scope = _scope.get()
    if scope is not None and not lasting:
        scope.callback(cleanup)
    return path


def materialize(
    rows: DataFrame,
    purpose: str,
    lasting: bool = False,
    by: str | None = None,
    **options: int,
) -> DataFrame:
    """Write the rows to a scratch table, optionally partitioned `by` a column, and read it back.

    Unlike a cache, the table survives executor loss, gives the optimizer accurate size statistics
    and supports column pruning. The `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose, lasting)}/rows"
    rows.write.options(**options).parquet(path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, purpose: str, **options: int) -> DataFrame:
    """Materialize the rows in the shared scratch directory and clean up upstream shuffle files.

    This truncates the lineage, so executor disks hold only one step's shuffle files at a time.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose, **options)


def materialize_all(
    spark: SparkSession, dfs: Iterable[DataFrame], purpose: str
) -> DataFrame:
    """Append one or more DataFrames to a scratch table, writing each before fetching the next."""
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    for df in dfs:
        df.write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last writer finishes, as the setting is session-wide.

    Other jobs that start meanwhile also clean up their shuffle files, which does not affect results.
    """
    with _writers_lock:
        n_writers, original_value = _writers.get(spark) or (
            0,
            spark.conf.get(RELEASE_SHUFFLES),
        )
        _writers[spark] = n_writers + 1, original_value
        spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _writers_lock:
            n_writers, original_value = _writers.pop(spark)
            if n_writers > 1:
                _writers[spark] = n_writers - 1, original_value
            else:
                spark.conf.set(RELEASE_SHUFFLES, original_value)


def _shared_root(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
    )
