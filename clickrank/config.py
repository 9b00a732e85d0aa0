"""Model hyperparameters, which affect results, and size limits, which only affect execution."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import SparkSession

from clickrank.functions.smoothing import Smoothing

LIST_LENGTH = 10


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters of the two-stage click model.

    Attributes:
        history_share: Fraction of the log, oldest first, used as history. The rest is the test set.
        p1_share: Fraction of the history used to fit statistics. The rest trains the classifier.
        smoothing: How click rates of small groups are shrunk towards the global rate.
        svd_rank: Number of latent factors.
        c: Inverse regularisation strength: weight of the summed log loss against the L2 penalty.
        max_iterations: Maximum number of classifier passes over the training data.
    """

    history_share: float = 0.9
    p1_share: float = 0.9
    smoothing: Smoothing = Smoothing()
    svd_rank: int = 20
    c: float = 0.1
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        if not (0 < self.history_share < 1 and 0 < self.p1_share < 1):
            raise ValueError(
                "history_share and p1_share must lie strictly between 0 and 1"
            )
        if self.svd_rank < 0 or self.c <= 0 or self.max_iterations < 1:
            raise ValueError(
                "svd_rank must not be negative; c and max_iterations must be positive"
            )


DEFAULTS = ModelConfig()


class Limit(Enum):
    """Size thresholds for work that must fit in a single task or broadcast.

    Above a threshold the operator falls back to a distributed method with the same result. The last
    three are hard limits on the fitted model or a single record; exceeding them fails the job.
    Override a limit by setting its key in the Spark configuration.
    """

    # Max cells in an item-item matrix held in one process: 128 MB, or a catalog of 4,096 items.
    DENSE_CELLS = ("spark.clickrank.maxDenseCells", 4096 * 4096)
    # Max rows that one task may sort, or receive for one join key.
    TASK_ROWS = ("spark.clickrank.maxTaskRows", 200_000)
    # Max stored size of a catalog or label table to broadcast regardless of the session threshold.
    SMALL_TABLE_BYTES = ("spark.clickrank.maxSmallTableBytes", 16 * 1024 * 1024)
    # Max input size for skipping skew detection, as no key can be hot enough to need salting.
    UNSALTED_BYTES = ("spark.clickrank.maxUnsaltedBytes", 4 * 1024 * 1024)
    # Max size of an input whose distinct keys may be broadcast to filter a much larger table.
    FILTER_BYTES = ("spark.clickrank.maxFilterBytes", 32 * 1024 * 1024)
    # Max CSV files with multiline values that are routed by name to the slower reader.
    NAMED_FILES = ("spark.clickrank.maxNamedFiles", 1000)
    # Max classifier features for which every task can hold a Hessian in memory.
    NEWTON_INPUTS = ("spark.clickrank.maxNewtonInputs", 512)
    # Max cells in the block of item vectors refined when factorising a large catalog: 512 MB.
    FACTOR_CELLS = ("spark.clickrank.maxFactorCells", 1 << 26)
    # Max distinct labels that the classifier stores a weight for.
    MODEL_LABELS = ("spark.clickrank.maxModelLabels", 2_000_000)
    # Max lines that one CSV record may span before its quote is treated as unterminated.
    RECORD_LINES = ("spark.clickrank.maxRecordLines", 100_000)

    def __init__(self, key: str, default: int) -> None:
        self.key = key
        self.default = default

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for the session, or its default."""
        return int(spark.conf.get(self.key, str(self.default)))

    def require(self, spark: SparkSession, size: int) -> None:
        """Raise ValueError if `size` exceeds the limit, to fail before allocating memory."""
        if size > self.of(spark):
            raise ValueError(
                f"This job needs {self.key} to be at least {size}, and memory to match"
            )
