"""Read a directory of Parquet tables, each stored as a file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.operators.log import SendLog
from clickrank.operators.weights import Weights

TABLE_SCHEMAS = {
    "interactions": schemas.SENDS_SCHEMA,
    "ad_users": schemas.USERS_SCHEMA,
    "ad_items": schemas.ITEMS_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "exported_lists": schemas.PACKED_LISTS_SCHEMA,
    "user_requests": schemas.REQUESTS_SCHEMA,
    "serving_weights": schemas.WEIGHTS_SCHEMA,
}
# Default micro-batch size limit, so a stream backfilling a huge table commits incrementally.
BATCH_BYTES = 2**40


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in a directory using their predefined schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self._path(table))

    def stream(self, table: str, **options: str | int) -> DataFrame:
        """Read the table as a stream. Options such as `maxFilesPerTrigger` set the batch size."""
        options = options or {"maxBytesPerTrigger": BATCH_BYTES}
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).options(**options)
        # A literal streaming source path must be a directory, but a glob can match a single file.
        return reader.parquet(self._path("{" + table + "}"))

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Read the user and item dimension tables."""
        return self.read("ad_users"), self.read("ad_items")

    def log(self) -> SendLog:
        return SendLog(self.read("interactions"), *self.dimensions())

    def weights(self) -> Weights:
        """Read the serving weights, minus `svd_score`: without training there are no factors."""
        return Weights(self.read("serving_weights")).without("svd_score")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
