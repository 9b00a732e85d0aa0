"""Small DataFrames built from literal values, such as fitted weights or report row labels."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def constant_table(spark: SparkSession, **columns: Sequence | pa.Array) -> DataFrame:
    """Create a DataFrame from column values, with exact size statistics and no Python tasks."""
    return spark.createDataFrame(pa.table(columns))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )
