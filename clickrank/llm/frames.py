"""DataFrame utilities shared by the corpus operators."""

import itertools
import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from clickrank.operators.ordering import with_row_number
from clickrank.sources.scratch import RELEASE_SHUFFLES as RELEASE_SHUFFLES
from clickrank.sources.scratch import RollingCheckpoint, materialize_all, store

ID_BITMAP_WORDS = 1 << 20


def store_and_release_intermediates(
    compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of `compute` and release the intermediate tables it stored."""
    checkpoint = RollingCheckpoint()
    with checkpoint.next():
        df = compute()
    with checkpoint.next():
        return store(df, purpose)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model of bounded size with its class definitions, which executors may lack."""

    class PickleByValue:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(PickleByValue())


def map_broadcast_blocks(
    df: DataFrame,
    order_by: Sequence[str],
    block_size: int,
    prepare_block: Callable[[pa.Table], Any],
    process_block: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Broadcast and process `df` one block at a time, materializing the results as one table.

    Each block's total `size` is less than `block_size` plus the `size` of its last row.
    """
    spark = df.sparkSession
    n_rows, total_size = df.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    df = store(with_row_number(df, order_by, "offset", n_rows, copies="size"), "blocks")

    def iter_results() -> Iterator[DataFrame]:
        start = 0
        while start < max(total_size, 1):
            block = df.where(
                col("offset").between(start, start + block_size - 1)
            ).toArrow()
            block_bc = broadcast(spark, prepare_block(block))
            yield process_block(block_bc)
            block_bc.destroy()
            start += sum(block["size"].to_pylist()) or 1

    return materialize_all(spark, iter_results(), "block-results")


def top_k_per_query(
    df: DataFrame, query_col: str, candidate_col: str, k: int
) -> DataFrame:
    """Return the top `k` (query, rank, candidate, score) rows per query; ties go to the lower id."""
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), candidate_col)
    )
    return df.select(query_col, rank.alias("rank"), candidate_col, "score").where(
        col("rank") <= k
    )


def deduplicate_documents(
    docs: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per id.

    Rows with a null id cannot be referenced and are dropped. Rows that share an id are treated as
    versions of one document, and the one whose content sorts last is kept. If ids are already
    unique, the check reads only the id column and no text is shuffled.
    """
    docs = docs.where(col(key).isNotNull())
    if docs.groupBy(key).count().where(col("count") > 1).isEmpty():
        return docs
    row = struct("*")
    max_row = max_by(row, struct(col(content), to_json(row)))
    return docs.groupBy(key).agg(max_row.alias("row")).select("row.*")


def prefilter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose doc_id is in `ids`, plus false positives, without shuffling them.

    Use this before a selective join. The ids are broadcast as a fixed-size bitmap of their hashes,
    so the false positive rate grows with the number of ids.
    """
    index_col = temp_column_name()
    bits_col = temp_column_name()
    word_index = pmod(xxhash64("doc_id"), lit(ID_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, hash(doc_id) & 63)")
    bitmap = ids.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    in_bitmap = (word_index == col(index_col)) & (
        bit_mask.bitwiseAND(col(bits_col)) != 0
    )
    return docs.join(F.broadcast(bitmap), in_bitmap, "left_semi")


def bounded_sample(
    df: DataFrame, key: str, content: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` rows and `max_bytes` of content, one row per key, for model fitting.

    Rows are never truncated and are selected in order of the added `draw` column, a hash of the
    key. The sample therefore does not depend on how the input is partitioned.
    """
    hashed = df.select(xxhash64(key).alias("draw"), struct("*").alias("row"))
    smallest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_rows)
    within_cutoff = col("draw") <= lit(smallest_hashes.agg(F.max("draw")).first()[0])
    deduplicated = (
        hashed.where(within_cutoff).groupBy("draw").agg(F.max("row").alias("row"))
    )
    sample = store(deduplicated.select("draw", "row.*"), "sample")

    size = coalesce(octet_length(content), lit(0))
    sample = sample.where(size <= max_bytes)
    sizes = sorted(sample.select("draw", size).collect())
    totals = itertools.accumulate(n_bytes for _, n_bytes in sizes)
    hashes_in_budget = [
        key_hash for (key_hash, _), total in zip(sizes, totals) if total <= max_bytes
    ]
    return sample.where(col("draw") <= lit(max(hashes_in_budget, default=None)))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def digest(value: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, to replace text in equality comparisons."""
    return unhex(substring(sha2(value, 256), 1, 32))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def integers(start: Column | int, stop: Column) -> Column:
    """Return the range [start, stop) as an array. An empty range is null and explodes to no rows."""
    return when(stop > start, sequence(lit(start), stop - 1))
