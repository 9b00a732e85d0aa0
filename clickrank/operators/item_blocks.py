"""Sparse item blocks, built on the executors, for catalogs that are too large to broadcast.

Blocks are sized by their number of non-zero similarities and written once. Users are split into
shards, and every shard's task scans the same files, so blocks are never copied to disk per shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from clickrank.config import Limit
from clickrank.kernels.blocks import USERS_BLOCK_ID, dealt, packed, unpacked
from clickrank.operators.literals import empty_table
from clickrank.operators.ordering import with_row_number
from clickrank.operators.similarity import symmetrize
from clickrank.sources.scratch import materialize, store

# A non-zero value and its indices use as much memory as this many dense matrix cells.
MAX_CELLS_PER_NON_ZERO = 4
# Shards consist of whole files; this many files per shard keeps them roughly balanced.
FILES_PER_SHARD = 16
# A file with a single row group is read by one task, regardless of how the scan is split.
SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**31 - 1}
PACKED_NEIGHBOURS_SCHEMA = "slot int, slots binary, sims binary"
NEIGHBOURS_TYPE = "array<struct<slot: int, sim: double>>"


def store_users(users: DataFrame) -> DataFrame:
    """Write users to files small enough for `ItemBlocks.per_shard` to balance across shards."""
    rows_per_file = math.ceil(Limit.TASK_ROWS.of(users.sparkSession) / FILES_PER_SHARD)
    return store(users, "users", maxRecordsPerFile=rows_per_file)


@dataclass(frozen=True)
class ItemBlocks:
    """Stored blocks of consecutive items, each within `Limit.DENSE_CELLS` and in a single file.

    Attributes:
        rows: Each row has a `block` and either an `item` (a struct of slot, item_id and traits) or
            one row of `links`, packed into the binary columns `slots` and `sims`.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls, items: DataFrame, similarity: DataFrame | None, max_items: int
    ) -> "ItemBlocks":
        """Split up to `max_items` items into blocks, using their triangular similarities if any."""
        spark = items.sparkSession
        if similarity is None:
            similarity = empty_table(spark, "slot int, other_slot int, sim double")
        similarity = store(similarity.select("slot", "other_slot", "sim"), "similarity")
        pairs = symmetrize(similarity)
        max_cells = Limit.DENSE_CELLS.of(spark)
        # The minimum cost caps the items per block so its dense trait and score matrices fit.
        cost = greatest(
            MAX_CELLS_PER_NON_ZERO * col("count"), lit(math.isqrt(max_cells) or 1)
        )
        item_costs = items.join(
            pairs.groupBy("slot").count(), "slot", "left"
        ).withColumn("cost", cost)
        assignments = with_row_number(
            item_costs, ["slot"], "offset", max_items, copies="cost"
        ).select(
            expr(f"int(offset div {max_cells or 1}) AS block"),
            struct(*items.columns).alias("item"),
        )
        assignments = materialize(assignments, "places")
        first_slots = dict(
            assignments.groupBy("block").agg(F.min("item.slot")).collect()
        )
        assign_to_blocks = partial(dealt, first_slots=first_slots)
        links = similarity.mapInArrow(
            lambda batches: assign_to_blocks(batches), "block int, cells binary"
        )
        df = assignments.unionByName(links, allowMissingColumns=True)
        df = _fill_null_structs(
            df.repartitionById(max(len(first_slots), 1), "block"), "item"
        )
        schema = StructType(
            [
                *assignments.schema.toNullable(),
                *StructType.fromDDL(PACKED_NEIGHBOURS_SCHEMA),
            ]
        )
        return cls(
            store(
                df.mapInArrow(packed, schema),
                "blocks",
                lasting=True,
                **SINGLE_ROW_GROUP_OPTIONS,
            )
        )

    @property
    def links(self) -> DataFrame:
        """Per `block` and `slot`, the slot's `neighbours` in that block as (slot, sim) structs."""
        df = self.rows.where(col("slot").isNotNull()).drop("item")
        return df.mapInArrow(
            unpacked, f"block int, slot int, neighbours {NEIGHBOURS_TYPE}"
        )

    def per_shard(
        self, users: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `score_fn` to each shard of `users`, which must come from `store_users`.

        `score_fn` receives a single partition: the shard's rows as `user` structs, followed by each
        block in turn. Similarities are filtered to items clicked by at least one user.
        """
        clicked = users.select(explode("clicked.slot").alias("slot")).distinct()
        clicked = materialize(clicked.withColumn("wanted", lit(True)), "clicked")
        blocks = self.rows.join(broadcast(clicked), "slot", "left")
        blocks = blocks.where("wanted OR slot IS NULL").drop("wanted")

        def score_shard(shard: DataFrame) -> DataFrame:
            user_rows = shard.select(
                lit(USERS_BLOCK_ID).alias("block"), struct("*").alias("user")
            )
            df = user_rows.unionByName(blocks, allowMissingColumns=True).coalesce(1)
            # Spark runs a union in one task if every input is known to have a single partition.
            return score_fn(_fill_null_structs(df, "user", "item")).coalesce(2)

        return _balanced_union(
            [score_shard(shard) for shard in _split_into_shards(users)]
        )


def _fill_null_structs(df: DataFrame, *struct_cols: str) -> DataFrame:
    """Fill null structs with empty arrays: null array runs take quadratic time to reach Python."""

    def build_empty_struct(dtype: StructType) -> Column:
        fields = [
            array() if isinstance(f.dataType, ArrayType) else lit(None) for f in dtype
        ]
        return struct(*fields).cast(dtype.toNullable())

    dtypes = {name: df.schema[name].dataType for name in struct_cols}
    return df.withColumns(
        {
            name: coalesce(name, build_empty_struct(dtype))
            for name, dtype in dtypes.items()
        }
    )


def _split_into_shards(users: DataFrame) -> list[DataFrame]:
    """Split users into shards of up to about `Limit.TASK_ROWS`, each scanning only its files."""
    spark = users.sparkSession
    file_name_col = col("_metadata.file_name")
    row_counts = dict(users.groupBy(file_name_col).count().collect())
    cores = spark.sparkContext.defaultParallelism
    shards_per_core = math.ceil(
        sum(row_counts.values()) / (cores * Limit.TASK_ROWS.of(spark))
    )
    n_shards = min(cores * shards_per_core, len(row_counts))
    shard_files = [[] for _ in range(n_shards)]
    shard_sizes = [0] * n_shards
    for name in sorted(row_counts, key=row_counts.get, reverse=True):
        smallest_shard = shard_sizes.index(min(shard_sizes))
        shard_files[smallest_shard].append(name)
        shard_sizes[smallest_shard] += row_counts[name]
    return [users.where(file_name_col.isin(files)) for files in shard_files] or [users]


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced binary tree to keep the query plan shallow."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )
