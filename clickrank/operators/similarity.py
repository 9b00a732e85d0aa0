"""Item-item cosine similarity over the columns of the click matrix.

Per-user item pairs are never materialized. Each task aggregates its users into one matrix tile,
and only the non-zero entries are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from clickrank.config import LIST_LENGTH, Limit
from clickrank.kernels.gram import partial_gram
from clickrank.operators.encoding import Catalog
from clickrank.operators.joins import join_small_table
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.ordering import rank_within_group
from clickrank.sources.scratch import materialize


def cosine_similarity(
    matrix: ClickMatrix,
    count_users: bool = False,
    squared_norms: DataFrame | None = None,
) -> DataFrame:
    """Compute `dot` and `sim` for the upper triangle, including the diagonal (slot <= other_slot).

    If `count_users` is set, also return `co_users`, the number of users who clicked both items.
    Pass the matrix's `squared_norms`, if available, to avoid recomputing them.
    """
    norms = matrix.squared_norms() if squared_norms is None else squared_norms
    return _with_cosine(column_products(matrix, count_users), norms)


def update_similarity(
    similarity: DataFrame, previous: ClickMatrix, current: ClickMatrix
) -> DataFrame:
    """Update `cosine_similarity` output after some users' rows change from `previous` to `current`.

    Only those users' products are computed. Their old contribution to each dot product is replaced
    with the new one, which is exact because the products are integers.
    """
    keys = ["slot", "other_slot"]
    retractions = column_products(previous).withColumn("dot", -col("dot"))
    partials = (
        similarity.select(*keys, "dot")
        .union(retractions)
        .union(column_products(current))
    )
    products = (
        partials.groupBy(*keys).agg(F.sum("dot").alias("dot")).where(col("dot") > 0)
    )
    products = materialize(products, "products")
    diagonal = products.where("slot = other_slot").selectExpr(
        "slot", "dot AS squared_norm"
    )
    return _with_cosine(products, materialize(diagonal, "norms"))


def symmetrize(similarity: DataFrame) -> DataFrame:
    """Expand the upper triangle from `cosine_similarity` into the full symmetric matrix."""
    forward = "struct(slot, other_slot)"
    backward = "struct(other_slot AS slot, slot AS other_slot)"
    return similarity.selectExpr(
        f"inline(if(slot = other_slot, array({forward}), array({forward}, {backward})))",
        *similarity.drop("slot", "other_slot").columns,
    )


def to_symmetric_item_pairs(similarity: DataFrame, catalog: Catalog) -> DataFrame:
    """Expand the upper triangle from `cosine_similarity` into ordered (item_id, other_id) pairs."""
    return _with_ids(symmetrize(similarity), catalog)


def nearest_items(matrix: ClickMatrix, k: int = LIST_LENGTH) -> DataFrame:
    """Return each item's `k` most similar other items, with `rank`, `sim` and `co_users`."""
    similarity = cosine_similarity(matrix, count_users=True)
    neighbors = to_symmetric_item_pairs(
        similarity.where(col("slot") != col("other_slot")), matrix.catalog
    )
    return rank_within_group(neighbors, "item_id", "sim", "other_id", k).select(
        "item_id", "rank", "other_id", "sim", col("co_users").cast("long")
    )


def sampled_similarity(
    matrix: ClickMatrix, threshold: float = 0.1, oversampling: float = 2000.0
) -> DataFrame:
    """Return pairs (item_id < other_id) whose sampled `sim_estimate` is at least `threshold`.

    Each cell is sampled with probability proportional to its value divided by its column norm, and
    rescaled by the inverse probability (following Zadeh and Carlsson, "Dimension Independent Matrix
    Square using MapReduce"). The estimate is unbiased, with a relative standard error of about
    1 / sqrt(sim * oversampling), and the number of products per item pair stops growing with the
    number of users.
    """
    norms = materialize(matrix.squared_norms(), "norms")
    keep_prob = least(lit(1.0), col("n") * sqrt(oversampling / col("squared_norm")))
    # Use a hash instead of rand() so that sampling is deterministic across task retries.
    uniform_draw = pmod(xxhash64("user_id", "slot"), lit(2**40)) / 2**40
    sample = (
        join_small_table(matrix.cells(), norms, "slot", "inner")
        .where(uniform_draw < keep_prob)
        .groupBy("user_id")
        .agg(
            collect_list(struct("slot", (col("n") / keep_prob).alias("n"))).alias(
                "clicked"
            )
        )
        .where(size("clicked") > 1)
    )
    estimates = _with_cosine(
        column_products(ClickMatrix(matrix.catalog, sample)), norms
    )
    similar_pairs = estimates.where(
        (col("slot") < col("other_slot")) & (col("sim") >= threshold)
    )
    return _with_ids(similar_pairs, matrix.catalog).select(
        "item_id", "other_id", col("sim").alias("sim_estimate")
    )


def column_products(matrix: ClickMatrix, count_users: bool = False) -> DataFrame:
    """Return the non-zeros of M.T @ M with slot <= other_slot as `dot`, and optional `co_users`."""
    measures = ["dot", "co_users"] if count_users else ["dot"]
    schema = ", ".join(
        ["slot int", "other_slot int", *[f"{name} double" for name in measures]]
    )
    rows = matrix.rows.where(size("clicked") > 0)
    n_items = matrix.catalog.size
    width = math.isqrt(Limit.DENSE_CELLS.of(rows.sparkSession))
    if n_items <= width:
        compute_tile = partial(
            partial_gram, width=n_items, corner=(0, 0), count_users=count_users
        )
        # Each task can emit a full tile, so cap the partition count at the number of cores.
        clicks = rows.select("clicked").coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        )
        partials = clicks.mapInArrow(lambda batches: compute_tile(batches), schema)
    else:
        partials = _partial_products_by_tile(rows, width, count_users, schema)
    # A task emits each cell once, so map-side aggregation would have nothing to combine.
    return (
        partials.repartition("slot", "other_slot")
        .groupBy("slot", "other_slot")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def _partial_products_by_tile(
    rows: DataFrame, width: int, count_users: bool, schema: str
) -> DataFrame:
    """Compute partial products for catalogs wider than one tile.

    Each user is replicated to the tiles that their clicks fall in. Tiles are sharded by user to
    mitigate skew, because the tile containing the popular items is a hot key.
    """

    def compute_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return partial_gram(
            batches, width, (key[0].as_py(), key[1].as_py()), count_users
        )

    def tile_offset(cell: Column) -> Column:
        return cell["slot"] - cell["slot"] % width

    n_shards = rows.sparkSession.sparkContext.defaultParallelism
    tile_clicks = F.filter(
        "clicked", lambda cell: tile_offset(cell).isin(col("top"), col("left"))
    )
    return (
        rows.withColumn("edges", array_distinct(transform("clicked", tile_offset)))
        .withColumn("top", explode("edges"))
        .withColumn(
            "left", explode(F.filter("edges", lambda offset: offset >= col("top")))
        )
        .select(
            "top",
            "left",
            pmod(xxhash64("user_id"), lit(n_shards)).alias("shard"),
            tile_clicks.alias("clicked"),
        )
        .groupBy("top", "left", "shard")
        .applyInArrow(compute_tile, schema)
    )


def _with_cosine(products: DataFrame, norms: DataFrame) -> DataFrame:
    other_norms = norms.toDF("other_slot", "other_squared_norm")
    cosine = col("dot") / sqrt(col("squared_norm") * col("other_squared_norm"))
    return (
        products.join(norms, "slot")
        .join(other_norms, "other_slot")
        .select(*products.columns, least(cosine, lit(1.0)).alias("sim"))
    )


def _with_ids(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    return catalog.with_ids(catalog.with_ids(pairs), "other_slot", "other_id")
