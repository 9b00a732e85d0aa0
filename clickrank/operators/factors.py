"""Truncated singular value decomposition of the uncentred click matrix."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

from clickrank.config import Limit
from clickrank.kernels.gram import partial_product, sum_shares
from clickrank.operators.encoding import Catalog
from clickrank.operators.joins import join_small_table
from clickrank.operators.literals import constant_table
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.similarity import column_products

# Singular values below this fraction of the largest are excluded from reports.
ZERO_TOLERANCE = 1e-6
# Eigenvalues below this fraction of the largest lose significant precision.
MIN_EIGENVALUE_RATIO = 1e-5
# Above this eigenvalue ratio, rounding error in M.T @ M makes the smaller eigenvalues unreliable.
MAX_CONDITION_NUMBER = 1e8
# LOBPCG settings for large catalogs: extra vectors to speed up convergence, and stopping criteria.
OVERSAMPLING_VECTORS = 12
RESIDUAL_TOLERANCE = 1e-10
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Factors:
    """Singular values in descending order, and `items` with each slot's `factors`, one per value.

    Given item factors V, a pair's latent score is its entry in M @ V @ V.T. If there are no
    components, all scores are 0.
    """

    sigma: tuple[float, ...]
    items: DataFrame

    @classmethod
    def none(cls, spark: SparkSession) -> "Factors":
        return _build_factors(spark, np.zeros(0), np.zeros((0, 0)))

    def truncated(self, rank: int) -> "Factors":
        """Keep the top `rank` components, which give the best approximation of that rank."""
        truncated_items = self.items.withColumn("factors", F.slice("factors", 1, rank))
        return Factors(self.sigma[:rank], truncated_items)

    def significant(self) -> "Factors":
        """Drop components below `ZERO_TOLERANCE` relative to the largest. Not for scoring."""
        return self.truncated(
            sum(value >= ZERO_TOLERANCE * self.sigma[0] for value in self.sigma)
        )

    def singular_values(self) -> DataFrame:
        """Return each singular value as `sigma`, with its one-based `component` number."""
        return constant_table(
            self.items.sparkSession,
            component=pa.array(range(1, len(self.sigma) + 1), pa.int32()),
            sigma=pa.array(self.sigma, pa.float64()),
        )

    def users(self, matrix: ClickMatrix) -> DataFrame:
        """Return `user_id` and `factors` (the rows of M @ V) for users with at least one click."""
        sums = [F.sum(col("n") * col("factors")[i]) for i in range(len(self.sigma))]
        return (
            join_small_table(matrix.cells(), self.items, "slot", "inner")
            .groupBy("user_id")
            .agg(array(*sums).cast("array<double>").alias("factors"))
        )

    def loadings(self, catalog: Catalog) -> DataFrame:
        """Return one row per component and item, with `sigma` and the item's `loading`."""
        exploded = catalog.with_ids(self.items).select("item_id", posexplode("factors"))
        return exploded.select(
            (col("pos") + 1).alias("component"),
            "item_id",
            lit(list(self.sigma)).cast("array<double>")[col("pos")].alias("sigma"),
            col("col").alias("loading"),
        )


def supports_rank(users: DataFrame, catalog: Catalog, rank: int) -> bool:
    """Return whether `rank` is positive and smaller than both matrix dimensions."""
    return 0 < rank < catalog.size and len(users.select(lit(1)).take(rank + 1)) > rank


def factorize(
    matrix: ClickMatrix, users: DataFrame, rank: int, products: DataFrame | None = None
) -> Factors:
    """Compute the top `rank` components over all `users`, or none if the matrix is too small.

    If the item-by-item Gram matrix M.T @ M fits in memory, Spark aggregates it in one pass for an
    exact eigendecomposition. Pass `products` to reuse an existing aggregate. Falls back to the
    iterative LOBPCG solver for larger catalogs or an ill-conditioned Gram matrix.
    """
    spark = matrix.rows.sparkSession
    size = matrix.catalog.size
    if not supports_rank(users, matrix.catalog, rank):
        return Factors.none(spark)
    # Both solvers exclude items with no clicks, which keeps their loadings at exactly 0.
    use_dense = size * size <= Limit.DENSE_CELLS.of(spark)
    if use_dense:
        clicked, gram = _dense_gram(
            column_products(matrix) if products is None else products, size
        )
        eigvals, eigvecs = _eigenpairs(gram, rank)
        use_dense = all(
            eigvals[:1] <= MAX_CONDITION_NUMBER * np.maximum(eigvals[-1:], 1)
        )
    if not use_dense:
        Limit.FACTOR_CELLS.require(spark, size * 3 * (rank + OVERSAMPLING_VECTORS))
        clicked = np.sort(
            matrix.cells().select("slot").distinct().toArrow()["slot"].to_numpy()
        )
        eigvals, eigvecs = _lobpcg_eigenpairs(
            partial(_multiply_gram, matrix, clicked), len(clicked), rank
        )
    loadings = np.zeros((size, len(eigvals)))
    loadings[clicked] = eigvecs
    return _build_factors(spark, np.sqrt(np.maximum(eigvals, 0)), loadings)


def _dense_gram(products: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    entries = products.select("slot", "other_slot", "dot").toArrow()
    slot, other_slot, dot = (column.to_numpy() for column in entries.columns)
    gram = np.zeros((size, size))
    gram[slot, other_slot] = gram[other_slot, slot] = dot
    clicked = np.flatnonzero(gram.diagonal())
    return clicked, gram[np.ix_(clicked, clicked)]


def _eigenpairs(gram: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `rank` largest eigenvalues and their eigenvectors.

    Solver error scales with the largest eigenvalue, which a single outlier click count can
    inflate. Much smaller eigenvalues are recomputed in the subspace spanned by their eigenvectors.
    """
    eigvals, eigvecs = np.linalg.eigh(gram)
    block_size = len(eigvals)
    while True:
        num_small = np.count_nonzero(
            eigvals[:block_size]
            < MIN_EIGENVALUE_RATIO * eigvals[:block_size].max(initial=0)
        )
        if not len(eigvals) - rank < num_small < block_size:
            break
        basis = eigvecs[:, :num_small]
        block_size = num_small
        eigvals[:num_small], rotation = np.linalg.eigh(basis.T @ gram @ basis)
        eigvecs[:, :num_small] = basis @ rotation
    return eigvals[::-1][:rank], eigvecs[:, ::-1][:, :rank]


def _lobpcg_eigenpairs(
    gram_matmul: Callable[[np.ndarray], np.ndarray], size: int, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top `rank` eigenpairs with LOBPCG, a matrix-free alternative to `_eigenpairs`.

    Each iteration optimises over the span of the current vectors, their residuals and the
    previous iteration's vectors.
    """
    block_size = rank + OVERSAMPLING_VECTORS
    trial_vectors = np.random.default_rng(0).normal(size=(size, 3 * block_size))
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(trial_vectors)[0]
        products = gram_matmul(basis)
        eigvals, rotation = _eigenpairs(basis.T @ products, block_size)
        eigvecs = basis @ rotation
        rotated_products = products @ rotation
        projected_gram = eigvecs.T @ rotated_products
        residuals = rotated_products - eigvecs @ projected_gram
        # Ignore projections onto larger components: they are rounding error amplified by the
        # larger eigenvalues.
        errors = np.vstack([residuals, np.tril(projected_gram, -1)])
        if (
            np.linalg.norm(errors, axis=0)
            <= RESIDUAL_TOLERANCE * np.maximum(eigvals, 1)
        )[:rank].all():
            return eigvals[:rank], eigvecs[:, :rank]
        trial_vectors = np.hstack([eigvecs, residuals, basis[:, :block_size]])
    raise ArithmeticError(
        f"The factors have not converged after {MAX_ITERATIONS} passes"
    )


def _multiply_gram(
    matrix: ClickMatrix, slots: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute M.T @ M @ basis without shuffling users. Rows of `basis` correspond to `slots`."""
    sc = matrix.rows.sparkSession.sparkContext
    padded_basis = np.zeros((matrix.catalog.size, basis.shape[1]))
    padded_basis[slots] = basis
    broadcast_basis = sc.broadcast(padded_basis)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_product(batches, broadcast_basis.value)

    schema = "start long, cells array<double>"
    rows = matrix.rows.select("clicked").coalesce(sc.defaultParallelism)
    sums = (
        rows.mapInArrow(multiply, schema)
        .groupBy("start")
        .applyInArrow(sum_shares, schema)
    )
    entries = (
        sums.toArrow().sort_by("start")["cells"].combine_chunks().flatten().to_numpy()
    )
    broadcast_basis.destroy()
    return entries.reshape(padded_basis.shape)[slots]


def _build_factors(
    spark: SparkSession, sigma: np.ndarray, loadings: np.ndarray
) -> Factors:
    slots = np.arange(len(loadings) if len(sigma) else 0, dtype=np.int32)
    offsets = np.arange(len(slots) + 1, dtype=np.int32) * len(sigma)
    factors = pa.ListArray.from_arrays(offsets, loadings.ravel())
    return Factors(
        tuple(sigma.tolist()), constant_table(spark, slot=slots, factors=factors)
    )
