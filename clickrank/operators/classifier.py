"""Training stage two: L2-regularised logistic regression on unscaled features.

The weights minimise `0.5 * sum(weight ** 2) + c * sum(log loss)`; the intercept is not penalised.
Mixing rates, raw counts and collinear one-hot features makes the problem ill-conditioned, so
MLlib's L-BFGS needs about 100 passes over the data. Newton's method needs about six, shared by all
model variants. Training falls back to MLlib when there are too many features to build a Hessian.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from clickrank.config import DEFAULTS, Limit
from clickrank.functions.scores import total
from clickrank.kernels.logistic import packed, partial_derivatives, unpack_examples
from clickrank.operators.encoding import Vocabulary
from clickrank.operators.literals import constant_table
from clickrank.operators.weights import Weights
from clickrank.schemas import ATTRIBUTES, INTERCEPT, NUMERIC_FEATURES
from clickrank.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Newton's method takes its final step once the predicted relative improvement is below this
# threshold. Convergence is quadratic by then, so the remaining error is much smaller.
TOLERANCE = 1e-7
FIRST_INDICATOR = 1 + len(NUMERIC_FEATURES)
# A scan may load an entire row group of packed examples into memory, so keep row groups small.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 * 1024 * 1024}


@dataclass(frozen=True)
class Variant:
    """A model configuration: inverse regularisation `c` and the features or attributes to drop."""

    c: float = DEFAULTS.c
    dropped: tuple[str, ...] = ()

    def input_count(self, vocabulary: Vocabulary) -> int:
        """Return the number of features after one-hot encoding, excluding the intercept."""
        return int(self.uses(vocabulary).sum()) - 1

    def uses(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return a mask of active weights, ordered as intercept, numeric features, then labels."""
        label_attributes = [
            name for name in sorted(ATTRIBUTES) for _ in range(vocabulary.sizes[name])
        ]
        return np.isin(
            [INTERCEPT, *NUMERIC_FEATURES, *label_attributes], self.dropped, invert=True
        )


def fit_click_models(
    examples: DataFrame,
    vocabulary: Vocabulary,
    variants: Sequence[Variant],
    max_iterations: int = DEFAULTS.max_iterations,
) -> list[Weights]:
    """Fit each variant and return its weights, or an empty list if either class is missing.

    Each example holds the categorical labels and numeric features of a user-item pair, and
    aggregates `imps` sends, of which `clicks` were clicked.
    """
    for attribute in ATTRIBUTES:
        feature_index = col("position") + FIRST_INDICATOR
        examples = vocabulary.encode(
            examples, attribute, feature_index, f"{attribute}_input"
        )
    indicators = [
        col(f"{attribute}_input").alias(attribute) for attribute in ATTRIBUTES
    ]
    encoded = examples.select("imps", "clicks", *NUMERIC_FEATURES, *indicators)
    width = FIRST_INDICATOR + sum(vocabulary.sizes.values())
    use_newton = width <= Limit.NEWTON_INPUTS.of(encoded.sparkSession)
    if use_newton:
        # Serialising rows to Python costs more than the computation in a pass, so pack them once.
        encoded = encoded.mapInArrow(packed, "examples binary, imps long, clicks long")
    encoded = materialize(encoded, "examples", **SMALL_ROW_GROUPS)
    imps, clicks = encoded.agg(total("imps"), total("clicks")).first()
    if not 0 < clicks < imps:
        return []

    if use_newton:
        initial_weights = np.zeros(width)
        initial_weights[0] = np.log(clicks / (imps - clicks))
        solvers = [
            _NewtonSearch(v.c, v.uses(vocabulary), initial_weights) for v in variants
        ]
        solutions = _fit_by_newton(encoded, solvers, max_iterations)
    else:
        solutions = [
            _fit_by_mllib(encoded, v, width, imps, max_iterations) for v in variants
        ]
    return [_to_named_weights(solution, vocabulary) for solution in solutions]


class _NewtonSearch:
    """Newton solver state for one variant. Halves the step whenever the objective increases."""

    def __init__(self, c: float, active_mask: np.ndarray, start: np.ndarray) -> None:
        self.c = c
        self.used = active_mask
        self.penalised = np.arange(len(start)) > 0
        self.weights = self.accepted = start
        self.best = np.inf
        self.converged = False

    def advance(self, aggregates: np.ndarray) -> None:
        """Update `weights` using the loss, gradient and Hessian summed at the current weights."""
        width = len(self.weights)
        penalised_weights = self.weights * self.penalised
        objective = self.c * aggregates[0] + penalised_weights @ penalised_weights / 2
        if objective > self.best:
            self.weights = (self.weights + self.accepted) / 2
            return
        self.accepted, self.best = self.weights, objective

        gradient = (self.c * aggregates[1 : 1 + width] + penalised_weights)[self.used]
        hessian = self.c * aggregates[1 + width :].reshape(width, width) + np.diag(
            self.penalised
        )
        hessian = hessian[np.ix_(self.used, self.used)]
        scale = np.sqrt(hessian.diagonal())
        step = (
            np.linalg.solve(hessian / np.outer(scale, scale), gradient / scale) / scale
        )
        self.weights = self.accepted.copy()
        self.weights[self.used] -= step
        self.converged = gradient @ step / 2 <= TOLERANCE * objective


def _fit_by_newton(
    encoded: DataFrame, solvers: list[_NewtonSearch], max_iterations: int
) -> list[np.ndarray]:
    for _ in range(max_iterations):
        active = [solver for solver in solvers if not solver.converged]
        if not active:
            break
        aggregates = _summed_derivatives(
            encoded, np.array([solver.weights for solver in active])
        )
        for solver, solver_aggregates in zip(active, aggregates):
            solver.advance(solver_aggregates)
    if not all(solver.converged for solver in solvers):
        logger.warning(
            "The classifier did not converge in %d iterations", max_iterations
        )
    return [
        solver.weights if solver.converged else solver.accepted for solver in solvers
    ]


def _summed_derivatives(encoded: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Compute each model's loss, gradient and Hessian in a single pass.

    Partial sums are merged in a shuffle, so the driver collects only one Hessian per model.
    """
    numeric = list(NUMERIC_FEATURES)
    indicators = list(ATTRIBUTES)
    num_partitions = encoded.sparkSession.sparkContext.defaultParallelism
    partial_sums = encoded.coalesce(num_partitions).mapInArrow(
        lambda batches: partial_derivatives(
            unpack_examples(batches), numeric, indicators, weights
        ),
        "cell int, value double",
    )
    aggregates = (
        partial_sums.groupBy("cell").agg(total("value")).toArrow().sort_by("cell")
    )
    return aggregates["value"].to_numpy().reshape(len(weights), -1)


def _fit_by_mllib(
    encoded: DataFrame, variant: Variant, width: int, sends: int, max_iterations: int
) -> np.ndarray:
    numeric = [name for name in NUMERIC_FEATURES if name not in variant.dropped]
    attributes = [name for name in ATTRIBUTES if name not in variant.dropped]
    outcomes = array(
        struct(lit(1.0).alias("label"), col("clicks").alias("sends")),
        struct(lit(0.0).alias("label"), (col("imps") - col("clicks")).alias("sends")),
    )
    # Map null attribute values to the last category index, which OneHotEncoder drops.
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
    index_cols = [
        coalesce(name, lit(width)).cast("double").alias(name, metadata=nominal_metadata)
        for name in attributes
    ]
    df = encoded.select(*numeric, *index_cols, inline(outcomes)).where(col("sends") > 0)
    for name in attributes:
        df = (
            OneHotEncoder(inputCol=name, outputCol=f"{name}_vector")
            .fit(df)
            .transform(df)
        )
    vector_cols = [f"{name}_vector" for name in attributes]
    model = LogisticRegression(
        weightCol="sends",
        regParam=1 / (variant.c * sends),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-12,
    ).fit(
        VectorAssembler(
            inputCols=numeric + vector_cols, outputCol="features"
        ).transform(df)
    )

    coefficients = model.coefficients.toArray()
    weights = coefficients[len(numeric) :].reshape(len(attributes), width).sum(axis=0)
    weights[0] = model.intercept
    weights[[1 + NUMERIC_FEATURES.index(name) for name in numeric]] = coefficients[
        : len(numeric)
    ]
    return weights


def _to_named_weights(weights: np.ndarray, vocabulary: Vocabulary) -> Weights:
    features = [INTERCEPT, *NUMERIC_FEATURES, *vocabulary.features]
    return Weights(
        constant_table(vocabulary.labels.sparkSession, feature=features, weight=weights)
    )
