"""Column expressions for scores and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    try_divide,
)

from clickrank.kernels.scoring import RANK_SCALE


def sql_double(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def rank_key(score: Column) -> Column:
    """Quantise a score to nine decimals, so floating-point summation order cannot break ties."""
    return rint(score * RANK_SCALE) + 0.0


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability. Extreme logits saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-logit))


def log_loss(logit: Column, impressions: Column, clicks: Column) -> Column:
    """Compute the summed log loss (natural log) for sends that share one logit."""
    softplus = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
    return impressions * softplus - clicks * logit


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def or_zero(column: str) -> Column:
    """Replace nulls in a count column with 0, keeping its name."""
    return expr(f"coalesce({column}, 0) AS {column}")


def total(column: str) -> Column:
    """Sum a count column, keeping its name. Returns 0 for empty input."""
    return expr(f"coalesce(sum({column}), 0) AS {column}")


def send_counts() -> list[Column]:
    """Return aggregate expressions counting all sends (`imps`) and clicked sends (`clicks`)."""
    return [expr("count(*) AS imps"), expr("count_if(clicked = 1) AS clicks")]
