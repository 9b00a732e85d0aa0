"""Additive smoothing of click rates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clickrank.functions.scores import sql_double

ZERO_CLICK_RULES = ("prior", "smooth")


@dataclass(frozen=True)
class Smoothing:
    """Smooths each group's CTR with a pseudo-count of `beta` sends at the global CTR.

    `zero_click` controls the CTR of a group with sends but no clicks: "prior" falls back to the
    global CTR, as for an unseen group, and "smooth" applies the usual smoothing formula.
    """

    beta: float = 5.0
    zero_click: str = "prior"

    def __post_init__(self) -> None:
        if self.beta < 0:
            raise ValueError("beta must not be negative")
        if self.zero_click not in ZERO_CLICK_RULES:
            raise ValueError(f"zero_click must be one of {ZERO_CLICK_RULES}")

    def rate(self, imps_col: str, clicks_col: str, global_ctr: float | None) -> Column:
        """Return the smoothed CTR: the global CTR for zero sends, and null for null counts."""
        return expr(self.rate_sql(imps_col, clicks_col, global_ctr))

    def rate_sql(self, imps_col: str, clicks_col: str, global_ctr: float | None) -> str:
        """Return `rate` as a SQL string for use in larger expressions."""
        prior = sql_double(global_ctr)
        beta = sql_double(self.beta)
        count_col = clicks_col if self.zero_click == "prior" else imps_col
        return f"if({count_col} = 0, {prior}, ({clicks_col} + {beta} * {prior}) / ({imps_col} + {beta}))"
