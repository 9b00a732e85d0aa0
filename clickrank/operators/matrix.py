"""The sparse user-item click count matrix used by both collaborative filtering models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, struct

from clickrank.operators.encoding import Catalog
from clickrank.operators.joins import join_per_user
from clickrank.operators.log import SendLog
from clickrank.schemas import PAIR_KEYS
from clickrank.sources.scratch import materialize


def click_counts(log: SendLog) -> DataFrame:
    """Count `n_clicks` per user-item pair, excluding unclicked sends."""
    return log.clicks().aggregate(PAIR_KEYS, count("*").alias("n_clicks"))


@dataclass(frozen=True)
class ClickMatrix:
    """Sparse `rows` of user_id and `clicked`, an array with one (slot, n) per clicked item.

    Repeated clicks are aggregated before a row is built, so row size is bounded by the catalog
    size regardless of user skew. Users without clicks may have no row.
    """

    catalog: Catalog
    rows: DataFrame

    @classmethod
    def of(cls, log: SendLog, catalog: Catalog) -> "ClickMatrix":
        pair_counts = (
            log.clicks().complete().groupBy(*PAIR_KEYS).agg(count("*").alias("n"))
        )
        user_clicks = (
            catalog.with_slots(pair_counts)
            .groupBy("user_id")
            .agg(collect_list(struct("slot", "n")).alias("clicked"))
            .join(log.users.select("user_id"), "user_id")
        )
        return cls(catalog, materialize(user_clicks, "clicks"))

    def cells(self) -> DataFrame:
        """Return one row of user_id, slot and n per non-zero entry."""
        return self.rows.select("user_id", inline("clicked"))

    def rows_of(self, users: DataFrame) -> DataFrame:
        """Left join `clicked` onto `users`; it is null for users without clicks."""
        return join_per_user(users, self.rows, "left")

    def squared_norms(self) -> DataFrame:
        """Return slot and `squared_norm` for each matrix column with at least one click."""
        clicks = col("n").cast("double")
        return (
            self.cells()
            .groupBy("slot")
            .agg(F.sum(clicks * clicks).alias("squared_norm"))
        )
