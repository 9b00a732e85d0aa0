"""The send log and its user and item dimension tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, to_date, unix_date, when

from clickrank.functions.scores import send_counts
from clickrank.operators.joins import (
    find_hot_keys,
    join_small_table,
    lookup,
    prefilter_by_keys,
)
from clickrank.sources.scratch import materialize


def send_day() -> Column:
    """Return the send date as days since 1970-01-01."""
    return unix_date(to_date("ts"))


@dataclass(frozen=True)
class DayPartitionedLog:
    """A log partitioned by day: `rows` with their `day`, daily row counts, and the log version."""

    rows: DataFrame
    sizes: DataFrame
    version: str | None


@dataclass(frozen=True)
class SendLog:
    """Ad sends, as `rows` of user_id, item_id, clicked and ts, with both dimension tables.

    A row is valid if `clicked` is 0 or 1, `ts` is not null, and its user and item are known.
    Rows are not deduplicated. All methods except `enriched` use only valid rows. Ids must be unique
    in `users` and `items`. Set `validated` to skip the checks when the rows are known to be valid.
    `whole` is the parent log if this one is a subset. `days` is set for logs read from an archive.
    """

    rows: DataFrame
    users: DataFrame
    items: DataFrame
    validated: bool = False
    whole: "SendLog | None" = None
    days: DayPartitionedLog | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @cached_property
    def hot_users(self) -> DataFrame | None:
        """The `find_hot_keys` result for user_id, sampled once for a log and all its subsets."""
        return (
            self.whole.hot_users
            if self.whole
            else find_hot_keys(self.rows, ["user_id"])
        )

    def with_rows(self, df: DataFrame) -> "SendLog":
        """Return a log over `df`, a subset of this log's rows that may have extra columns."""
        return replace(self, rows=df, whole=self.whole or self, days=None)

    def where(self, condition: Column) -> "SendLog":
        return self.with_rows(self.rows.where(condition))

    def of_users(self, user_ids: Sequence[str] | None) -> "SendLog":
        """Filter the sends and users to `user_ids`, or return the log unchanged if None."""
        if user_ids is None:
            return self
        is_selected = col("user_id").isin(list(user_ids))
        return replace(self.where(is_selected), users=self.users.where(is_selected))

    def stored(self) -> "SendLog":
        """Materialize the log to a scratch table. Intended for small subsets of a large log."""
        return SendLog(
            materialize(self.rows, "sends"), self.users, self.items, self.validated
        )

    def clicks(self) -> "SendLog":
        """Filter the log to clicked sends."""
        return self.where(col("clicked") == 1)

    def pooled_by_age(self) -> "SendLog":
        """Return a log of the valid rows that treats each age bucket as a single user.

        Item, age and global counts are unchanged and can be computed without a shuffle by user.
        """
        pooled_id = expr("coalesce(concat('age ', age_bucket), 'no age') AS user_id")
        df = (
            self.valid("age_bucket").withColumn("user_id", pooled_id).drop("age_bucket")
        )
        pooled_users = self.users.select(pooled_id, "age_bucket").distinct()
        return SendLog(df, pooled_users, self.items, validated=True)

    def enriched(self) -> DataFrame:
        """Left join user and item attributes onto all rows, including invalid ones."""
        joined = self._join(
            self._join(self.rows, self.items, "left"), self.users, "left"
        )
        return joined.select(
            *self.rows.columns, "age_bucket", "category", "price_bucket"
        )

    def complete(self) -> DataFrame:
        """Apply all checks except referential integrity, for callers that join the dimensions."""
        return self.rows.where(
            "clicked IN (0, 1) AND ts IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL"
        )

    def valid(self, *attributes: str) -> DataFrame:
        """Return the valid rows with the requested user and item attributes."""
        df = self.complete()
        for key, dimension in self._dimensions().items():
            df = self._match(df, key, dimension, attributes)
        return df.select(*self.rows.columns, *attributes)

    def aggregate(self, keys: Sequence[str], *measures: Column) -> DataFrame:
        """Aggregate the valid rows by columns of the log or of its dimensions.

        A dimension whose id is a grouping key is joined after aggregation. The join then shuffles
        one row per group instead of one per send, and has no hot keys.
        """
        df, group_keys, deferred_dims = self.complete(), list(keys), {}
        for key, dimension in self._dimensions().items():
            if key in keys:
                deferred_dims[key] = dimension.select(
                    *[c for c in dimension.columns if c in keys]
                )
                group_keys = [
                    c for c in group_keys if c == key or c not in dimension.columns
                ]
            else:
                df = self._match(df, key, dimension, keys)
        aggregated = df.groupBy(*group_keys).agg(*measures)
        measure_cols = aggregated.columns[len(group_keys) :]
        for key, dimension in deferred_dims.items():
            if len(dimension.columns) > 1 or not self.validated:
                aggregated = aggregated.join(
                    prefilter_by_keys(dimension, self.rows, [key]), key
                )
        return aggregated.select(*keys, *measure_cols)

    def counts(self, *keys: str) -> DataFrame:
        """Count `imps` and `clicks` for each group of valid rows."""
        return self.aggregate(keys, *send_counts())

    def audience(self) -> DataFrame:
        """Return the distinct users with at least one valid row."""
        return self.counts("user_id").select("user_id")

    def activity(self) -> DataFrame:
        """Return `imps`, `clicks`, and the distinct `sent_items` and `clicked_items` per user.

        The sets are partially aggregated in each task and are bounded by the catalog size.
        """
        return self.aggregate(
            ["user_id"],
            *send_counts(),
            collect_set("item_id").alias("sent_items"),
            collect_set(when(col("clicked") == 1, col("item_id"))).alias(
                "clicked_items"
            ),
        )

    def _dimensions(self) -> dict[str, DataFrame]:
        return {"item_id": self.items, "user_id": self.users}

    def _match(
        self,
        df: DataFrame,
        key: str,
        dimension: DataFrame,
        requested_cols: Sequence[str],
    ) -> DataFrame:
        attributes = [
            column for column in dimension.columns if column in requested_cols
        ]
        if self.validated and not attributes:
            return df
        how = "inner" if attributes else "left_semi"
        return self._join(df, dimension.select(key, *attributes), how)

    def _join(self, df: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        if "item_id" in dimension.columns:
            return join_small_table(df, dimension, "item_id", how)
        return lookup(df, dimension, ["user_id"], how, lambda: self.hot_users)
