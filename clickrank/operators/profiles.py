"""Aggregate the send log into one profile row per user.

Sends and users are co-partitioned in a single shuffle, and each task aggregates a user's sends for
all periods in one pass. A row has one entry per item, so its size is bounded by the catalog size.
To mitigate skew, the sends of hot users are pre-aggregated per item before that shuffle.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    inline,
    lit,
    map_from_entries,
    shiftrightunsigned,
    struct,
)
from pyspark.sql.types import StructType

from clickrank.functions.lists import or_empty
from clickrank.functions.scores import total
from clickrank.kernels.tallies import tally
from clickrank.operators.encoding import Catalog
from clickrank.operators.joins import join_small_table, collapse_hot_key_duplicates
from clickrank.operators.log import SendLog
from clickrank.schemas import FACETS, USER_ATTRIBUTES
from clickrank.sources.scratch import store

USER_COLUMNS = ("user_id", *USER_ATTRIBUTES)
LABEL_CODES = tuple(facet.code for facet in FACETS)
USER_FIELDS = {
    "user_imps": "bigint",
    "user_clicks": "bigint",
    "user_tastes": "map<int, struct<imps: bigint, clicks: bigint>>",
    "clicked": "array<struct<slot: int, n: bigint>>",
}
ITEM_FIELDS = {"item_imps": "bigint", "item_clicks": "bigint", "squared_norm": "double"}


class Profiles(NamedTuple):
    """One period's user profiles (`users`) and per-slot `ITEM_FIELDS` of sent items (`items`)."""

    users: DataFrame
    items: DataFrame


def build_profiles(
    log: SendLog,
    catalog: Catalog,
    periods: Mapping[str, Column],
    earlier: DataFrame | None = None,
) -> dict[str, Profiles]:
    """Build and materialize every registered user's profile per period in one pass over the log.

    Each period is either a predicate on the log's rows or an integer row weight, which may be
    negative. Periods may overlap. In addition to user_id and age_bucket, a profile contains:

    * `user_imps` and `user_clicks`;
    * `user_tastes`, a map from the code of each label sent to its `imps` and `clicks`;
    * `clicked`, an array of (slot, n), which is the user's row of the click matrix.

    If provided, `earlier` profiles go through the same shuffle and are added to every period's
    profiles. A user may appear in only one input; if in both, the log's attributes take precedence.
    Entries that sum to zero are dropped. If a period changes a click count, `former_clicked` holds
    the user's previous row of the click matrix; otherwise it is null.
    """

    def to_ddl(fields: dict[str, str]) -> str:
        return ", ".join(
            f"{period}_{name} {fields[name]}" for period in periods for name in fields
        )

    users, user_fields = log.users.select(*USER_COLUMNS), USER_FIELDS
    combined = users.unionByName(
        _encode_sends(log, catalog, periods), allowMissingColumns=True
    )
    if earlier is not None:
        previous_profiles = earlier.select(
            *USER_COLUMNS, struct(*USER_FIELDS).alias("earlier")
        )
        combined = combined.unionByName(previous_profiles, allowMissingColumns=True)
        user_fields = USER_FIELDS | {"former_clicked": USER_FIELDS["clicked"]}
    agg_schema = StructType.fromDDL(
        f"{to_ddl(user_fields)}, slot int, {to_ddl(ITEM_FIELDS)}"
    )
    schema = StructType([*users.schema, *agg_schema]).toNullable()
    summed = partial(
        tally, user_columns=USER_COLUMNS, labels=LABEL_CODES, periods=list(periods)
    )
    aggregated = (
        combined.repartition("user_id")
        # Integers sort faster than strings, and `tally` handles hash collisions between users.
        .withColumn("user_hash", shiftrightunsigned(F.hash("user_id"), 1))
        .sortWithinPartitions("user_hash")
        .mapInArrow(lambda batches: summed(batches, sorted_by="user_hash"), schema)
    )
    stored = store(aggregated, "profiles")

    def select_period(period: str) -> Profiles:
        def alias_exprs(fields: dict[str, str]) -> list[str]:
            return [f"{period}_{name} AS {name}" for name in fields]

        subtotals = stored.where("slot IS NOT NULL").selectExpr(
            "slot", *alias_exprs(ITEM_FIELDS)
        )
        return Profiles(
            stored.where("slot IS NULL").selectExpr(
                *USER_COLUMNS, *alias_exprs(user_fields)
            ),
            subtotals.groupBy("slot").agg(*map(total, ITEM_FIELDS)),
        )

    return {period: select_period(period) for period in periods}


def reindex_profiles(
    profiles: DataFrame, slots: DataFrame, code_mapping: DataFrame
) -> DataFrame:
    """Replace each `slot` and `code` in the profiles with its new index from the `moved` column."""
    cells = join_small_table(
        profiles.select("user_id", inline("clicked")), slots, "slot", "inner"
    )
    cells = cells.selectExpr("user_id", "struct(moved AS slot, n) AS cell")
    label_counts = profiles.selectExpr(
        "user_id", "explode(user_tastes) AS (code, counts)"
    )
    label_counts = join_small_table(label_counts, code_mapping, "code", "inner")
    label_counts = label_counts.selectExpr("user_id", "struct(moved, counts) AS taste")
    entries = cells.unionByName(label_counts, allowMissingColumns=True).groupBy(
        "user_id"
    )
    collected = entries.agg(
        *[collect_list(name).alias(f"{name}s") for name in ("cell", "taste")]
    )
    fields = {
        "clicked": or_empty("cells"),
        "user_tastes": map_from_entries(or_empty("tastes")),
    }
    return (
        profiles.join(collected, "user_id", "left")
        .withColumns(fields)
        .select(profiles.columns)
    )


def _encode_sends(
    log: SendLog, catalog: Catalog, periods: Mapping[str, Column]
) -> DataFrame:
    """Return sends of catalog items with slot, label codes, `copies` and per-period weights."""
    weights = [
        coalesce(col.cast("long"), lit(0)).alias(name) for name, col in periods.items()
    ]
    sends = catalog.with_slots(log.complete(), *LABEL_CODES)
    sends = sends.select(
        "user_id", "slot", *LABEL_CODES, F.col("clicked").cast("int"), *weights
    )
    return collapse_hot_key_duplicates(sends, ["user_id"], lambda: log.hot_users)
