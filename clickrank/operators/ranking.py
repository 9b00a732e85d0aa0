"""Recommendation formats and conversions between them.

* rankings: user_id and `ranked`, an array of structs with item_id and `score`, best first.
* lists: user_id and `items`, the item ids only. Used by metrics and audits.
* packed lists: user_id and `recommended_items`, the space-separated ids used for delivery.

All formats have one row per user, so converting between them needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    flatten,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from clickrank.config import LIST_LENGTH
from clickrank.functions.lists import join_ids, split_ids
from clickrank.functions.scores import rank_key


def top_k_by_score(entries: Column, k: int) -> Column:
    """Return the top `k` structs of an array by `score`, breaking ties by ascending item_id."""
    keyed = transform(
        entries,
        lambda entry: struct(
            rank_key(-entry["score"]), entry["item_id"], entry.alias("entry")
        ),
    )
    return F.slice(sort_array(keyed), 1, k)["entry"]


def collect_top_sends(k: int) -> Column:
    """Aggregate a user's distinct pairs, with `score` and `imps`, into their top `k` sends.

    An item sent multiple times occupies multiple ranks.
    """

    def repeat_per_send(entry: Column) -> Column:
        return array_repeat(entry, least(entry["imps"], lit(k)).cast("int"))

    top_items = top_k_by_score(collect_list(struct("item_id", "score", "imps")), k)
    return F.slice(flatten(transform(top_items, repeat_per_send)), 1, k)


def rank_sent_items(pairs: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank the ads sent to each user, given distinct pairs with `score` and `imps`."""
    return pairs.groupBy("user_id").agg(collect_top_sends(k).alias("ranked"))


def explode_rankings(rankings: DataFrame) -> DataFrame:
    """Explode to one row per user and 1-based `rank`, keeping entry fields and other columns."""
    other_columns = rankings.drop("ranked").columns
    entries = rankings.select(
        *other_columns, posexplode("ranked").alias("position", "entry")
    )
    return entries.select(
        *other_columns, (col("position") + 1).alias("rank"), "entry.*"
    )


def collect_rankings(ranks: DataFrame) -> DataFrame:
    """Collect each user's top (rank, item_id, score) rows; the inverse of `explode_rankings`."""
    ranked = sort_array(collect_list(struct("rank", "item_id", "score")))
    return ranks.groupBy("user_id").agg(ranked.alias("ranked"))


def rankings_to_lists(rankings: DataFrame) -> DataFrame:
    """Convert rankings to lists by dropping the scores."""
    return rankings.select("user_id", col("ranked.item_id").alias("items"))


def unpack_lists(packed_lists: DataFrame) -> DataFrame:
    """Parse packed lists into arrays without truncating or removing duplicate or unknown ids."""
    return packed_lists.select(
        "user_id", split_ids(col("recommended_items")).alias("items")
    )


def pack_lists(
    lists: DataFrame, audience: DataFrame | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Pack the first `k` ids of each list. If `audience` is given, return exactly its users."""
    if audience is not None:
        lists = audience.select("user_id").join(lists, "user_id", "left")
    return lists.select(
        "user_id", join_ids(F.slice("items", 1, k)).alias("recommended_items")
    )


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into rows of user_id, 1-based `rank` and item_id."""
    entries = lists.select("user_id", posexplode("items").alias("position", "item_id"))
    return entries.select("user_id", (col("position") + 1).alias("rank"), "item_id")
