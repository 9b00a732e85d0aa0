"""Helpers and ranking metrics for arrays of item ids, ordered best first."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    get,
    least,
    lit,
    size,
    split,
    when,
    zip_with,
)

from clickrank.functions.scores import ratio_or_zero

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def split_ids(text: Column) -> Column:
    """Split a whitespace-separated string into ids. Null or blank input returns an empty array."""
    return or_empty(array_remove(split(text, ASCII_WHITE_SPACE), ""))


def join_ids(items: Column) -> Column:
    """Join ids with single spaces. A null or empty array returns null."""
    return when(size(items) > 0, array_join(items, " "))


def recall(items: Column, clicked_items: Column, clicks: Column) -> Column:
    """Compute recall as distinct clicked items in the list over total clicks, including repeats."""
    return ratio_or_zero(size(array_intersect(items, clicked_items)), clicks)


def ndcg(items: Column, clicked_items: Column, clicks: Column, k: int) -> Column:
    """Compute normalised discounted cumulative gain (NDCG) for a list of at most `k` items.

    The ideal list has a hit in each of its first min(clicks, length) positions. Every occurrence
    of a clicked item adds gain, so a list with duplicates can score above 1.
    """
    discounts = [1 / math.log2(rank + 1) for rank in range(1, k + 1)]
    gains = zip_with(
        items,
        lit(discounts),
        lambda item, discount: when(
            array_contains(clicked_items, item), discount
        ).otherwise(0),
    )
    idcg = get(
        lit([0.0, *accumulate(discounts)]), least(size(items), clicks).cast("int")
    )
    return ratio_or_zero(aggregate(gains, lit(0.0), lambda acc, gain: acc + gain), idcg)
