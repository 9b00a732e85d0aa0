"""Single-signal baseline recommenders for comparison with the click model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    lit,
    posexplode,
    sequence,
    size,
)

from clickrank.config import LIST_LENGTH
from clickrank.functions.lists import or_empty
from clickrank.operators.factors import Factors
from clickrank.operators.grid import ScoreGrid
from clickrank.operators.joins import join_small_table
from clickrank.operators.matrix import ClickMatrix
from clickrank.operators.ordering import with_row_number
from clickrank.operators.similarity import cosine_similarity
from clickrank.sources.scratch import materialize


def popularity_ranking(items: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Rank all items by `clicks` in `item_counts`, returned as `score` with a 0-based `place`."""
    item_scores = items.join(item_counts, "item_id", "left").selectExpr(
        "item_id", "coalesce(clicks, 0) AS score", "-coalesce(clicks, 0) AS descending"
    )
    ranked_items = with_row_number(
        item_scores, ["descending", "item_id"], "place", at_most=items.count()
    )
    return materialize(ranked_items.drop("descending"), "chart")


def most_popular(
    ranked_items: DataFrame,
    clicks: DataFrame,
    audience: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the `k` most popular items each user has not clicked, with `rank` and `score`.

    For a user who clicked n items, all `k` results are within the top k + n of the global ranking,
    so the cost per user is independent of catalog size.
    """
    clicked_positions = (
        join_small_table(clicks, ranked_items, "item_id", "inner")
        .groupBy("user_id")
        .agg(collect_set("place").alias("taken"))
    )
    candidate_positions = sequence(lit(0).cast("long"), size("taken") + k - 1)
    top_positions = (
        audience.select("user_id")
        .join(clicked_positions, "user_id", "left")
        .withColumn("taken", or_empty("taken"))
        .select(
            "user_id",
            posexplode(F.slice(array_except(candidate_positions, "taken"), 1, k)).alias(
                "n", "place"
            ),
        )
    )
    return join_small_table(top_positions, ranked_items, "place", "inner").select(
        "user_id", (col("n") + 1).alias("rank"), "item_id", "score"
    )


def with_popularity(pairs: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Add the item's popularity `score` to each user-item pair."""
    return join_small_table(pairs, ranked_items.drop("place"), "item_id", "inner")


def by_item_similarity(matrix: ClickMatrix) -> ScoreGrid:
    """Score by cf_score only: the user's clicks, weighted by their similarity to the item."""
    return ScoreGrid(
        matrix.catalog, matrix.rows_of, similarity=cosine_similarity(matrix)
    )


def by_latent_factors(matrix: ClickMatrix, factors: Factors) -> ScoreGrid:
    """Score by svd_score only: the pair's entry in the click matrix's low-rank approximation."""
    return ScoreGrid(matrix.catalog, matrix.rows_of, factors=factors)
