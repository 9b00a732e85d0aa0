"""Reference SQL for the collaborative filtering and baseline queries."""

from clickrank.queries.shared_sql import COLLABORATIVE, FULL_HISTORY, SPLITS

CLICK_MATRIX = f"{FULL_HISTORY}, {COLLABORATIVE} FROM matrix"

ITEM_SIMILARITY = (
    f"{FULL_HISTORY}, {COLLABORATIVE} SELECT item_id, other_id, sim FROM cosines"
)

SIMILAR_ITEMS_TOP_K = f"""{FULL_HISTORY}, {COLLABORATIVE}
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 9) DESC, other_id)::INT AS rank,
       other_id, sim, co_users
FROM cosines WHERE item_id <> other_id QUALIFY rank <= 10
"""

ITEM_CF_SCORES = f"""{SPLITS}, {COLLABORATIVE}
SELECT DISTINCT user_id, item_id, coalesce(cf_score, 0) AS cf_score
FROM test LEFT JOIN cf USING (user_id, item_id)
"""

_CANDIDATES = f"""{SPLITS}, {COLLABORATIVE},
unclicked AS (
    FROM (SELECT user_id, item_id FROM audience, ad_items) ANTI JOIN matrix USING (user_id, item_id)
),
item_clicks AS (SELECT item_id, sum(clicked)::BIGINT AS popularity FROM history GROUP BY item_id)"""


def _top_ten_sql(pairs_sql: str, score_column: str) -> str:
    return f"""{_CANDIDATES}
    SELECT user_id, row_number() OVER (
               PARTITION BY user_id ORDER BY round(coalesce({score_column}, 0), 9) DESC, item_id
           )::INT AS rank,
           item_id, coalesce({score_column}, 0) AS {score_column}
    FROM {pairs_sql} QUALIFY rank <= 10
    """


ITEM_CF_TOP_K = _top_ten_sql(
    "unclicked LEFT JOIN cf USING (user_id, item_id)", "cf_score"
)
POPULARITY_BASELINE = _top_ten_sql(
    "unclicked LEFT JOIN item_clicks USING (item_id)", "popularity"
)
POPULARITY_IMPRESSION_BASELINE = _top_ten_sql(
    "test LEFT JOIN item_clicks USING (item_id)", "popularity"
)
