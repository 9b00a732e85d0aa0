"""Reference SQL for the recommendation export queries."""

from clickrank.queries.shared_sql import (
    EXPORTED,
    HIT_RATES,
    SERVING,
    SPLITS,
    cohort_members_sql,
    user_metrics_sql,
)

READ_RECOMMENDATIONS = f"WITH {EXPORTED} FROM exported"

WRITE_RECOMMENDATIONS = f"""{SPLITS}, {EXPORTED}
SELECT user_id, string_agg(item_id, ' ' ORDER BY rank) FILTER (rank <= 10) AS recommended_items
FROM audience LEFT JOIN exported USING (user_id) GROUP BY user_id
"""

VALIDATE_EXPORT = f"""{SPLITS}, {EXPORTED}
SELECT user_id, 'missing_user' AS problem FROM audience ANTI JOIN lists USING (user_id)
UNION SELECT user_id, 'extra_user' FROM lists ANTI JOIN audience USING (user_id)
UNION SELECT user_id, 'too_long' FROM exported WHERE rank > 10
UNION SELECT user_id, 'repeated_item' FROM exported GROUP BY user_id, item_id HAVING count(*) > 1
UNION SELECT user_id, 'unknown_item' FROM exported ANTI JOIN ad_items USING (item_id)
UNION SELECT user_id, 'already_clicked'
      FROM exported JOIN history USING (user_id, item_id) WHERE clicked = 1
"""

EXPOSURE_BIAS_REPORT = f"""{SPLITS}, {EXPORTED}
SELECT rank::INT AS rank, count(DISTINCT user_id) AS listed,
       count(DISTINCT user_id) FILTER (clicked IS NOT NULL) AS sent,
       count(DISTINCT user_id) FILTER (clicked = 1) AS hits,
       sent / nullif(listed, 0) AS sent_share, hits / nullif(sent, 0) AS hit_share_of_sent
FROM range(1, 11) ranks(rank)
LEFT JOIN (FROM exported SEMI JOIN audience USING (user_id)) USING (rank)
LEFT JOIN test USING (user_id, item_id)
GROUP BY rank
"""

RECALL_NDCG_AT_K = (
    f"{SPLITS}, {EXPORTED} SELECT * EXCLUDE segment FROM {user_metrics_sql('exported')}"
)

MATCHED_ITEMS = f"""{SPLITS}, {EXPORTED}
SELECT user_id, list(item_id ORDER BY item_id) AS matched, count(*) AS n_hits
FROM test_clicks SEMI JOIN exported USING (user_id, item_id) GROUP BY user_id
"""

COHORTS = f"""{SPLITS}, {EXPORTED}, {cohort_members_sql("exported")}
SELECT *, count(*) OVER (PARTITION BY segment, outcome) AS cohort_size FROM members
"""

COHORT_DASHBOARD = f"{SPLITS}, {EXPORTED}, {cohort_members_sql('exported')} {HIT_RATES}"

EXPORT_DRIFT = f"""{SERVING}, {EXPORTED},
live AS (SELECT user_id, list(item_id ORDER BY rank) AS items FROM recommended GROUP BY user_id),
pairs AS (
    SELECT user_id, coalesce(lists.items[:10], []) AS earlier, coalesce(live.items, []) AS later
    FROM audience LEFT JOIN lists USING (user_id) LEFT JOIN live USING (user_id)
)
SELECT user_id, len(earlier)::INT AS old_length, len(later)::INT AS live_length,
       len(list_intersect(earlier, later))::INT AS shared_items,
       len([n FOR n IN range(1, 11) IF earlier[n] = later[n]])::INT AS same_rank
FROM pairs
"""

REFRESH_RECOMMENDATIONS = f"""{SERVING}
SELECT user_id, string_agg(item_id, ' ' ORDER BY rank) AS recommended_items,
       if(user_id IN (SELECT user_id FROM exported_lists), 'updated', 'inserted') AS action
FROM audience LEFT JOIN recommended USING (user_id) GROUP BY user_id
UNION ALL
SELECT user_id, recommended_items, 'kept' FROM exported_lists ANTI JOIN audience USING (user_id)
"""
