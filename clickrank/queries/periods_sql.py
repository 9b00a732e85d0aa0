"""Reference SQL for the chronological ordering and temporal split queries."""

from clickrank.queries.shared_sql import COUNTS, SPLITS, with_appended_sends

CHRONOLOGICAL_POSITION = (
    f"{SPLITS} SELECT pos, user_id, item_id, clicked, ts FROM numbered"
)

TEMPORAL_SPLIT = f"{SPLITS} SELECT user_id, item_id, clicked, ts, split FROM labelled"

SPLIT_SUMMARY = f"""{SPLITS}
SELECT split, {COUNTS}, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(clicked) AS global_ctr, min(ts) AS first_ts, max(ts) AS last_ts
FROM (VALUES ('p1'), ('p2'), ('test')) splits(split) LEFT JOIN labelled USING (split)
GROUP BY split
"""

SPLIT_ARCHIVED_LOG = with_appended_sends(SPLIT_SUMMARY)

DATASET_PROFILE = f"""{SPLITS}
SELECT (SELECT count(*) FROM ad_users) AS n_users, (SELECT count(*) FROM ad_items) AS n_items,
       (SELECT count(*) FROM interactions) AS n_raw_rows, *
FROM (SELECT {COUNTS}, avg(clicked) AS ctr FROM valid), (
    SELECT count(*) AS test_users, avg(imps) AS imps_per_test_user,
           avg(clicks) AS clicks_per_test_user, avg((clicks = 0)::INT) AS zero_click_share
    FROM audience
)
"""

GROUND_TRUTH = f"""{SPLITS}
SELECT user_id, count(*) AS imps,
       coalesce(list(item_id ORDER BY item_id) FILTER (clicked = 1), []) AS clicked_items,
       list_sort(list_distinct(clicked_items)) AS distinct_items, max(clicked) = 1 AS is_clicker
FROM test GROUP BY user_id
"""

METRIC_UPPER_BOUNDS = f"""{SPLITS}
SELECT count(*) AS users, count(*) FILTER (clicks > 0) AS clicking_users,
       avg((clicks > 0)::INT) AS recall_bound, recall_bound AS ndcg_bound,
       avg(clicks) / 10 AS precision_bound
FROM audience
"""

ITEM_STATUS = f"""{SPLITS}
SELECT item_id, i.category, i.price_bucket,
       if(count(*) FILTER (split <> 'test') = 0, 'new', 'active') AS status,
       count(*) FILTER (split <> 'test') AS history_imps,
       count(*) FILTER (split = 'test') AS test_imps
FROM ad_items i LEFT JOIN labelled USING (item_id)
GROUP BY item_id, i.category, i.price_bucket
"""

USER_PROFILE = f"""{SPLITS}
SELECT user_id, u.age_bucket, if(count(clicked) > 0, 'warm', 'cold') AS segment, {COUNTS},
       coalesce(100 * avg(clicked), 0) AS ctr_pct
FROM ad_users u LEFT JOIN history USING (user_id)
GROUP BY user_id, u.age_bucket
"""

USER_HISTORY = f"""{SPLITS}
SELECT user_id, item_id, category, price_bucket,
       if(clicked = 1, 'clicked', 'ignored') AS action, ts
FROM history
"""
