"""SQL equivalents of the streaming query results after all available input is processed."""

from clickrank.queries.shared_sql import (
    COUNTS,
    EXPORTED,
    LINES,
    FULL_HISTORY,
    RATE,
    SCORES,
    VALID,
)

STREAM_INGEST_LOG_FILES = f"""
WITH {LINES}
SELECT ts::DATE AS send_date, {COUNTS}, count(DISTINCT file_name) AS n_files
FROM new_sends GROUP BY send_date
"""

STREAM_ITEM_CTR = f"""{FULL_HISTORY}
SELECT item_id, {COUNTS}, {RATE} AS ctr, max(ts) AS last_ts FROM history GROUP BY item_id
"""

STREAM_DAILY_CTR = f"""{VALID}
SELECT ts::DATE AS send_date, age_bucket, category, {COUNTS}, avg(clicked) AS ctr
FROM valid WHERE age_bucket IS NOT NULL AND category IS NOT NULL
GROUP BY send_date, age_bucket, category
"""

STREAM_CLICK_MATRIX = f"""{VALID}
SELECT user_id, item_id, count(*) AS n_clicks, min(ts) AS first_ts, max(ts) AS last_ts
FROM valid WHERE clicked = 1 GROUP BY user_id, item_id
"""

STREAM_LIST_HITS = f"""{VALID}, {EXPORTED}
SELECT user_id, count(*) AS hit_clicks, count(DISTINCT item_id) AS hit_items,
       min(ts) AS first_hit_ts
FROM valid SEMI JOIN exported USING (user_id, item_id) WHERE clicked = 1 GROUP BY user_id
"""

STREAM_SCORE_IMPRESSIONS = f"""{FULL_HISTORY}, {SCORES}, {LINES}
SELECT user_id, item_id, clicked, ts, prob FROM new_sends JOIN scored USING (user_id, item_id)
"""

STREAM_RECOMMEND_REQUESTS = f"""{FULL_HISTORY}, {SCORES}
SELECT request_id, user_id,
       if(user_id IN (SELECT user_id FROM ad_users), 'ok', 'unknown_user') AS status,
       string_agg(item_id, ' ' ORDER BY rank) AS recommended_items
FROM user_requests LEFT JOIN (FROM ranked WHERE rank <= 10) USING (user_id)
GROUP BY request_id, user_id
"""
