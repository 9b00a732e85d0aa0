"""Reference SQL for the input queries."""

from clickrank.queries.shared_sql import COUNTS, LINES, RATE, VALID

READ_USERS = """
SELECT nullif(user_id, '') AS user_id, nullif(age_bucket, '') AS age_bucket FROM ad_users
"""

READ_ITEMS = """
SELECT nullif(item_id, '') AS item_id, nullif(category, '') AS category,
       nullif(price_bucket, '') AS price_bucket
FROM ad_items
"""

READ_INTERACTIONS = f"""
WITH {LINES}
SELECT user_id, item_id, clicked, ts FROM parsed WHERE outcome IN ('accepted', 'unknown_ids')
"""

VALIDATE_INPUTS = f"""{VALID},
log_counts AS (
    SELECT 'interactions' AS table_name, count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (item_id IS NULL) AS null_item,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM ad_users)) AS unknown_user,
           count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM ad_items)) AS unknown_item,
           count(*) FILTER ((clicked IN (0, 1)) IS NOT TRUE) AS bad_label,
           count(*) - (SELECT count(*) FROM valid) AS invalid,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interactions)) AS repeated_row
    FROM interactions
),
user_counts AS (
    SELECT 'ad_users' AS table_name, count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL OR copies > 1) AS bad_key,
           count(*) FILTER (age_bucket IS NULL) AS null_age_bucket
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS copies FROM ad_users)
),
item_counts AS (
    SELECT 'ad_items' AS table_name, count(*) AS n_rows,
           count(*) FILTER (item_id IS NULL OR copies > 1) AS bad_key,
           count(*) FILTER (category IS NULL) AS null_category,
           count(*) FILTER (price_bucket IS NULL) AS null_price_bucket
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS copies FROM ad_items)
),
wide AS (FROM log_counts UNION ALL BY NAME FROM user_counts UNION ALL BY NAME FROM item_counts)
SELECT table_name, rule, violations, n_rows
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME rule VALUE violations)
"""

INGEST_LOG_FILES = f"""
WITH {LINES}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'unknown_ids') AS unknown_ids,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM parsed GROUP BY file_name
"""

MERGE_NEW_LOG_INTO_STATS = f"""{VALID}, {LINES},
history AS (
    SELECT user_id, item_id, clicked, false AS is_new FROM valid
    UNION ALL SELECT user_id, item_id, clicked, true FROM new_sends
)
SELECT kind, id, {COUNTS}, count(*) FILTER (is_new) AS new_imps, {RATE} AS ctr
FROM (
    SELECT 'user' AS kind, user_id AS id, * FROM history
    UNION ALL SELECT 'item', item_id, * FROM history
)
GROUP BY kind, id
"""

ENRICH_IMPRESSIONS = """
SELECT user_id, item_id, clicked, ts, age_bucket, category, price_bucket
FROM interactions LEFT JOIN ad_users USING (user_id) LEFT JOIN ad_items USING (item_id)
"""

ID_INDEX = """
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
FROM (
    SELECT 'user' AS kind, user_id AS id FROM ad_users
    UNION ALL SELECT 'item', item_id FROM ad_items
)
"""

VOCABULARY = """
SELECT attribute, label,
       (row_number() OVER (PARTITION BY attribute ORDER BY label) - 1)::INT AS idx,
       attribute || '_' || label AS feature, count(*) AS members
FROM (
    SELECT 'age_bucket' AS attribute, age_bucket AS label FROM ad_users
    UNION ALL SELECT 'category', category FROM ad_items
    UNION ALL SELECT 'price_bucket', price_bucket FROM ad_items
)
WHERE label IS NOT NULL GROUP BY attribute, label
"""


def _one_hot_sql(attribute: str) -> str:
    return f"[if(level = {attribute}, 1, 0)::DOUBLE FOR level IN coalesce({attribute}_levels, [])]"


ONE_HOT = f"""
WITH levels AS (
    SELECT list(label ORDER BY idx) FILTER (attribute = 'age_bucket') AS age_bucket_levels,
           list(label ORDER BY idx) FILTER (attribute = 'category') AS category_levels,
           list(label ORDER BY idx) FILTER (attribute = 'price_bucket') AS price_bucket_levels
    FROM ({VOCABULARY})
)
SELECT 'user' AS kind, user_id AS id, {_one_hot_sql("age_bucket")} AS indicators
FROM ad_users, levels
UNION ALL
SELECT 'item', item_id, {_one_hot_sql("category")} || {_one_hot_sql("price_bucket")}
FROM ad_items, levels
"""
