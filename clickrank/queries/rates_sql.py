"""Reference SQL for the CTR and feature queries."""

from clickrank.queries.shared_sql import (
    COUNTS,
    FEATURE_NAMES,
    FEATURES,
    FULL_HISTORY,
    PRIOR,
    RATE,
    SPLITS,
    rates_sql,
)

USER_CTR = f"{FULL_HISTORY} FROM {rates_sql('user_id')}"
ITEM_CTR = f"{FULL_HISTORY} FROM {rates_sql('item_id')}"
USER_CATEGORY_CTR = f"{FULL_HISTORY} FROM {rates_sql('user_id', 'category')}"
USER_PRICE_CTR = f"{FULL_HISTORY} FROM {rates_sql('user_id', 'price_bucket')}"
AGE_CATEGORY_CTR = f"{FULL_HISTORY} FROM {rates_sql('age_bucket', 'category')}"
AGE_PRICE_CTR = f"{FULL_HISTORY} FROM {rates_sql('age_bucket', 'price_bucket')}"


def _preferences_sql(attribute: str) -> str:
    return f"""{FULL_HISTORY},
    cells AS (
        SELECT age_bucket, {attribute}, {COUNTS}, {RATE} AS ctr
        FROM (
            FROM (SELECT DISTINCT age_bucket FROM ad_users WHERE age_bucket IS NOT NULL),
                 (SELECT DISTINCT {attribute} FROM ad_items WHERE {attribute} IS NOT NULL)
        )
        LEFT JOIN history USING (age_bucket, {attribute})
        GROUP BY age_bucket, {attribute}
    )
    SELECT *, row_number() OVER (
        PARTITION BY age_bucket ORDER BY round(ctr, 9) DESC, {attribute}
    )::INT AS rank
    FROM cells
    """


TOP_CATEGORIES_BY_AGE = _preferences_sql("category")
TOP_PRICES_BY_AGE = _preferences_sql("price_bucket")

COLD_USER_PREFERENCES = f"""{SPLITS},
labels AS (
    SELECT DISTINCT attribute, label
    FROM (UNPIVOT ad_items ON category, price_bucket INTO NAME attribute VALUE label)
),
tastes AS (
    SELECT age_bucket, 'category' AS attribute, category AS label, ctr
    FROM {rates_sql("age_bucket", "category")}
    UNION ALL
    SELECT age_bucket, 'price_bucket', price_bucket, ctr
    FROM {rates_sql("age_bucket", "price_bucket")}
),
panels AS (
    SELECT user_id, age_bucket, attribute, label, coalesce(ctr, {PRIOR}) AS ctr
    FROM (FROM audience JOIN ad_users USING (user_id), labels WHERE segment = 'cold')
    LEFT JOIN tastes USING (age_bucket, attribute, label)
)
SELECT *, row_number() OVER (
    PARTITION BY user_id, attribute ORDER BY round(ctr, 9) DESC, label
)::INT AS rank
FROM panels WHERE ctr IS NOT NULL
"""

FIT_STATS = f"""{SPLITS},
memberships AS (
    SELECT 'global' AS statistic, '' AS subject, '' AS label, clicked FROM history
    UNION ALL SELECT 'user', user_id, '', clicked FROM history
    UNION ALL SELECT 'item', item_id, '', clicked FROM history
    UNION ALL SELECT 'user_category', user_id, category, clicked FROM history
    UNION ALL SELECT 'user_price', user_id, price_bucket, clicked FROM history
    UNION ALL SELECT 'age_category', age_bucket, category, clicked FROM history
    UNION ALL SELECT 'age_price', age_bucket, price_bucket, clicked FROM history
)
SELECT statistic, subject, label, {COUNTS}, {RATE} AS ctr
FROM memberships WHERE subject IS NOT NULL AND label IS NOT NULL
GROUP BY statistic, subject, label
"""

ATTACH_AFFINITIES = f"""{SPLITS}
SELECT DISTINCT user_id, item_id,
       coalesce(uc.ctr, ac.ctr, {PRIOR}) AS user_cat_ctr,
       CASE WHEN uc.imps > 0 THEN 'user' WHEN ac.imps > 0 THEN 'age' ELSE 'global' END
           AS cat_source,
       coalesce(up.ctr, ap.ctr, {PRIOR}) AS user_price_ctr,
       CASE WHEN up.imps > 0 THEN 'user' WHEN ap.imps > 0 THEN 'age' ELSE 'global' END
           AS price_source
FROM test
LEFT JOIN {rates_sql("user_id", "category")} uc USING (user_id, category)
LEFT JOIN {rates_sql("user_id", "price_bucket")} up USING (user_id, price_bucket)
LEFT JOIN {rates_sql("age_bucket", "category")} ac USING (age_bucket, category)
LEFT JOIN {rates_sql("age_bucket", "price_bucket")} ap USING (age_bucket, price_bucket)
WHERE {PRIOR} IS NOT NULL
"""

BUILD_FEATURES = f"""{SPLITS}, {FEATURES}
SELECT user_id, item_id, clicked, ts, {FEATURE_NAMES}
FROM test JOIN features USING (user_id, item_id)
"""
