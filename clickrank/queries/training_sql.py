"""SQL equivalent of `tune_smoothing`, the only tuning query that does not fit a model."""

from clickrank.queries.shared_sql import SPLITS

TUNE_SMOOTHING = f"""{SPLITS},
memberships AS (
    SELECT 'user' AS statistic, user_id AS subject, '' AS label, split, clicked FROM history
    UNION ALL SELECT 'item', item_id, '', split, clicked FROM history
    UNION ALL SELECT 'user_category', user_id, category, split, clicked FROM history
    UNION ALL SELECT 'user_price', user_id, price_bucket, split, clicked FROM history
    UNION ALL SELECT 'age_category', age_bucket, category, split, clicked FROM history
    UNION ALL SELECT 'age_price', age_bucket, price_bucket, split, clicked FROM history
),
seen AS (
    SELECT statistic, subject, label, count(*) AS imps, sum(clicked) AS clicks
    FROM memberships WHERE split = 'p1' GROUP BY ALL
),
predictions AS (
    SELECT statistic, beta, zero_click, clicked,
           if(imps IS NULL OR (clicks = 0 AND zero_click = 'prior'),
              g, (clicks + beta * g) / (imps + beta)) AS prediction
    FROM memberships LEFT JOIN seen USING (statistic, subject, label),
         (VALUES (1), (2), (5), (10), (20)) betas(beta),
         (VALUES ('prior'), ('smooth')) rules(zero_click),
         (SELECT avg(clicked) AS g FROM history WHERE split = 'p1')
    WHERE split = 'p2' AND g IS NOT NULL
)
SELECT statistic, beta, zero_click, avg((prediction - clicked) ** 2) AS mean_squared_error
FROM predictions GROUP BY ALL
"""
