"""SQL equivalents of the scoring and explanation queries."""

from clickrank.queries.periods_sql import USER_PROFILE
from clickrank.queries.shared_sql import (
    FULL_HISTORY,
    PRIOR,
    SCORES,
    SERVING,
    SPLITS,
    TERM_NAMES,
    rates_sql,
    weight_sql,
)

RECOMMEND_TOP_K = (
    f"{SERVING} SELECT user_id, rank, item_id, logit, prob FROM recommended"
)

RECOMMEND_FOR_USERS = f"""{SERVING}
SELECT request_id, user_id, rank, item_id, prob
FROM user_requests JOIN ranked USING (user_id) WHERE rank <= 10
"""

RECOMMEND_FROM_SAVED_MODEL = f"""{FULL_HISTORY}, {SCORES}
SELECT user_id, rank, item_id, prob FROM ranked WHERE rank <= 10
"""

COLD_START_TOP_K = f"""{SPLITS},
newcomers AS (
    SELECT age_bucket, item_id,
           {weight_sql("intercept")} + {weight_sql("user_ctr")} * {PRIOR}
           + {weight_sql("item_ctr")} * coalesce(i.ctr, {PRIOR})
           + {weight_sql("item_imps")} * coalesce(i.imps, 0)
           + ({weight_sql("user_cat_ctr")} + {weight_sql("age_cat_ctr")}) * coalesce(ac.ctr, {PRIOR})
           + ({weight_sql("user_price_ctr")} + {weight_sql("age_price_ctr")})
               * coalesce(ap.ctr, {PRIOR})
           + coalesce(a.weight, 0) + coalesce(c.weight, 0) + coalesce(p.weight, 0) AS logit
    FROM (FROM (SELECT DISTINCT age_bucket FROM ad_users WHERE age_bucket IS NOT NULL), ad_items)
    LEFT JOIN {rates_sql("item_id")} i USING (item_id)
    LEFT JOIN {rates_sql("age_bucket", "category")} ac USING (age_bucket, category)
    LEFT JOIN {rates_sql("age_bucket", "price_bucket")} ap USING (age_bucket, price_bucket)
    LEFT JOIN serving_weights a ON a.feature = 'age_bucket_' || age_bucket
    LEFT JOIN serving_weights c ON c.feature = 'category_' || category
    LEFT JOIN serving_weights p ON p.feature = 'price_bucket_' || price_bucket
)
SELECT age_bucket, row_number() OVER (
           PARTITION BY age_bucket ORDER BY round(logit, 9) DESC, item_id
       )::INT AS rank,
       item_id, 1 / (1 + exp(least(-logit, 700))) AS prob
FROM newcomers WHERE logit IS NOT NULL QUALIFY rank <= 10
"""

SCORE_IMPRESSIONS = f"{SERVING} FROM scored_sends"

RANK_IMPRESSIONS = (
    f"{SERVING} SELECT user_id, rank, item_id, logit, prob FROM sent_ranked"
)

SCORE_CATALOG_BY_ITEM = f"""{SERVING}
SELECT item_id, count(prob) AS candidates, coalesce(sum(prob), 0) AS expected_clicks,
       avg(prob) AS mean_prob, max(prob) AS max_prob
FROM ad_items LEFT JOIN (FROM eligible SEMI JOIN audience USING (user_id)) USING (item_id)
WHERE {PRIOR} IS NOT NULL GROUP BY item_id
"""

TOP_USERS_PER_ITEM = f"""{SERVING}
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(logit, 9) DESC, user_id)::INT AS rank,
       user_id, logit, prob
FROM eligible QUALIFY rank <= 10
"""

RECOMMENDATION_REPORT = f"""{SERVING}
SELECT user_id, rank, item_id, category, price_bucket, 100 * prob AS confidence_pct,
       if(item_id IN (SELECT item_id FROM history), 'active', 'new') AS status,
       test_clicks.item_id IS NOT NULL AS hit
FROM recommended JOIN ad_items USING (item_id) LEFT JOIN test_clicks USING (user_id, item_id)
"""

CLICKED_ITEM_REPORT = f"""{SERVING}
SELECT user_id, item_id, rank AS model_rank, coalesce(rank <= 10, false) AS in_top_k,
       category, price_bucket, ts
FROM test LEFT JOIN ranked USING (user_id, item_id) WHERE clicked = 1 AND {PRIOR} IS NOT NULL
"""

_TERM_MAGNITUDES = f"""{SERVING},
sizes AS (
    SELECT user_id, item_id, abs(COLUMNS(* EXCLUDE (user_id, item_id)))
    FROM (FROM terms SEMI JOIN recommended USING (user_id, item_id))
)"""

FEATURE_CONTRIBUTIONS = f"""{_TERM_MAGNITUDES}
SELECT user_id, item_id, feature, contribution
FROM (UNPIVOT sizes ON {TERM_NAMES} INTO NAME feature VALUE contribution)
"""

_SIGNAL_SHARES = f"""{_TERM_MAGNITUDES},
families AS (
    SELECT user_id,
           sum(if(segment = 'cold', 0,
                  user_ctr + user_imps + user_cat_ctr + user_price_ctr + cf_score)) AS personal,
           sum(age_cat_ctr + age_price_ctr + age_bucket
               + if(segment = 'cold', user_cat_ctr + user_price_ctr, 0)) AS demographic,
           sum(item_ctr + item_imps + category + price_bucket + intercept) AS popularity,
           nullif(personal + demographic + popularity, 0) AS total
    FROM audience LEFT JOIN sizes USING (user_id) GROUP BY user_id
),
shares AS (
    SELECT user_id, coalesce(round_even(personal / total * 100, 0), 0)::INT AS personal_pct,
           coalesce(round_even(demographic / total * 100, 0), 50)::INT AS demographic_pct,
           100 - personal_pct - demographic_pct AS popularity_pct
    FROM families
)"""

SIGNAL_ATTRIBUTION = f"{_SIGNAL_SHARES} FROM shares"

USER_DRILLDOWN = f"""{_SIGNAL_SHARES},
live AS (
    SELECT user_id, string_agg(item_id, ' ' ORDER BY rank) AS recommended_items,
           count(test_clicks.item_id) AS n_hits
    FROM recommended LEFT JOIN test_clicks USING (user_id, item_id) GROUP BY user_id
)
SELECT profile.*, recommended_items, personal_pct, demographic_pct, popularity_pct,
       audience.clicks AS test_clicks, coalesce(n_hits, 0) AS n_hits
FROM ({USER_PROFILE}) profile
JOIN audience USING (user_id) JOIN shares USING (user_id) LEFT JOIN live USING (user_id)
"""
