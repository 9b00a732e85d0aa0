"""Shared common table expressions (CTEs) used to build the SQL queries."""

VALID = """
WITH valid AS (
    SELECT user_id, item_id, clicked, ts, age_bucket, category, price_bucket
    FROM interactions JOIN ad_users USING (user_id) JOIN ad_items USING (item_id)
    WHERE clicked IN (0, 1) AND ts IS NOT NULL
)"""

SPLITS = f"""{VALID},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id, clicked) - 1 AS pos,
           count(*) OVER () * 9 // 10 AS history_size
    FROM valid
),
labelled AS (
    SELECT *, CASE WHEN pos < history_size * 9 // 10 THEN 'p1'
                   WHEN pos < history_size THEN 'p2' ELSE 'test' END AS split
    FROM numbered
),
history AS (SELECT * FROM labelled WHERE split <> 'test'),
test AS (SELECT * FROM labelled WHERE split = 'test'),
test_clicks AS (SELECT DISTINCT user_id, item_id FROM test WHERE clicked = 1),
audience AS (
    SELECT user_id, count(*) AS imps, sum(clicked)::BIGINT AS clicks,
           if(user_id IN (SELECT user_id FROM history), 'warm', 'cold') AS segment
    FROM test GROUP BY user_id
)"""

FULL_HISTORY = f"{VALID}, history AS (SELECT * FROM valid)"

# `exported`: the exported lists, exploded to one row per user and rank.
EXPORTED = r"""
lists AS (
    SELECT user_id, regexp_extract_all(coalesce(recommended_items, ''), '[^ \t\n\v\f\r]+') AS items
    FROM exported_lists
),
exported AS (
    SELECT user_id, generate_subscripts(items, 1)::INT AS rank, unnest(items) AS item_id FROM lists
)"""

# Item-based collaborative filtering on `history`: the click matrix, item cosine similarities
# and non-zero scores.
COLLABORATIVE = """
matrix AS (
    SELECT user_id, item_id, count(*) AS n_clicks FROM history WHERE clicked = 1 GROUP BY ALL
),
norms AS (SELECT item_id, sqrt(sum(n_clicks * n_clicks)) AS norm FROM matrix GROUP BY ALL),
products AS (
    SELECT a.item_id, b.item_id AS other_id, sum(a.n_clicks * b.n_clicks) AS dot,
           count(*) AS co_users
    FROM matrix a JOIN matrix b USING (user_id) GROUP BY ALL
),
cosines AS (
    SELECT p.item_id, other_id, dot / (a.norm * b.norm) AS sim, co_users
    FROM products p JOIN norms a ON a.item_id = p.item_id JOIN norms b ON b.item_id = other_id
),
cf AS (
    SELECT user_id, other_id AS item_id, sum(n_clicks * sim) AS cf_score
    FROM matrix JOIN cosines USING (item_id) GROUP BY user_id, other_id
)"""

PRIOR = "(SELECT avg(clicked) FROM history)"
SMOOTHED_RATE = f"(sum(clicked) + 5 * {PRIOR}) / (count(clicked) + 5)"
RATE = f"if(sum(clicked) > 0, {SMOOTHED_RATE}, {PRIOR})"
COUNTS = "count(clicked) AS imps, coalesce(sum(clicked), 0)::BIGINT AS clicks"


def rates_sql(*keys: str) -> str:
    """Build a subquery of impressions, clicks and CTRs from `history`, grouped by `keys`."""
    return f"""(
        SELECT {", ".join(keys)}, {COUNTS}, {RATE} AS ctr, {SMOOTHED_RATE} AS ctr_smooth
        FROM history WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        GROUP BY {", ".join(keys)}
    )"""


# `features`: the nine serving features for every user-item pair.
FEATURES = f"""{COLLABORATIVE},
features AS (
    SELECT user_id, item_id, age_bucket, category, price_bucket,
           coalesce(u.ctr, {PRIOR}) AS user_ctr, coalesce(u.imps, 0) AS user_imps,
           coalesce(i.ctr, {PRIOR}) AS item_ctr, coalesce(i.imps, 0) AS item_imps,
           coalesce(uc.ctr, ac.ctr, {PRIOR}) AS user_cat_ctr,
           coalesce(up.ctr, ap.ctr, {PRIOR}) AS user_price_ctr,
           coalesce(ac.ctr, {PRIOR}) AS age_cat_ctr, coalesce(ap.ctr, {PRIOR}) AS age_price_ctr,
           coalesce(cf_score, 0) AS cf_score
    FROM (SELECT * FROM ad_users, ad_items WHERE {PRIOR} IS NOT NULL)
    LEFT JOIN {rates_sql("user_id")} u USING (user_id)
    LEFT JOIN {rates_sql("item_id")} i USING (item_id)
    LEFT JOIN {rates_sql("user_id", "category")} uc USING (user_id, category)
    LEFT JOIN {rates_sql("user_id", "price_bucket")} up USING (user_id, price_bucket)
    LEFT JOIN {rates_sql("age_bucket", "category")} ac USING (age_bucket, category)
    LEFT JOIN {rates_sql("age_bucket", "price_bucket")} ap USING (age_bucket, price_bucket)
    LEFT JOIN cf USING (user_id, item_id)
)"""

FEATURE_NAMES = (
    "user_ctr, user_imps, item_ctr, item_imps, user_cat_ctr, user_price_ctr, "
    "age_cat_ctr, age_price_ctr, cf_score"
)
TERM_NAMES = f"{FEATURE_NAMES}, age_bucket, category, price_bucket"


def weight_sql(feature: str) -> str:
    return (
        f"coalesce((SELECT weight FROM serving_weights WHERE feature = '{feature}'), 0)"
    )


# `terms`: each feature multiplied by its weight. `scored`: the terms summed into a logit.
# `ranked`: each user's unclicked items, ranked by logit.
SCORES = f"""{FEATURES},
terms AS (
    SELECT user_id, item_id,
           {", ".join(f"{f} * {weight_sql(f)} AS {f}" for f in FEATURE_NAMES.split(", "))},
           coalesce(a.weight, 0) AS age_bucket, coalesce(c.weight, 0) AS category,
           coalesce(p.weight, 0) AS price_bucket, {weight_sql("intercept")} AS intercept
    FROM features f
    LEFT JOIN serving_weights a ON a.feature = 'age_bucket_' || f.age_bucket
    LEFT JOIN serving_weights c ON c.feature = 'category_' || f.category
    LEFT JOIN serving_weights p ON p.feature = 'price_bucket_' || f.price_bucket
),
scored AS (
    SELECT user_id, item_id, intercept + {TERM_NAMES.replace(",", " +")} AS logit,
           1 / (1 + exp(least(-logit, 700))) AS prob
    FROM terms
),
eligible AS (SELECT * FROM scored ANTI JOIN matrix USING (user_id, item_id)),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(logit, 9) DESC, item_id
    )::INT AS rank
    FROM eligible
)"""

# Each test user's top 10, from the catalog (`recommended`) and their own sends (`sent_ranked`).
SERVING = f"""{SPLITS}, {SCORES},
recommended AS (SELECT * FROM ranked SEMI JOIN audience USING (user_id) WHERE rank <= 10),
scored_sends AS (
    SELECT user_id, item_id, clicked, ts, logit, prob FROM test JOIN scored USING (user_id, item_id)
),
sent_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(logit, 9) DESC, item_id
    )::INT AS rank
    FROM scored_sends QUALIFY rank <= 10
)"""


def user_metrics_sql(rankings_table: str) -> str:
    """Build a subquery of recall and NDCG per test user from a (user_id, rank, item_id) table."""
    return f"""(
        SELECT user_id, segment, count(rank)::INT AS list_length, clicks AS test_clicks,
               if(clicks > 0, count(DISTINCT hit.item_id) / clicks, 0) AS recall,
               coalesce(sum(1 / log2(rank + 1)) FILTER (hit.item_id IS NOT NULL)
                        / sum(1 / log2(rank + 1)) FILTER (rank <= clicks), 0) AS ndcg
        FROM audience
        LEFT JOIN (SELECT * FROM {rankings_table} WHERE rank <= 10) USING (user_id)
        LEFT JOIN test_clicks hit USING (user_id, item_id)
        GROUP BY user_id, segment, clicks
    )"""


def cohort_members_sql(rankings_table: str) -> str:
    """Build the `members` CTE, assigning test users to cohorts from a (user_id, item_id) table."""
    return f"""
    winners AS (SELECT user_id FROM test_clicks JOIN {rankings_table} USING (user_id, item_id)),
    members AS (
        SELECT user_id, segment, if(user_id IN (FROM winners), 'hit', 'miss') AS outcome,
               clicks > 0 AS is_clicker
        FROM audience
    )"""


HIT_RATES = """
SELECT clickers_only, name AS segment, count(user_id) AS users,
       count(*) FILTER (outcome = 'hit') AS hits, users - hits AS misses,
       if(users > 0, 100 * hits / users, 0) AS hit_rate_pct,
       hit_rate_pct / if(name = 'warm', 3.16, 1.0)::DOUBLE AS lift
FROM (VALUES (false, 'warm'), (false, 'cold'), (true, 'warm'), (true, 'cold'))
    cells(clickers_only, name)
LEFT JOIN members ON members.segment = name AND (is_clicker OR NOT clickers_only)
GROUP BY clickers_only, name
"""


def auc_sql(sends_table: str, score_expr: str) -> str:
    """Build a one-row subquery of auc, positives and negatives using the rank-sum formula."""
    return f"""(
        SELECT count(*) FILTER (clicked = 1) AS positives, count(*) - positives AS negatives,
               (sum(midrank * clicked) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT clicked, rank() OVER (ORDER BY level)
                   + (count(*) OVER (PARTITION BY level) - 1) / 2 AS midrank
            FROM (SELECT clicked, round({score_expr}, 9) AS level FROM {sends_table})
        )
    )"""


# `parsed`: every log line with its validation outcome and, if well formed, its send fields.
# `new_sends`: the accepted rows.
LINES = r"""
fields AS (
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS field
    FROM log_lines
),
parsed AS (
    SELECT file_name, field[1] AS user_id, field[2] AS item_id,
           try_cast(field[3] AS INT) AS clicked, try_cast(field[4] AS TIMESTAMP) AS ts,
           CASE WHEN line_no = 1 OR line = '' THEN 'skipped'
                WHEN (regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){4}')
                      AND user_id <> '' AND item_id <> '' AND field[3] IN ('0', '1')
                      AND year(ts) > 0 AND strftime(ts, '%Y-%m-%d %H:%M:%S') = field[4]
                     ) IS NOT TRUE THEN 'malformed'
                WHEN field[1] IN (SELECT user_id FROM ad_users)
                     AND field[2] IN (SELECT item_id FROM ad_items) THEN 'accepted'
                ELSE 'unknown_ids' END AS outcome
    FROM fields
),
new_sends AS (SELECT * FROM parsed WHERE outcome = 'accepted')"""


def with_appended_sends(statement: str) -> str:
    """Wrap `statement` so that `interactions` also includes the accepted sends from `log_lines`."""
    return f"""
    WITH {LINES},
    interactions AS (
        FROM main.interactions UNION ALL SELECT user_id, item_id, clicked, ts FROM new_sends
    )
    FROM ({statement})
    """
