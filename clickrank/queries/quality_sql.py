"""Reference SQL for the evaluation queries."""

from clickrank.queries.shared_sql import (
    FEATURE_NAMES,
    HIT_RATES,
    SERVING,
    auc_sql,
    cohort_members_sql,
    user_metrics_sql,
)

EVALUATE_CATALOG = f"""{SERVING}
SELECT name AS segment, count(user_id) AS users, avg(recall) AS recall, avg(ndcg) AS ndcg
FROM (VALUES ('all'), ('warm'), ('cold')) segments(name)
LEFT JOIN {user_metrics_sql("recommended")} m ON name IN ('all', m.segment)
GROUP BY name
"""

EVALUATE_IMPRESSIONS = f"""{SERVING}
SELECT count(*) AS users, avg(recall) AS recall, avg(ndcg) AS ndcg,
       (SELECT auc FROM {auc_sql("scored_sends", "logit")}) AS auc
FROM {user_metrics_sql("sent_ranked")} WHERE list_length > 0
"""

COHORT_HIT_RATE = f"{SERVING}, {cohort_members_sql('recommended')} {HIT_RATES}"

_AUC_BY_FEATURE = " UNION ALL ".join(
    f"SELECT '{feature}' AS feature, auc, positives, negatives FROM {auc_sql('sends', feature)}"
    for feature in FEATURE_NAMES.split(", ")
)

ROC_AUC_BY_SIGNAL = f"""{SERVING},
sends AS (SELECT clicked, {FEATURE_NAMES} FROM test JOIN features USING (user_id, item_id))
{_AUC_BY_FEATURE}
"""
