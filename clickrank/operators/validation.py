"""Data quality rules for training inputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from clickrank.functions.scores import total
from clickrank.operators.joins import join_small_table, lookup, prefilter_by_keys
from clickrank.operators.log import SendLog
from clickrank.schemas import SEND_COLUMNS

# Maps each rule name to a SQL predicate that is true when a send violates the rule.
LOG_RULES = {
    "null_user": "user_id IS NULL",
    "null_item": "item_id IS NULL",
    "null_ts": "ts IS NULL",
    "unknown_user": "user_id IS NOT NULL AND NOT known_user",
    "unknown_item": "item_id IS NOT NULL AND NOT known_item",
    "bad_label": "clicked IS NULL OR clicked NOT IN (0, 1)",
}


def with_known_id_flags(
    df: DataFrame,
    users: DataFrame,
    items: DataFrame,
    get_hot_users: Callable[[], DataFrame | None] | None = None,
) -> DataFrame:
    """Add `known_user` and `known_item`, true if the ID exactly matches a dimension table key."""
    item_ids = items.selectExpr("item_id", "true AS known_item").distinct()
    users = prefilter_by_keys(users, df, ["user_id"])
    user_ids = users.selectExpr("user_id", "true AS known_user").distinct()
    flagged_df = join_small_table(df, item_ids, "item_id", "left")
    flagged_df = lookup(flagged_df, user_ids, ["user_id"], "left", get_hot_users)
    return flagged_df.fillna(False, ["known_user", "known_item"])


def with_violated_rules(log: SendLog) -> DataFrame:
    """Return all log rows with `rules`, an array of violated `LOG_RULES` (null for valid rows)."""
    rule_arrays = [
        f"if({predicate}, array('{rule}'), array())"
        for rule, predicate in LOG_RULES.items()
    ]
    rules_sql = f"if({' OR '.join(LOG_RULES.values())}, {' || '.join(rule_arrays)}, NULL) AS rules"
    flagged_df = with_known_id_flags(
        log.rows, log.users, log.items, lambda: log.hot_users
    )
    return flagged_df.selectExpr(*SEND_COLUMNS, rules_sql)


def log_violations(df: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Count violations per rule, given the full log `df` and `invalid_df` with a `rules` column."""
    row_counts = df.groupBy(*SEND_COLUMNS).agg(F.count("*").alias("n_rows"))
    combined_df = row_counts.select("n_rows").unionByName(
        invalid_df.select("rules"), allowMissingColumns=True
    )
    count_exprs = {rule: count_if(array_contains("rules", rule)) for rule in LOG_RULES}
    count_exprs["invalid"] = F.count("rules")
    count_exprs["repeated_row"] = total("n_rows") - F.count("n_rows")
    return _unpivot_rule_counts(combined_df, "interactions", count_exprs)


def dimension_violations(users: DataFrame, items: DataFrame) -> DataFrame:
    """Count null or duplicate keys ("bad_key") and null attributes in both dimension tables."""
    return _check_dimension(users, "ad_users", "user_id").union(
        _check_dimension(items, "ad_items", "item_id")
    )


def _check_dimension(df: DataFrame, table_name: str, key: str) -> DataFrame:
    null_counts = {f"null_{c}": count_if(col(c).isNull()) for c in df.drop(key).columns}
    key_counts = df.groupBy(key).agg(
        F.count("*").alias("n_rows"),
        *[count.alias(rule) for rule, count in null_counts.items()],
    )
    bad_key_count = when(col(key).isNull() | (col("n_rows") > 1), col("n_rows"))
    count_exprs = {rule: total(rule) for rule in ("bad_key", *null_counts)}
    return _unpivot_rule_counts(
        key_counts.withColumn("bad_key", bad_key_count), table_name, count_exprs
    )


def _unpivot_rule_counts(
    df: DataFrame, table_name: str, count_exprs: dict[str, Column]
) -> DataFrame:
    rule_structs = [
        struct(lit(rule).alias("rule"), count.alias("violations"))
        for rule, count in count_exprs.items()
    ]
    return df.agg(array(*rule_structs).alias("counts"), total("n_rows")).select(
        lit(table_name).alias("table_name"), inline("counts"), "n_rows"
    )
