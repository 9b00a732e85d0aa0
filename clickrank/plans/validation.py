"""Input validation and quarantining of invalid rows before training."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickrank.operators.log import SendLog
from clickrank.operators.validation import (
    dimension_violations,
    log_violations,
    with_violated_rules,
)
from clickrank.schemas import SENDS_SCHEMA
from clickrank.sources.commits import CommitLog

VALIDATED_SENDS_SCHEMA = f"{SENDS_SCHEMA}, rules array<string>, valid boolean"


class InvalidInput(ValueError):
    """Raised when the input violates a validation rule and the job cannot continue."""


@dataclass(frozen=True)
class ValidationResult:
    """The output of `validate`.

    Attributes:
        training_log: The valid rows.
        quarantine: The invalid rows, with the `rules` each one violates.
        violations: One row per table and rule, with the violation count and the table's row count.
    """

    training_log: SendLog
    quarantine: DataFrame
    violations: DataFrame


def validate(log: SendLog, folder: str, strict: bool = False) -> ValidationResult:
    """Write the log to the `sends/valid=true` and `sends/valid=false` partitions in one pass.

    In `strict` mode, any invalid row or key raises `InvalidInput` and nothing is committed.
    """
    with CommitLog(log.spark, folder).commit(replace=True) as commit:
        flagged_df = with_violated_rules(log).withColumn("valid", col("rules").isNull())
        flagged_df.write.partitionBy("valid").parquet(commit.path("sends"))
        stored_df = commit.read("sends", VALIDATED_SENDS_SCHEMA)
        quarantine = stored_df.where("NOT valid").drop("valid")
        violations = log_violations(log.rows, quarantine).union(
            dimension_violations(log.users, log.items)
        )
        if strict:
            _raise_on_violations(violations, "invalid", "bad_key")
    valid_df = stored_df.where("valid").drop("valid", "rules")
    return ValidationResult(
        replace(log, rows=valid_df, validated=True), quarantine, violations
    )


def quarantine_invalid_rows(log: SendLog, folder: str) -> DataFrame:
    """Write and return only the invalid rows, with the `rules` each one violates.

    Unlike `validate`, this does not copy the valid rows. Use it for jobs that validate on read.
    """
    with CommitLog(log.spark, folder).commit(replace=True) as commit:
        commit.write(
            {"quarantine": with_violated_rules(log).where(col("rules").isNotNull())}
        )
    return commit.read("quarantine")


def clean_dimensions(log: SendLog) -> SendLog:
    """Drop users and items with a null id, since no send can reference them.

    Raises `InvalidInput` on duplicate ids, which would multiply rows in every join.
    """
    users = log.users.dropna(subset="user_id")
    items = log.items.dropna(subset="item_id")
    _raise_on_violations(dimension_violations(users, items), "bad_key")
    return replace(log, users=users, items=items)


def _raise_on_violations(violations: DataFrame, *rules: str) -> None:
    failures = violations.where(
        col("rule").isin(*rules) & (col("violations") > 0)
    ).collect()
    if failures:
        messages = [
            f"{row.table_name}: {row.violations} rows break '{row.rule}'"
            for row in failures
        ]
        raise InvalidInput("; ".join(messages))
