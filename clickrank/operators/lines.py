"""Parse raw send log lines into typed rows and assign each line an outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    size,
    when,
)

from clickrank.functions.csv_lines import FIELD_COUNT, parse_time, split_fields
from clickrank.operators.joins import find_hot_keys, lookup
from clickrank.operators.validation import with_known_id_flags
from clickrank.schemas import SEND_COLUMNS

OUTCOMES = ("skipped", "malformed", "unknown_ids", "accepted")
SKIP_REASONS = ("header", "empty_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed send columns to rows of file_name, line_no and line.

    `reason` is null for a well-formed line. Otherwise it names the first failed check, and the
    send columns are null. Also supports streaming DataFrames.
    """
    user_id, item_id, label, raw_time = (get("fields", i) for i in range(FIELD_COUNT))
    reason = (
        when(col("line_no") == 1, "header")
        .when(col("line") == "", "empty_line")
        .when(~size("fields").eqNullSafe(FIELD_COUNT), "not_four_fields")
        .when((user_id == "") | (item_id == ""), "empty_id")
        .when(~label.isin("0", "1"), "bad_label")
        .when(col("time").isNull(), "bad_time")
    )
    values = zip(SEND_COLUMNS, (user_id, item_id, label.try_cast("int"), col("time")))
    send_cols = [
        when(col("reason").isNull(), value).alias(name) for name, value in values
    ]
    # Predicate pushdown would re-split the line for every field a downstream filter references.
    # Those filters cannot be pushed below a generator, so the split is wrapped in one.
    return (
        lines.withColumn("fields", explode_outer(array(split_fields(col("line")))))
        .withColumn("time", explode_outer(array(parse_time(raw_time))))
        .withColumn("reason", reason)
        .select(*lines.columns, *send_cols, "reason")
    )


def filter_new_files(lines: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return the lines whose file_name is not in `known_files`."""
    return lookup(lines, known_files.select("file_name"), ["file_name"], "left_anti")


def well_formed_sends(lines: DataFrame) -> DataFrame:
    """Return the sends parsed from well-formed lines, without checking that their ids exist."""
    return parse_lines(lines).where(col("reason").isNull()).select(*SEND_COLUMNS)


def classify_lines(lines: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Run `parse_lines`, validate the ids and add each line's `outcome`, one of `OUTCOMES`."""
    parsed = parse_lines(lines)
    unknown_id_reason = expr(
        "if(known_user, if(known_item, NULL, 'unknown_item'), 'unknown_user')"
    )
    outcome = (
        when(col("reason").isin(*SKIP_REASONS), "skipped")
        .when(col("reason").isNotNull(), "malformed")
        .when(unknown_id_reason.isNotNull(), "unknown_ids")
        .otherwise("accepted")
    )
    return (
        with_known_id_flags(
            parsed, users, items, lambda: find_hot_keys(lines, ["user_id"], parse_lines)
        )
        .withColumns(
            {"outcome": outcome, "reason": coalesce("reason", unknown_id_reason)}
        )
        .select(*parsed.columns, "outcome")
    )


def count_outcomes(classified: DataFrame) -> DataFrame:
    """Count total lines (`n_lines`) and lines per outcome for each file_name."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return classified.groupBy("file_name").agg(count("*").alias("n_lines"), *counts)
