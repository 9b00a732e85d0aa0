"""Read multiline CSV files in parallel, with multiple tasks per file.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. This module reads the file as numbered lines instead. Only a
line with an odd number of quotes can start or end a multiline record, so those lines are paired by
line number, and only the lines within each pair's range are grouped and concatenated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    raise_error,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from clickrank.config import Limit
from clickrank.operators.joins import lookup
from clickrank.operators.ordering import with_row_number
from clickrank.sources.log_files import FILE_SPLIT_COLUMNS, number_lines
from clickrank.sources.scratch import materialize

POSITION_COLUMNS = ["file_name", "line_no"]
# A quote opens a quoted value only at the start of a field. Elsewhere it is a literal character.
OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
ENDS_IN_OPEN_QUOTE_PATTERN = (
    rf'\A(?:(?:{OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_QUOTE_PATTERN}\z'
)


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd quote count, which means the line may start or end a multiline record."""
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def read_records(spark: SparkSession, path: str, file_filter: Column) -> DataFrame:
    """Read `file_name`, starting `line_no` and raw `record` from the files matching `file_filter`.

    Records end in LF or CRLF, and embedded line breaks are preserved byte for byte. Reading fails
    if a line follows a quote that is not closed within `Limit.RECORD_LINES`.
    """
    raw_lines = spark.read.text(path, lineSep="\n").where(file_filter)
    split_columns = [f"_metadata.{name}" for name in FILE_SPLIT_COLUMNS]
    raw_lines = raw_lines.selectExpr(
        *split_columns, "_metadata.file_path AS file_name", "value AS line"
    )
    lines = materialize(number_lines(raw_lines), "csv-lines")

    first, last = col("first"), col("last")
    is_closed = last - first < Limit.RECORD_LINES.of(spark)
    line_no = explode(
        when(is_closed, sequence(first, last)).otherwise(array(first + 1))
    )
    span_lines = _spans(lines).select(
        "file_name", line_no.alias("line_no"), when(is_closed, first)
    )
    span_lines = materialize(
        span_lines.toDF(*POSITION_COLUMNS, "first"), "record-lines"
    )

    error_suffix = f" has an unclosed quote, or needs a larger {Limit.RECORD_LINES.key}"
    record_start = coalesce(first, raise_error(concat("file_name", lit(error_suffix))))
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    grouped = lines.join(span_lines, POSITION_COLUMNS).groupBy(
        "file_name", record_start
    )
    records = lines.join(span_lines, POSITION_COLUMNS, "left_anti").union(
        grouped.agg(array_join(sorted_lines, "\n"))
    )
    return records.select(
        *POSITION_COLUMNS, regexp_replace("line", r"\r\z", "").alias("record")
    )


def _spans(lines: DataFrame) -> DataFrame:
    """Return each multiline record's `first` and `last` line number; `last` is null if unclosed.

    A line that appears to open a quoted value closes one instead if the previous odd-quote line
    opened it. In a consecutive run of such lines, every other line therefore starts a record.
    """
    opens_quote = col("line").rlike(ENDS_IN_OPEN_QUOTE_PATTERN).alias("opens")
    boundaries = materialize(
        lines.where(has_odd_quotes(col("line"))).select(*POSITION_COLUMNS, opens_quote),
        "odd-lines",
    )
    n_boundaries = boundaries.count()
    boundaries = materialize(
        with_row_number(boundaries, POSITION_COLUMNS, "turn", n_boundaries), "odd-lines"
    )

    run_keys = ["file_name", "streak"]
    candidates = with_row_number(
        boundaries.where("opens"), ["turn"], "opener", n_boundaries
    )
    candidates = candidates.withColumn("streak", col("turn") - col("opener"))
    run_starts = candidates.groupBy(*run_keys).agg(F.min("turn").alias("start"))
    first_lines = lookup(candidates, run_starts, run_keys, "inner").where(
        "(turn - start) % 2 = 0"
    )
    last_lines = boundaries.selectExpr(
        "file_name", "turn - 1 AS turn", "line_no AS last"
    )
    spans = first_lines.join(last_lines, ["file_name", "turn"], "left")
    return spans.selectExpr("file_name", "line_no AS first", "last")
