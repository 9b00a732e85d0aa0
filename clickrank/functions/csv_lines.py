"""Strict parsing of individual send log lines.

Spark's CSV reader repairs or merges lines with a stray quote. Ingestion has to track each line
individually, so lines are matched against the RFC 4180 grammar instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    substring,
    transform,
    when,
)

FIELD_COUNT = 4
# A quoted field with inner quotes doubled, or an unquoted field. Possessive quantifiers prevent
# backtracking, so a long malformed line is rejected in linear time.
FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
RECORD = r"\A" + ",".join([FIELD] * FIELD_COUNT) + r"\z"
# yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because it is not a valid calendar year.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes.

    Returns null or an array of a different length unless the line has exactly four valid fields.
    """
    fields = array(*[regexp_extract(line, RECORD, i + 1) for i in range(FIELD_COUNT)])
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD), transform(fields, _unquote)
    )


def parse_time(text: Column, allow_fraction: bool = False) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss as timestamp_ntz. Other formats and invalid times return null."""
    pattern = TIMESTAMP_PATTERN + (r"(\.\d{1,6})?\z" if allow_fraction else r"\z")
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
