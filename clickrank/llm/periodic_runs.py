"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

These are common in generated text, spam and broken templates. Each document is processed
independently within its partition, so no shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)

from clickrank.llm.frames import integer_divide, with_fields
from clickrank.llm.kernels.repetitions import RunFinder

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"


def with_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add the periodic `runs` found in each row's full text, and the `collapsed` text.

    Words are split on ASCII whitespace, compared bytewise and indexed from 0. A run
    (start, length, period) is a maximal span that repeats every `period` words, where `period` is
    the smallest such interval. It must cover at least `min_words` words and `min_repeats` periods.
    Runs may overlap or nest, and are sorted by start, then period.

    `collapsed` drops every word that falls after the first period of any run and joins the rest
    with single spaces. Text that is null or has no words yields no runs and an empty string.
    Period and text lengths are unbounded; a task needs about 400 bytes of memory per word of the
    longest repeating span.
    """
    if min_words < 2 or min_repeats < 2:
        raise ValueError("min_words and min_repeats must be at least 2")
    finder = RunFinder(min_words, min_repeats)

    @arrow_udf(f"runs {RUNS_SCHEMA}, collapsed string")
    def detect_runs(texts: pa.Array) -> pa.Array:
        return finder.describe(texts)

    return with_fields(docs, detect_runs("text"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Summarise each output row of `with_periodic_runs` for filtering or comparison.

    | Column | Meaning |
    | --- | --- |
    | doc_id, n_runs | Document id and run count |
    | start, length, period | Run with the most repeats (first on ties); null if there are no runs |
    | exponent_milli | Repeat count of that run, in thousandths, rounded down |
    | runs_sha256 | Hash of all runs, serialised as `start,length,period` lines |
    | collapsed_sha256 | Hash of the collapsed text |
    """

    def pick_denser_run(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    densest = col("densest")
    runs = docs.select("doc_id", "runs", "collapsed")
    return runs.withColumn(
        "densest", aggregate("runs", get("runs", 0), pick_denser_run)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "densest.*",
        integer_divide(1000 * densest["length"], densest["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
