"""Joins between a fact table and a lookup table that is too large to broadcast."""

import pytest

from clickrank.config import Limit
from clickrank.operators import joins, lines
from tests.comparison import assert_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("task_rows", [100, 10_000])
def test_uses_sort_merge_join_only_if_lookup_table_is_too_large_to_hash(
    spark, override, monkeypatch, capsys, task_rows, how
):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    override(Limit.UNSALTED_BYTES, 0)
    override(Limit.TASK_ROWS, task_rows)
    facts_df = spark.range(2000).selectExpr("nullif(id % 8, 0) AS key")
    lookup_df = spark.range(10).selectExpr("id % 5 AS key", "id AS value")
    joined_df = joins.lookup(facts_df, lookup_df, ["key"], how)
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows(joined_df, facts_df.join(lookup_df, "key", how))

    monkeypatch.setattr(joins, "HASHED_BYTES", 1)
    joins.lookup(facts_df, lookup_df, ["key"], how).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_hot_key_detection_parses_only_a_sample_of_lines(
    spark, odd, override, monkeypatch
):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    override(Limit.UNSALTED_BYTES, 0)
    override(Limit.TASK_ROWS, 1000)
    lines_df = odd.read("log_lines")
    original_parse = lines.parse_lines
    parsed_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        lines,
        "parse_lines",
        lambda df: original_parse(df.mapInArrow(count_rows, df.schema)),
    )
    n_lines = len(lines.classify_lines(lines_df, *odd.dimensions()).collect())
    assert lines_df.count() == n_lines < parsed_count.value < 1.5 * n_lines
