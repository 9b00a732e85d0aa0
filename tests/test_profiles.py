"""Tests for profile aggregation: correctness against naive counts, and shuffle and scan costs."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, month

from clickrank.config import Limit
from clickrank.kernels import tallies
from clickrank.operators import profiles, revision
from clickrank.operators.encoding import Catalog
from clickrank.operators.joins import find_hot_keys, collapse_hot_key_duplicates
from clickrank.operators.log import SendLog
from clickrank.operators.statistics import fit_statistics
from clickrank.schemas import ITEMS_SCHEMA, SENDS_SCHEMA, USERS_SCHEMA
from tests.comparison import assert_rows
from tests.datasets import START_TIME, make_dataframe
from tests.test_queries_match_sql import assert_query_matches_sql


@pytest.mark.parametrize("step", [1, 20, tallies.ROWS_PER_STEP])
def test_sums_are_independent_of_batch_boundaries(monkeypatch, step):
    monkeypatch.setattr(tallies, "ROWS_PER_STEP", step)
    samples = (
        np.random.default_rng(0)
        .integers([0, 0, 0, 1, -1], [5, 6, 2, 4, 2], (200, 5))
        .tolist()
    )
    users = [None, "0", "1", "1", "3", "9"]
    rows = [(user, *[None] * 5) for user in users]
    rows += [
        (str(user), slot, slot % 3 or None, *counts) for user, slot, *counts in samples
    ]
    columns = zip(*sorted(rows, key=lambda row: row[0] or ""))
    table = pa.table(
        list(columns), ["user_id", "slot", "code", "clicked", "copies", "p"]
    )
    actual = tallies.tally(table.to_batches(1), ["user_id"], ["code"], ["p"])
    actual = pa.Table.from_batches(actual).to_pylist()

    assert [row["user_id"] for row in actual if row["slot"] is None] == users
    for row in (row for row in actual if row["slot"] is None):
        imps, clicks, clicks_by_slot = Counter(), Counter(), Counter()
        for user, slot, clicked, copies, weight in samples:
            if str(user) == row["user_id"]:
                imps[slot % 3] += copies * weight
                clicks[slot % 3] += copies * weight * clicked
                clicks_by_slot[slot] += copies * weight * clicked
        assert (row["p_user_imps"], row["p_user_clicks"]) == (
            imps.total(),
            clicks.total(),
        )
        assert row["p_clicked"] == [
            {"slot": s, "n": n} for s, n in sorted(clicks_by_slot.items()) if n
        ]
        assert dict(row["p_user_tastes"]) == {
            c: {"imps": imps[c], "clicks": clicks[c]}
            for c in (1, 2)
            if imps[c] or clicks[c]
        }
    for item in range(6):
        expected_imps = sum(
            n * weight * users.count(str(u))
            for u, s, _, n, weight in samples
            if s == item
        )
        assert (
            sum(row["p_item_imps"] for row in actual if row["slot"] == item)
            == expected_imps
        )


def test_all_periods_share_one_shuffle(odd, override, monkeypatch, capsys):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    log = odd.log()
    monkeypatch.setattr(profiles, "store", lambda df, _: df.explain() or df)
    periods = {f"month{n}": month("ts") <= n for n in range(1, 9)}
    profiles.build_profiles(log, Catalog.of(log.items), periods)
    assert capsys.readouterr().out.count(" Exchange") == 1


def test_only_hot_key_duplicates_are_collapsed(spark, override):
    override(Limit.UNSALTED_BYTES, 0)
    override(Limit.TASK_ROWS, 40)
    facts = spark.range(1002).selectExpr("id div 1000 AS key")
    collapsed = collapse_hot_key_duplicates(
        facts, ["key"], lambda: find_hot_keys(facts, ["key"])
    )
    assert_rows(collapsed, [(0, 1000), (1, 1), (1, 1)])


def test_skew_handling_does_not_change_statistics(spark, odd, odd_dir, override):
    override(Limit.UNSALTED_BYTES, 0)
    override(Limit.TASK_ROWS, 40)
    assert odd.log().hot_users is not None
    assert_query_matches_sql(spark, "fit_stats", odd_dir)


def test_users_with_colliding_hashes_are_aggregated_separately(monkeypatch):
    monkeypatch.setattr(tallies, "ROWS_PER_STEP", 1)
    rows = [
        (1, "a", 0),
        (1, "b", None),
        (1, "a", 1),
        (1, "b", 0),
        (1, "a", None),
        (2, "c", None),
    ]
    constant_columns = dict.fromkeys(
        ["code", "clicked", "copies", "p"], [1] * len(rows)
    )
    table = pa.table(
        dict(zip(["hash", "user_id", "slot"], zip(*rows))) | constant_columns
    )
    actual = tallies.tally(
        table.to_batches(1), ["user_id"], ["code"], ["p"], sorted_by="hash"
    )
    actual = [
        row for row in pa.Table.from_batches(actual).to_pylist() if row["slot"] is None
    ]
    assert [(row["user_id"], row["p_user_imps"]) for row in actual] == [
        ("b", 1),
        ("a", 2),
        ("c", 0),
    ]


def test_updating_multiple_periods_scans_existing_profiles_once(spark, odd):
    log = odd.log()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    stats = fit_statistics(log, Catalog.of(log.items)).rates_only()
    instrumented = replace(
        stats, profiles=stats.profiles.mapInArrow(count_rows, stats.profiles.schema)
    )
    updated = revision.update_period_statistics(
        instrumented, log, {"same": lit(0), "double": lit(1)}
    )
    assert rows_read.value == stats.profiles.count()
    doubled = stats.user_counts.selectExpr("user_id", "2 * imps", "2 * clicks")
    assert_rows(updated["same"].user_counts, stats.user_counts)
    assert_rows(updated["double"].user_counts, doubled)


@pytest.mark.parametrize("one_task", [True, False])
def test_profile_merge_keeps_users_from_both_sides(spark, override, one_task):
    override("spark.sql.adaptive.coalescePartitions.enabled", one_task)
    items = make_dataframe(
        spark, ITEMS_SCHEMA, [("x", "Toys", None), ("y", "Yard", None)]
    )
    catalog = Catalog.of(items)

    def make_send_log(age_bucket, user_ids, *sends):
        users = make_dataframe(
            spark, USERS_SCHEMA, [(user, age_bucket) for user in user_ids]
        )
        return SendLog(
            make_dataframe(
                spark, SENDS_SCHEMA, [(*send, START_TIME) for send in sends]
            ),
            users,
            items,
        )

    old_log = make_send_log(
        "old", ["both", "idle", "left"], ("both", "x", 1), ("left", "x", 1)
    )
    new_log = make_send_log(
        "new", ["both", "idle", "came", None], *[(u, "y", 1) for u in ("came", "left")]
    )
    new_log = new_log.with_rows(
        new_log.rows.union(
            make_dataframe(spark, SENDS_SCHEMA, [("both", "x", 1, START_TIME)])
        )
    )
    existing = profiles.build_profiles(old_log, catalog, {"p": lit(True)})["p"].users
    delta = expr("if(item_id = 'x', -1, 1)")
    merged = profiles.build_profiles(new_log, catalog, {"p": delta}, existing)[
        "p"
    ].users
    assert [tuple(row) for row in merged.orderBy("user_id").collect()] == [
        (None, "new", 0, 0, {}, [], None),
        ("both", "new", 0, 0, {}, [], [(0, 1)]),
        ("came", "new", 1, 1, {1: (1, 1)}, [(1, 1)], []),
        ("idle", "new", 0, 0, {}, [], None),
        ("left", "old", 1, 1, {0: (1, 1)}, [(0, 1)], None),
    ]
