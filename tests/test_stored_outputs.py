"""Tests that jobs that write output are idempotent and safe to interrupt at any point."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from clickrank import schemas
from clickrank.plans.batch import train_recommend_export
from clickrank.plans.ingestion import RunningStatistics, ingest_lines
from clickrank.plans.serving import ListTable, ensure_serving_model
from clickrank.plans.validation import InvalidInput, validate
from clickrank.queries import inputs_sql
from clickrank.queries.shared_sql import LINES
from clickrank.sources.commits import CommitLog, ConflictingWriter, NoCommitError
from clickrank.sources.csv_files import write_send_log
from clickrank.sources.folders import Folder
from clickrank.sources.model_store import load_model
from clickrank.sources.scratch import (
    CHECKPOINT_DIR,
    RollingCheckpoint,
    create_scratch_folder,
    scratch_scope,
)
from tests.comparison import assert_matches_sql, assert_rows, rows_of
from tests.datasets import START_TIME, make_dataframe


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "trial").startswith(checkpoint_dir)


def test_rolling_checkpoint_retains_at_most_two_generations(spark):
    folders = []
    with scratch_scope():
        checkpoint = RollingCheckpoint()
        for _ in range(3):
            with checkpoint.next():
                folders.append(Folder(spark, create_scratch_folder(spark, "step")))
                assert all(folder.exists() for folder in folders[-2:])
        assert [folder.exists() for folder in folders] == [False, False, True]
    assert not folders[-1].exists()


def test_replaced_and_aborted_commits_are_obsolete_but_not_deleted(
    spark, tmp_path, stopped_before_commit
):
    commits = CommitLog(spark, str(tmp_path))
    paths = []

    def write_commit(value: int, overwrite: bool) -> None:
        with commits.commit(replace=overwrite) as commit:
            commit.write({"rows": spark.range(value, value + 1)})
            paths.append(f"{tmp_path}/{commit.name}")

    write_commit(0, overwrite=True)
    with stopped_before_commit():
        write_commit(1, overwrite=True)
    write_commit(2, overwrite=True)
    write_commit(3, overwrite=False)
    assert_rows(commits.read("rows", "id bigint"), [(2,), (3,)])
    assert commits.obsolete() == paths[:2]
    assert all(Path(path).is_dir() for path in paths)


def test_only_first_concurrent_writer_to_finish_commits(spark, tmp_path):
    commits = CommitLog(spark, str(tmp_path))
    with pytest.raises(ConflictingWriter), commits.commit(replace=False):
        with commits.commit(replace=False) as winning_commit:
            winning_commit.write({"rows": spark.range(1)})
    assert commits.current() == [winning_commit]


def test_ingestion_writes_rows_exactly_once(
    odd, odd_dir, tmp_path, stopped_before_commit
):
    lines = odd.read("log_lines")
    ingest_lines(
        lines.where("file_name = 'tuesday.csv'"), *odd.dimensions(), str(tmp_path)
    )
    with stopped_before_commit():
        ingest_lines(lines, *odd.dimensions(), str(tmp_path))
    for _ in range(2):
        store = ingest_lines(lines, *odd.dimensions(), str(tmp_path))

    assert len(store.commits.current()) == 2
    assert_matches_sql(store.accounts(), inputs_sql.INGEST_LOG_FILES, odd_dir)
    accepted_sql = f"WITH {LINES} SELECT user_id, item_id, clicked, ts FROM new_sends"
    assert_matches_sql(
        store.read().select(*schemas.SEND_COLUMNS), accepted_sql, odd_dir
    )
    quarantined_rows = rows_of(store.quarantine())
    assert (
        "monday.csv",
        66,
        "gone,i01,1,2025-04-01 10:00:00",
        "unknown_user",
    ) in quarantined_rows
    assert len(quarantined_rows) == 10


def test_incremental_and_repeated_merges_match_single_merge(
    spark, odd, odd_dir, tmp_path
):
    lines = odd.read("log_lines")
    statistics = RunningStatistics(spark, str(tmp_path))
    statistics.start_from(odd.log())
    for batch in lines.where("file_name = 'monday.csv'"), lines, lines:
        statistics.merge(batch, *odd.dimensions())
    assert_matches_sql(statistics.read(), inputs_sql.MERGE_NEW_LOG_INTO_STATS, odd_dir)


def test_list_upsert_is_atomic_and_idempotent(spark, tmp_path, stopped_before_commit):
    initial_rows = [("a", " x\t"), ("b", "y")]
    updates_df = make_dataframe(
        spark, schemas.PACKED_LISTS_SCHEMA, [("b", None), ("c", "z")]
    )
    table = ListTable(spark, str(tmp_path))
    table.replace(make_dataframe(spark, schemas.PACKED_LISTS_SCHEMA, initial_rows))
    with stopped_before_commit():
        table.upsert(updates_df)
    assert_rows(table.read().drop("action"), initial_rows)
    table.upsert(updates_df)
    expected = [("a", " x\t", "kept"), ("b", None, "updated"), ("c", "z", "inserted")]
    assert_rows(table.read(), expected)
    table.upsert(updates_df)
    assert_rows(table.read().drop("action"), [row[:2] for row in expected])


def test_only_committed_model_is_used(spark, odd, tmp_path, stopped_before_commit):
    with stopped_before_commit():
        ensure_serving_model(odd.log(), odd.weights(), str(tmp_path))
    with pytest.raises(NoCommitError):
        load_model(spark, str(tmp_path))

    ensure_serving_model(odd.log(), odd.weights(), str(tmp_path))
    unreadable_log = odd.log().where(raise_error("the log was read again").isNull())
    ensure_serving_model(unreadable_log, odd.weights(), str(tmp_path))
    assert load_model(spark, str(tmp_path)).weights["item_ctr"] == 2.1


def test_validation_splits_log_into_valid_and_quarantined_rows(odd, tmp_path):
    result = validate(odd.log(), str(tmp_path))
    assert_rows(result.training_log.rows, odd.log().valid())
    quarantined_rows = rows_of(result.quarantine)
    assert len(quarantined_rows) == 11
    assert ("u01", "i01", 2, START_TIME, ["bad_label"]) in quarantined_rows
    assert (
        *[None] * 4,
        ["null_user", "null_item", "null_ts", "bad_label"],
    ) in quarantined_rows


def test_strict_validation_commits_only_valid_log(spark, odd, tmp_path):
    log = odd.log()
    with pytest.raises(InvalidInput, match="interactions: 11 rows break 'invalid'"):
        validate(log, str(tmp_path), strict=True)
    assert not CommitLog(spark, str(tmp_path)).current()
    assert validate(
        log.with_rows(log.valid()), str(tmp_path), strict=True
    ).quarantine.isEmpty()


def test_duplicate_ids_are_reported_and_fail_batch_run(spark, odd, tmp_path):
    extra_users = make_dataframe(
        spark, schemas.USERS_SCHEMA, [("u01", "18-24"), (None, "18-24")]
    )
    log = replace(odd.log(), users=odd.read("ad_users").union(extra_users))
    result = validate(log, f"{tmp_path}/checked")
    assert ("ad_users", "bad_key", 3, 70) in rows_of(result.violations)
    assert result.training_log.rows.count() == 2000

    # The batch run drops the row with a null ID, but cannot resolve the two rows that share an ID.
    write_send_log(log, f"{tmp_path}/delivery")
    with pytest.raises(InvalidInput, match="ad_users: 2 rows break 'bad_key'"):
        train_recommend_export(spark, f"{tmp_path}/delivery", f"{tmp_path}/output")
