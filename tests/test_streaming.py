"""Tests that streaming matches batch results regardless of micro-batch boundaries and restarts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickrank.config import Limit
from clickrank.operators.lines import well_formed_sends
from clickrank.operators.ranking import unpack_lists
from clickrank.operators.scoring import ClickModel
from clickrank.plans.ingestion import ingest_lines
from clickrank.plans.serving import ensure_serving_model
from clickrank.queries import streams_sql
from clickrank.sources import commits
from clickrank.sources.commits import CommitLog, ConflictingWriter
from clickrank.sources.folders import Folder
from clickrank.sources.log_store import LogStore
from clickrank.sources.model_store import load_model
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader
from clickrank.streaming import monitors
from clickrank.streaming.ingestion import build_line_ingestion_job
from clickrank.streaming.job import StreamJob
from clickrank.streaming.serving import build_recommendation_job, build_send_scoring_job
from clickrank.streaming.sinks import AppendTable, UpsertTable
from tests.comparison import assert_matches_sql
from tests.datasets import write_part


@pytest.fixture
def assert_survives_stops(
    spark, odd_rows, odd_dir, tmp_path, monkeypatch, stopped_before_commit
):
    """Stream three out-of-order files and check recovery from failures before and after a commit."""
    original_touch = Folder.touch

    def commit_then_fail(folder: Folder, name: str) -> None:
        original_touch(folder, name)
        raise OSError("stopped after the commit")

    def assert_recovers(job: StreamJob, table: str, expected_sql: str) -> None:
        for part in range(3):
            write_part(tmp_path / "arrivals", table, part, odd_rows[table][part::3])
        source = TableReader(spark, f"{tmp_path}/arrivals").stream(
            table, maxFilesPerTrigger=1
        )
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="after the commit"
        ):
            patch.setattr(Folder, "touch", commit_then_fail)
            job.catch_up(source)
        with stopped_before_commit():
            job.catch_up(source)
        assert job.sink.commits.next_number() == 1
        assert_matches_sql(job.catch_up(source), expected_sql, odd_dir)
        assert job.sink.commits.next_number() == 3

    return assert_recovers


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return f"{tmp_path}/table"


@pytest.fixture(scope="module")
def model(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    ensure_serving_model(odd.log(), odd.weights(), folder)
    return load_model(spark, folder)


def test_item_rates(odd, folder, assert_survives_stops):
    job = monitors.build_item_rates_job(*odd.dimensions(), folder)
    assert job.result().isEmpty()
    assert_survives_stops(job, "interactions", streams_sql.STREAM_ITEM_CTR)


def test_daily_rates(odd, folder, assert_survives_stops):
    job = monitors.build_daily_rates_job(*odd.dimensions(), folder)
    assert_survives_stops(job, "interactions", streams_sql.STREAM_DAILY_CTR)


def test_click_counts_compact_pending_batches(odd, folder, assert_survives_stops):
    job = monitors.build_click_counts_job(*odd.dimensions(), folder)
    job = replace(job, sink=replace(job.sink, max_pending=1))
    assert_survives_stops(job, "interactions", streams_sql.STREAM_CLICK_MATRIX)
    assert len(job.sink.commits.current()) == 1


@pytest.mark.parametrize(
    "kind, merging", [(AppendTable, ()), (UpsertTable, (["id"], {"n": F.sum}))]
)
def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, folder, monkeypatch, kind, merging
):
    monkeypatch.setattr(commits, "MARKERS_PER_PAGE", 3)
    table = kind(
        CommitLog(spark, folder), "id bigint, n bigint", *merging, max_pending=2
    )
    for batch_id, n_rows in enumerate([100_000, *[5] * 9]):
        table.add(
            spark.range(n_rows, numPartitions=1).selectExpr("id", "1L AS n"), batch_id
        )
    current_commits = table.commits.current()
    assert current_commits[0].number == 0 and len(current_commits) <= 4
    assert table.read().agg(F.sum("n")).first()[0] == 100_045


def test_resolving_current_commits_does_not_list_all_markers(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(commits, "MARKERS_PER_PAGE", 10)
    commit_log = CommitLog(spark, folder)
    listed_names = []
    original_names = Folder.names
    for commit_number in range(100):
        with commit_log.commit(replace=commit_number == 88):
            pass

    def record_listing(directory: Folder) -> list[str]:
        listed_names.extend(original_names(directory))
        return original_names(directory)

    monkeypatch.setattr(Folder, "names", record_listing)
    assert [commit.number for commit in commit_log.current()] == list(range(88, 100))
    assert len(listed_names) == 30


def test_list_hits(odd, folder, assert_survives_stops):
    job = monitors.build_list_hits_job(
        *odd.dimensions(), unpack_lists(odd.read("exported_lists")), folder
    )
    assert_survives_stops(job, "interactions", streams_sql.STREAM_LIST_HITS)


def test_line_ingestion(odd, folder, assert_survives_stops):
    job = replace(
        build_line_ingestion_job(*odd.dimensions(), folder),
        sink=LogStore(odd.spark, folder, 1),
    )
    assert_survives_stops(job, "log_lines", streams_sql.STREAM_INGEST_LOG_FILES)
    assert len(job.sink.commits.current()) == 1
    assert job.sink.quarantine().count() == 10


def test_streaming_and_batch_jobs_cannot_share_output_folder(odd, tmp_path):
    lines = odd.read("log_lines")
    stream = odd.stream("log_lines")
    ingest_lines(lines, *odd.dimensions(), f"{tmp_path}/batch")
    with pytest.raises(ConflictingWriter):
        build_line_ingestion_job(*odd.dimensions(), f"{tmp_path}/batch").catch_up(
            stream
        )

    build_line_ingestion_job(*odd.dimensions(), f"{tmp_path}/stream").catch_up(stream)
    renamed = lines.replace("monday.csv", "friday.csv")
    with pytest.raises(ConflictingWriter):
        ingest_lines(renamed, *odd.dimensions(), f"{tmp_path}/stream")


def test_send_scoring(model, folder, assert_survives_stops):
    job = build_send_scoring_job(model, folder).after(well_formed_sends)
    assert_survives_stops(job, "log_lines", streams_sql.STREAM_SCORE_IMPRESSIONS)


def test_recommendation_serving(model, folder, assert_survives_stops):
    job = build_recommendation_job(model, folder)
    assert_survives_stops(job, "user_requests", streams_sql.STREAM_RECOMMEND_REQUESTS)


def test_large_catalog_does_not_leak_per_batch_scratch_tables(
    spark, model, folder, override, assert_survives_stops
):
    override(Limit.DENSE_CELLS, 30 * 30)
    scratch_root = Folder(
        spark, create_scratch_folder(spark, "trial").rpartition("/")[0]
    )
    initial_names = set(scratch_root.names())
    job = build_recommendation_job(ClickModel(model.stats, model.weights), folder)
    assert_survives_stops(job, "user_requests", streams_sql.STREAM_RECOMMEND_REQUESTS)
    remaining_tables = [
        name.split("-")[1] for name in set(scratch_root.names()) - initial_names
    ]
    assert "blocks" in remaining_tables and "users" not in remaining_tables
