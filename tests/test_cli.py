from collections import defaultdict

import pytest

from clickrank import cli
from clickrank.queries import inputs_sql
from clickrank.sources.commits import CommitLog
from clickrank.sources.csv_files import read_export, write_send_log
from clickrank.sources.log_store import LogStore
from tests.comparison import assert_matches_sql, rows_of
from tests.datasets import HEADER


@pytest.fixture(scope="module")
def delivery(odd, tmp_path_factory):
    delivery_dir = str(tmp_path_factory.mktemp("delivery"))
    write_send_log(odd.log(), delivery_dir)
    return delivery_dir


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert cli.main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_saved_model_recommendations_match_batch_export(spark, delivery, tmp_path, run):
    export_dir, model_dir, publish_dir = (
        f"{tmp_path}/{name}" for name in ("export", "model", "lists")
    )
    options = "--svd-rank", 4, "--beta", 2, "--zero-click", "smooth"
    assert "|impressions|auc" in run(
        "recommend", delivery, export_dir, "-k", 3, *options
    )
    assert "|warm" in run("cohorts", delivery, export_dir)
    assert "|intercept" in run("fit", delivery, model_dir, *options)
    run("publish", model_dir, publish_dir, "-k", 3)
    customer_view = run(
        "customers", model_dir, tmp_path / "view", "-k", 3, "--user", "new1"
    )

    exported = dict(rows_of(read_export(spark, export_dir)))
    published = defaultdict(list)
    for user, _, item, _ in rows_of(
        CommitLog(spark, publish_dir).latest().read("recommendations")
    ):
        published[user].append(item)
    assert exported == {user: " ".join(published[user]) for user in exported}
    assert exported["new1"] in customer_view
    assert "|svd_score" in run("explain", model_dir, tmp_path / "terms", "new1")
    assert "|new1" in run(
        "report", delivery, model_dir, tmp_path / "report", "--user", "new1"
    )
    assert "|Garden" in run(
        "preferences", model_dir, tmp_path / "panel", "--user", "new1"
    )


def test_model_lifecycle_commands_with_growing_archive(odd, delivery, tmp_path, run):
    archive_dir, model_dir, inbox_dir = (
        tmp_path / name for name in ("archive", "model", "inbox")
    )
    inbox_dir.mkdir()
    (inbox_dir / "friday.csv").write_text(f"{HEADER}\nidle,i01,1,2025-04-04 10:00:00\n")
    last_day_count = odd.log().valid().where("date(ts) = '2025-03-29'").count()
    assert f"|2025-03-29|{last_day_count} " in run("archive", delivery, archive_dir)
    run("fit", delivery, model_dir, "--archive", archive_dir)
    assert "|2025-04-04|1 " in run(
        "archive", delivery, archive_dir, "--files", inbox_dir
    )
    assert "|new  |cold" in run(
        "lookup", archive_dir, model_dir, tmp_path / "sends", "idle"
    )
    report_args = tmp_path / "report", "--user", "new1", "--archive", archive_dir
    assert "|new1" in run("report", delivery, model_dir, *report_args)
    assert "|2025-04-04|cold" in run(
        "monitor", archive_dir, model_dir, tmp_path / "quality"
    )
    assert "|2001|" in run("update", delivery, archive_dir, model_dir)
    assert cli.main(["preferences", str(model_dir), str(tmp_path / "panel")]) == 1
    assert "|retrained|1800 " in run("promote", delivery, archive_dir, model_dir)


@pytest.mark.parametrize("command", ["ingest", "watch"])
def test_new_files_are_ingested_exactly_once(
    spark, odd_rows, odd_dir, delivery, tmp_path, run, command
):
    files = defaultdict(str)
    for name, _, line in odd_rows["log_lines"]:
        files[name] += line + "\n"
    (tmp_path / "inbox").mkdir()
    for new_files in list(files)[:1], list(files)[1:], []:
        for name in new_files:
            (tmp_path / "inbox" / name).write_text(files[name], encoding="utf-8")
        run(command, tmp_path / "inbox", delivery, tmp_path / "log")
    audit_df = LogStore(spark, f"{tmp_path}/log").accounts()
    assert_matches_sql(audit_df, inputs_sql.INGEST_LOG_FILES, odd_dir)


def test_query_resumes_from_stored_state(spark, odd_dir, tmp_path, run):
    query_name = "merge_new_log_into_stats"
    store_dir = f"{tmp_path}/store"
    output_dir = f"{tmp_path}/output"
    for _ in range(2):
        run("query", query_name, odd_dir, "--store", store_dir, "--output", output_dir)
    assert CommitLog(spark, store_dir).next_number() == 2
    result_df = CommitLog(spark, output_dir).latest().read(query_name)
    assert_matches_sql(result_df, inputs_sql.MERGE_NEW_LOG_INTO_STATS, odd_dir)


def test_missing_model_is_reported_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["publish", f"{tmp_path}/model", f"{tmp_path}/lists"]) == 1
    assert "no completely written output" in capsys.readouterr().err
