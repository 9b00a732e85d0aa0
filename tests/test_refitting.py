"""Statistics that are revised from saved ones equal those that are fitted from scratch."""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, crc32, expr

from clickrank.config import ModelConfig
from clickrank.functions.smoothing import Smoothing
from clickrank.operators.encoding import Catalog
from clickrank.operators.revision import update_period_statistics, merge_new_items
from clickrank.operators.statistics import fit_statistics, stack_rate_tables
from clickrank.plans import refitting
from clickrank.plans.dashboard import archived_customer_report
from clickrank.plans.serving import ensure_serving_model
from clickrank.plans.training import Holdout, fit_folds
from clickrank.plans.upkeep import update_model
from clickrank.queries.training import retrain_and_promote
from clickrank.queries.upkeep import retrain_from_saved_model
from clickrank.schemas import LOG_LINES_SCHEMA
from clickrank.sources.archive import SendArchive
from clickrank.sources.commits import CommitLog
from clickrank.sources.model_store import SavedModel, save_model
from tests.comparison import assert_rows
from tests.datasets import HEADER, START_TIME, make_dataframe

# A made-up delivery: a very late send, and one to a new user of a new item.
LATE_LINES = [
    HEADER,
    f"u01,i01,1,{START_TIME}",
    "joiner,0 launch,1,2025-04-02 10:00:00",
]


def assert_same_statistics(found, expected):
    assert_rows(*[stack_rate_tables(own.rate_tables()) for own in (found, expected)])
    assert_rows(found.matrix.cells(), expected.matrix.cells())
    assert_rows(
        found.similarity.select(expected.similarity.columns), expected.similarity
    )
    assert_rows(
        found.catalog.items.select(expected.catalog.items.columns),
        expected.catalog.items,
    )


@pytest.fixture(scope="module")
def dimensions(spark, odd):
    """The users and items some time later: one more of each, and a user who has aged."""
    users, items = odd.dimensions()
    users = users.withColumn(
        "age_bucket", expr("if(user_id = 'u01', '99+', age_bucket)")
    )
    return (
        users.union(spark.sql("VALUES ('joiner', '99+')")),
        items.union(spark.sql("VALUES ('0 launch', 'Novelties', NULL)")),
    )


@pytest.fixture(scope="module")
def grown(spark, odd, dimensions, tmp_path_factory):
    """A folder with a model, and its archive after more sends have come."""
    folder = tmp_path_factory.mktemp("grown")
    archive = SendArchive(spark, f"{folder}/log")
    archive.start_from(odd.log())
    holdout = Holdout.of(archive.read(*odd.dimensions()))
    save_model(
        holdout.model_with(odd.weights()), f"{folder}/model", False, holdout.splits
    )
    late = make_dataframe(
        spark,
        LOG_LINES_SCHEMA,
        [("late.csv", *line) for line in enumerate(LATE_LINES, 1)],
    )
    archive.add_lines(odd.read("log_lines").union(late), *dimensions)
    return folder


@pytest.mark.parametrize(
    "config, updated",
    [
        (ModelConfig(), False),
        (ModelConfig(history_share=0.98, p1_share=0.97, smoothing=Smoothing(2)), False),
        (ModelConfig(), True),
    ],
    ids=["cuts on both sides of the old one", "later cuts", "from an updated model"],
)
def test_a_refit_equals_a_whole_fit_and_opens_no_early_day(
    spark, grown, dimensions, tmp_path, config, updated
):
    folder = shutil.copytree(grown, tmp_path / "store")
    archive = SendArchive(spark, f"{folder}/log")
    if updated:
        assert update_model(f"{folder}/model", archive, *dimensions)
    (expected,) = fit_folds([Holdout.of(archive.read(*dimensions), config)])

    days = sorted((folder / "log" / archive.versions[0]).glob("sends/valid=true/day=*"))
    for day in days[: len(days) * 2 // 3]:
        for file in day.glob("*.parquet"):
            file.write_bytes(b"made-up damage")
    holdout = Holdout.of(archive.read(*dimensions), config)
    fold = refitting.refit_fold(
        holdout, archive, SavedModel.latest(spark, f"{folder}/model")
    )
    assert len(days) > 10
    assert_same_statistics(fold.p1, expected.p1)
    assert_same_statistics(fold.history, expected.history)


def test_saved_counts_that_no_longer_hold_are_not_used(
    spark, odd, grown, dimensions, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(refitting, "fit_folds", lambda holdouts: ["counted again"])
    caplog.set_level("INFO", refitting.__name__)

    def reason(archive, model, *tables) -> str:
        holdout = Holdout.of(archive.read(*tables))
        saved = SavedModel.latest(spark, str(model))
        assert refitting.refit_fold(holdout, archive, saved) == "counted again"
        return caplog.messages[-1]

    (users, items), archive = dimensions, SendArchive(spark, f"{grown}/log")
    assert "users" in reason(
        archive, grown / "model", users.where("user_id != 'u01'"), items
    )
    assert "items" in reason(
        archive, grown / "model", users, items.replace("Garden", "Yard")
    )

    model = f"{tmp_path}/model"
    deliveries = SendArchive(spark, f"{tmp_path}/deliveries")
    ensure_serving_model(odd.log(), odd.weights(), model)
    deliveries.add_lines(odd.read("log_lines"), users, items)
    assert "not seen" in reason(deliveries, model, users, items)
    update_model(model, deliveries, users)
    assert "has counted" in reason(deliveries, model, users, items)


def test_withdrawing_a_few_users_sends_leaves_no_empty_entry(odd):
    log = odd.log()
    catalog = Catalog.of(odd.read("ad_items"))
    log = log.where(col("user_id").isin("u01", "u02", "u03", "monitor"))
    gone = col("user_id") != "u01"
    revised = update_period_statistics(
        fit_statistics(log, catalog), log, {"rest": -gone.cast("int")}
    )["rest"]
    assert_same_statistics(revised, fit_statistics(log.where(~gone), catalog))
    assert revised.profiles.where("size(user_tastes) > 0").count() == 1


def test_items_that_join_later_change_only_the_numbering(odd):
    items = odd.read("ad_items")
    is_early = crc32("item_id") % 3 > 0
    log = odd.log().where(is_early)
    early = items.where(is_early)
    stats = fit_statistics(replace(log, items=early), Catalog.of(early)).with_factors(3)
    grown = merge_new_items(stats, items)
    assert grown.catalog.size == items.count() > stats.catalog.size
    assert_same_statistics(grown, fit_statistics(log, Catalog.of(items)))
    assert_rows(
        *[
            own.catalog.with_ids(own.factors.items).drop("slot")
            for own in (grown, stats)
        ]
    )
    assert merge_new_items(grown, early) is grown


def test_retraining_from_the_saved_model_equals_retraining_on_the_log(spark, odd_dir):
    assert_rows(
        retrain_from_saved_model(spark, odd_dir),
        retrain_and_promote(spark, odd_dir),
        1e-6,
    )


def test_a_late_send_does_not_enter_the_history_of_a_report(spark, grown, tmp_path):
    archived_customer_report(
        f"{grown}/model", SendArchive(spark, f"{grown}/log"), str(tmp_path)
    )
    saved = SavedModel.latest(spark, f"{grown}/model")
    history = (
        CommitLog(spark, str(tmp_path))
        .latest()
        .read("history")
        .groupBy("user_id")
        .count()
    )
    known = saved.statistics.user_counts.join(saved.test.audience(), "user_id").where(
        "imps > 0"
    )
    assert_rows(history, known.select("user_id", "imps"))
    assert history.where("user_id = 'u01'").count() == 1
