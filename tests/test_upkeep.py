"""Test saved-model maintenance jobs on incremental data against a dense brute-force reference."""

import re
import shutil
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import coalesce, col, expr, hour, lit, to_date

from clickrank.config import Limit
from clickrank.operators.drift import compare_distributions
from clickrank.operators.encoding import Catalog
from clickrank.operators.lines import well_formed_sends
from clickrank.operators.log import SendLog
from clickrank.operators.revision import merge_new_sends
from clickrank.operators.statistics import fit_statistics, stack_rate_tables
from clickrank.plans import dashboard
from clickrank.plans import upkeep as plans
from clickrank.plans.training import ensure_trained_model
from clickrank.queries import upkeep
from clickrank.schemas import NUMERIC_FEATURES
from clickrank.sources.archive import SendArchive
from clickrank.sources.commits import CommitLog
from clickrank.sources.model_store import NoSavedSplitError, SavedModel
from tests import brute_force as slow
from tests.comparison import assert_rows, rows_of
from tests.datasets import START_TIME, make_dataframe, write_tables

TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def data(odd_dir):
    return slow.DenseData(odd_dir)


@pytest.fixture(scope="module")
def weights(data):
    return slow.fit_logistic(data.inputs(data.p1), data.p2)


@pytest.fixture(scope="module")
def logits(data, weights):
    return slow.compute_logits(data.inputs(data.history), weights)


@pytest.fixture(scope="module")
def delivered(odd, data):
    """Return the valid incoming sends as (user index, item index, label, timestamp) tuples."""
    sends = SendLog(well_formed_sends(odd.read("log_lines")), *odd.dimensions()).valid()
    return [
        (data.user_at[user], data.item_at[item], *rest)
        for user, item, *rest in rows_of(sends)
    ]


@pytest.fixture(scope="module")
def trained(odd, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("trained")
    assert ensure_trained_model(odd.log(), str(model_dir))
    return model_dir


@pytest.fixture
def store(trained, tmp_path):
    """Return a per-test directory containing a copy of the trained model."""
    shutil.copytree(trained, tmp_path / "store" / "model")
    return str(tmp_path / "store")


@pytest.fixture(scope="module")
def logless_dir(odd_rows, tmp_path_factory):
    """Write the tables with a corrupt interactions log, so any job that reads the log fails."""
    data_dir = tmp_path_factory.mktemp("logless")
    write_tables(data_dir, odd_rows)
    for file in (data_dir / "interactions.parquet").iterdir():
        file.write_bytes(b"made-up damage")
    return str(data_dir)


def test_lookup_preserves_saved_splits_and_labels_appended_sends_as_new(
    spark,
    odd_rows,
    odd_dir,
    logless_dir,
    data,
    logits,
    delivered,
    tmp_path,
    monkeypatch,
):
    split_names = (
        ["p1"] * len(data.p1) + ["p2"] * len(data.p2) + ["test"] * len(data.test)
    )
    sends = [
        (*send, ts, name)
        for send, ts, name in zip(data.sends.tolist(), data.times, split_names)
    ]
    history_clicks = data.clicks(data.history)
    expected = []
    for user, item, clicked, ts, split in sends + [
        (*send, "new") for send in delivered
    ]:
        ranking = [
            n
            for n in np.argsort(-logits[user].round(9), kind="stable")
            if not history_clicks[user, n]
        ]
        is_ranked = clicked and split in ("test", "new") and item in ranking
        send = data.user_ids[user], data.item_ids[item], clicked, ts
        segment = "warm" if user in data.history[:, 0] else "cold"
        rank = ranking.index(item) + 1 if is_ranked else None
        expected.append(
            (*send, data.categories[item], data.prices[item], split, segment, rank)
        )

    requested_users = {user for _, user, _ in odd_rows["user_requests"]}
    result = upkeep.lookup_customer_sends(spark, odd_dir, str(tmp_path))
    assert_rows(result, [row for row in expected if row[0] in requested_users])

    monkeypatch.delattr("clickrank.operators.splits.rolling_splits")
    user_ids = ["ignorer", "u01", "u01", "U07"]
    result = upkeep.lookup_customer_sends(spark, logless_dir, str(tmp_path), user_ids)
    assert_rows(result, [row for row in expected if row[0] in user_ids])


def test_single_user_report_pushes_down_filters_and_ignores_appended_sends(
    spark, odd, data, store, monkeypatch, override
):
    override("spark.sql.maxMetadataStringLength", 10_000)
    appended_df = odd.log().rows.withColumn("ts", expr("ts + INTERVAL 1 YEAR"))
    combined_df = odd.log().rows.union(appended_df)
    plan_lines = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plan_lines.extend(
            writer._df._jdf.queryExecution().sparkPlan().toString().splitlines()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    log = SendLog(combined_df, *odd.dimensions())
    dashboard.customer_report(f"{store}/model", log, f"{store}/report", ["monitor"])
    for table in "interactions.parquet", "profiles", "test_sends":
        scans = [line for line in plan_lines if f"/{table}]" in line]
        assert scans and all(
            re.search(r"PushedFilters: .*user_id,monitor", scan) for scan in scans
        )
    report = CommitLog(spark, f"{store}/report").latest()
    user = data.user_at["monitor"]
    row_counts = [report.read(table).count() for table in ("history", "test_clicks")]
    assert row_counts == [
        (data.history[:, 0] == user).sum(),
        data.clicks(data.test)[user].sum(),
    ]


@pytest.mark.parametrize("table", ["profiles", "test_sends"])
def test_saved_tables_are_sorted_by_user_id(trained, table):
    files = sorted(trained.glob(f"*/{table}/*.parquet"))
    user_ids = [
        user for file in files for user in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert user_ids and user_ids == sorted(user_ids)


def test_incremental_update_matches_full_recompute_without_reading_the_log(
    spark, odd, logless_dir, data, weights, delivered, store, stopped_before_commit
):
    archive, (users, items) = (
        SendArchive(spark, f"{store}/deliveries"),
        odd.dimensions(),
    )
    archive.add_lines(
        odd.read("log_lines").where("file_name = 'tuesday.csv'"), users, items
    )
    with stopped_before_commit():
        plans.update_model(f"{store}/model", archive, users)
    assert SavedModel.latest(spark, f"{store}/model").test.rows.count() == len(
        data.test
    )

    history = np.vstack([data.sends, [send[:3] for send in delivered]])
    inputs = data.inputs(history)
    all_users = np.arange(len(data.user_ids))[:, None]
    scores = slow.compute_logits(inputs, weights)
    expected = []
    for user, recommended in slow.rank_catalog_items(
        scores, data.clicks(history), all_users
    ).items():
        for rank, item in enumerate(recommended, start=1):
            dtypes = {
                name: int if name.endswith("_imps") else float
                for name in NUMERIC_FEATURES
            }
            values = [dtype(inputs[name][user, item]) for name, dtype in dtypes.items()]
            entry = (
                data.user_ids[user],
                rank,
                data.item_ids[item],
                slow.sigmoid(scores[user, item]),
            )
            expected.append((*entry, *values))
    assert_rows(
        upkeep.update_saved_model(spark, logless_dir, store), expected, TOLERANCE
    )

    archive.add_lines(odd.read("log_lines"), users, items)
    assert not plans.update_model(f"{store}/model", archive, users)
    assert archive.rejected().count() == 10
    with pytest.raises(NoSavedSplitError):
        dashboard.cold_user_preferences(spark, f"{store}/model")


def test_merged_statistics_match_full_fit_with_new_users_and_tiled_catalog(
    odd, override
):
    override(Limit.DENSE_CELLS, 20 * 20)
    log = odd.log()
    catalog = Catalog.of(odd.read("ad_items"))
    is_existing_user = ~col("user_id").startswith("u0")
    in_first_batch = coalesce(is_existing_user & (hour("ts") < 9), lit(False))
    stats = fit_statistics(
        replace(log.where(in_first_batch), users=log.users.where(is_existing_user)),
        catalog,
    )
    merged = merge_new_sends(stats, log.where(~in_first_batch))
    expected = fit_statistics(log, catalog)
    assert_rows(
        *[stack_rate_tables(result.rate_tables()) for result in (merged, expected)]
    )
    assert_rows(merged.similarity, expected.similarity)
    assert_rows(merged.matrix.cells(), expected.matrix.cells())


def test_late_arriving_sends_recompute_only_affected_days(
    spark, odd, logless_dir, data, logits, delivered, store, monkeypatch
):
    groups, expected = defaultdict(list), []
    for *send, ts in delivered:
        groups[ts.date(), "warm" if send[0] in data.history[:, 0] else "cold"].append(
            send
        )
    for group, sends in groups.items():
        sends = np.array(sends)
        rankings = slow.rank_catalog_items(logits, data.clicks(data.history), sends)
        scores = slow.at(logits, sends)
        labels = sends[:, 2]
        auc = slow.auc(scores, labels) if len(set(labels)) == 2 else None
        counts = len(rankings), len(sends), labels.sum()
        metrics = slow.sigmoid(scores).mean(), *slow.mean_metrics(rankings, sends), auc
        expected.append((*group, *counts, *metrics))

    archive = SendArchive(spark, f"{store}/deliveries")
    lines = odd.read("log_lines")
    archive.add_lines(lines.where("file_name != 'headless.csv'"), *odd.dimensions())
    plans.monitor_model(f"{store}/model", archive, f"{store}/quality")
    evaluated_day_counts = []
    original_daily_quality = plans.daily_quality

    def spy_daily_quality(model, log, k):
        evaluated_day_counts.append(log.rows.select(to_date("ts")).distinct().count())
        return original_daily_quality(model, log, k)

    monkeypatch.setattr(plans, "daily_quality", spy_daily_quality)
    for _ in range(2):
        assert_rows(
            upkeep.monitor_deployed_model(spark, logless_dir, store),
            expected,
            TOLERANCE,
        )
    assert evaluated_day_counts in ([1], [2])

    plans.update_model(f"{store}/model", archive, odd.read("ad_users"))
    assert plans.monitor_model(f"{store}/model", archive, f"{store}/quality").isEmpty()


def test_feature_drift_across_multiple_range_partitions(spark, odd_dir, data, override):
    override("spark.sql.adaptive.coalescePartitions.enabled", "false")
    p1_inputs = data.inputs(data.p1)
    history_inputs = data.inputs(data.history)
    expected = []
    for name in NUMERIC_FEATURES:
        train = slow.at(p1_inputs[name], data.p2)
        test = slow.at(history_inputs[name], data.test)
        # Repeat both samples to a common length so that sorting aligns their quantiles.
        quantile_diffs = np.sort(np.repeat(train, len(test))) - np.sort(
            np.repeat(test, len(train))
        )
        moments = (train.mean(), test.mean(), train.std(), test.std())
        distance = abs(quantile_diffs).mean()
        expected.append(
            (name, len(train), len(test), *moments, distance, distance / train.std())
        )
    assert_rows(upkeep.feature_drift_report(spark, odd_dir), expected, TOLERANCE)


def test_drift_is_zero_for_equal_distributions_and_null_for_constant_training_features(
    spark,
):
    schema = "imps bigint, same double, constant bigint"
    train = make_dataframe(spark, schema, [(1, 0.1, 5), (2, 0.7, 5)])
    test = make_dataframe(spark, schema, [(3, 0.1, 2), (3, 0.7, 5), (3, 0.7, 8)])
    result = compare_distributions(train, test, ["same", "constant"])
    distances = rows_of(result.select("feature", "distance", "drift"))
    assert distances == [("constant", pytest.approx(2), None), ("same", 0, 0)]


@pytest.mark.parametrize(
    "query",
    [
        upkeep.lookup_customer_sends,
        upkeep.update_saved_model,
        upkeep.monitor_deployed_model,
        upkeep.feature_drift_report,
    ],
)
def test_queries_return_no_rows_when_history_is_empty(spark, odd_rows, tmp_path, query):
    data_dir = write_tables(
        tmp_path, odd_rows | {"interactions": [("7", "2", 1, START_TIME)]}
    )
    assert query(spark, data_dir).isEmpty()
