"""Jobs that maintain and monitor a saved model as new data is appended to the log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.diagnostics import DAILY_QUALITY_SCHEMA
from clickrank.operators.literals import empty_table
from clickrank.operators.reports import lists_with_features
from clickrank.operators.statistics import stack_rate_tables
from clickrank.plans import dashboard, upkeep
from clickrank.plans.refitting import refit_fold
from clickrank.plans.retraining import promote_from_archive
from clickrank.plans.serving import ensure_serving_model, publish_recommendations
from clickrank.plans.training import Holdout, ensure_trained_model
from clickrank.schemas import NUMERIC_FEATURES, SENDS_SCHEMA
from clickrank.sources.archive import SendArchive
from clickrank.sources.model_store import SavedModel, has_model, load_model, save_model
from clickrank.sources.scratch import create_scratch_folder
from clickrank.sources.tables import TableReader

# Schemas for the empty results returned when no model can be trained.
CUSTOMER_SENDS = f"{SENDS_SCHEMA}, category string, price_bucket string, split string, segment string, model_rank int"
DESCRIBED_LISTS = "user_id string, rank int, item_id string, prob double, " + ", ".join(
    f"{name} {'bigint' if name.endswith('_imps') else 'double'}"
    for name in NUMERIC_FEATURES
)


def lookup_customer_sends(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    user_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the requested users' historical and new sends, with model ranks for clicked items.

    Sends are labelled using the split saved with the model.
    """
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "lookup")
    archive = SendArchive(spark, f"{store_dir}/log")
    model_dir = f"{store_dir}/model"
    archive.start_from(tables.log())
    initial_log = archive.read(*tables.dimensions(), until=archive.versions[0])
    if not ensure_trained_model(initial_log, model_dir):
        return empty_table(spark, CUSTOMER_SENDS)
    archive.add_lines(tables.read("log_lines"), *tables.dimensions())
    requested_users = tables.read("user_requests") if user_ids is None else user_ids
    return dashboard.customer_sends(model_dir, archive, requested_users)


def update_saved_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the saved model with the test split and new log files; return each user's top 10."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "update")
    archive = SendArchive(spark, f"{store_dir}/deliveries")
    model_dir = f"{store_dir}/model"
    users, items = tables.dimensions()
    if not ensure_trained_model(tables.log(), model_dir):
        return empty_table(spark, DESCRIBED_LISTS)
    upkeep.update_model(model_dir, archive, users, items)
    archive.add_lines(tables.read("log_lines"), users, items)
    upkeep.update_model(model_dir, archive, users, items)
    updated_model = load_model(spark, model_dir)
    return lists_with_features(updated_model, updated_model.users)


def update_serving_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the saved serving model with new log files and publish its recommendations."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "serving")
    archive = SendArchive(spark, f"{store_dir}/deliveries")
    model_dir = f"{store_dir}/model"
    users, items = tables.dimensions()
    ensure_serving_model(tables.log(), tables.weights(), model_dir)
    archive.add_lines(tables.read("log_lines"), users, items)
    upkeep.update_model(model_dir, archive, users, items)
    return publish_recommendations(spark, model_dir, f"{store_dir}/lists")


def refit_grown_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally refit the history CTRs from saved statistics and the latest day partitions."""
    tables = TableReader(spark, data_dir)
    archive, model_dir = _prepare_archive_and_model(
        tables, store or create_scratch_folder(spark, "refit")
    )
    holdout = Holdout.of(archive.read(*tables.dimensions()))
    fold = refit_fold(holdout, archive, SavedModel.latest(spark, model_dir))
    return stack_rate_tables(fold.history.rate_tables())


def retrain_from_saved_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Retrain on the updated log without scanning older partitions; publish the better weights."""
    tables = TableReader(spark, data_dir)
    archive, model_dir = _prepare_archive_and_model(
        tables, store or create_scratch_folder(spark, "retraining")
    )
    return promote_from_archive(archive, *tables.dimensions(), model_dir)


def monitor_deployed_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Report the saved model's daily quality metrics on new log files, for warm and cold users."""
    tables = TableReader(spark, data_dir)
    store_dir = store or create_scratch_folder(spark, "monitor")
    archive = SendArchive(spark, f"{store_dir}/deliveries")
    model_dir = f"{store_dir}/model"
    if not ensure_trained_model(tables.log(), model_dir):
        return empty_table(spark, DAILY_QUALITY_SCHEMA)
    archive.add_lines(tables.read("log_lines"), *tables.dimensions())
    return upkeep.monitor_model(model_dir, archive, f"{store_dir}/quality")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's distribution drift between training and scoring."""
    return upkeep.feature_drift(Holdout.of(TableReader(spark, data_dir).log()))


def _prepare_archive_and_model(
    tables: TableReader, store_dir: str
) -> tuple[SendArchive, str]:
    """Archive the log, save a serving model if none exists, then append the new log files.

    Returns the archive and the model directory.
    """
    archive = SendArchive(tables.spark, f"{store_dir}/log")
    model_dir = f"{store_dir}/model"
    archive.start_from(tables.log())
    if not has_model(tables.spark, model_dir):
        holdout = Holdout.of(archive.read(*tables.dimensions()))
        save_model(
            holdout.model_with(tables.weights()),
            model_dir,
            flat=False,
            splits=holdout.splits,
        )
    archive.add_lines(tables.read("log_lines"), *tables.dimensions())
    return archive, model_dir
