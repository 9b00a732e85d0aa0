"""Dashboard tables for cohort performance and per-customer explanations."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clickrank.config import DEFAULTS, LIST_LENGTH, ModelConfig
from clickrank.operators import cohorts, reports
from clickrank.operators.attribution import NEUTRAL_SHARES, logit_terms, signal_shares
from clickrank.operators.joins import lookup
from clickrank.operators.literals import empty_table
from clickrank.operators.log import SendLog
from clickrank.operators.ranking import rankings_to_lists, unpack_lists
from clickrank.operators.scoring import ClickModel
from clickrank.operators.splits import split_by_time
from clickrank.plans.training import Holdout, train
from clickrank.schemas import ITEM_ATTRIBUTES, PAIR_KEYS, SEND_COLUMNS
from clickrank.sources.archive import SendArchive, ArchiveMismatchError
from clickrank.sources.commits import CommitLog
from clickrank.sources.csv_files import read_export
from clickrank.sources.model_store import SavedModel
from clickrank.sources.scratch import materialize

# A list of user IDs or a DataFrame with a user_id column. Unknown and duplicate IDs are ignored.
UserSelection = Sequence[str] | DataFrame


def cohort_dashboard(
    log: SendLog,
    export_path: str,
    config: ModelConfig = DEFAULTS,
    baselines: Mapping[str, float] = cohorts.LIFT_BASELINES,
) -> DataFrame:
    """Compute hit rate and lift for warm and cold test users from the CSV at `export_path`."""
    recommendations = unpack_lists(read_export(log.spark, export_path))
    splits = split_by_time(log, config)
    user_cohorts = cohorts.assign_cohorts(
        recommendations, splits.history.counts("user_id"), splits.test
    )
    return cohorts.hit_rates(user_cohorts, baselines)


def live_hit_rates(
    model: ClickModel,
    test_log: SendLog,
    k: int = LIST_LENGTH,
    baselines: Mapping[str, float] = cohorts.LIFT_BASELINES,
) -> DataFrame:
    """Compute the `cohort_dashboard` metrics directly from a model, without an export."""
    recommendations = rankings_to_lists(
        model.recommend(test_log.clicks().audience(), k)
    )
    user_cohorts = cohorts.assign_cohorts(
        recommendations, model.stats.user_counts, test_log
    )
    return cohorts.hit_rates(user_cohorts, baselines)


def customer_view(
    model: ClickModel,
    test_log: SendLog,
    user_ids: Sequence[str] | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each test user's profile, current recommendations, signal shares and matches.

    If `user_ids` is given, only those users are included.
    """
    return reports.user_drilldown(model, test_log.of_users(user_ids), k)


def customer_report(
    model_folder: str,
    log: SendLog,
    output_folder: str,
    user_ids: Sequence[str] | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Build the customer report for the given test users (default: all) from a saved model.

    The saved model and split boundaries are reused as is. The log is read only for user history.
    If `user_ids` is given, it is scanned once with the user filter pushed down.

    The `lists`, `test_clicks` and `history` tables in `output_folder` are replaced in one commit.
    Returns one row per user and item that was recommended or clicked in the test period.
    """
    spark = log.spark
    saved_model = SavedModel.latest(log.spark, model_folder, user_ids)
    model = saved_model.model
    test_log = saved_model.test
    user_log = log if user_ids is None else log.of_users(user_ids).stored()
    report_users = materialize(test_log.audience(), "audience")
    history = replace(
        saved_model.splits(user_log).history, users=report_users, validated=False
    )
    tables = {
        "lists": reports.recommendation_report(model, test_log, k),
        "test_clicks": reports.ranked_clicks(model, test_log),
        "history": reports.user_history(history),
    }
    with CommitLog(spark, output_folder).commit(replace=True) as commit:
        commit.write(tables)
    return reports.lists_with_clicks(commit.read("lists"), commit.read("test_clicks"))


def archived_customer_report(
    model_folder: str,
    archive: SendArchive,
    output_folder: str,
    user_ids: Sequence[str] | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Run `customer_report` on the archive as of training, excluding late-arriving sends."""
    saved_model = SavedModel.latest(archive.spark, model_folder, user_ids)
    log = archive.read(
        saved_model.users,
        saved_model.items,
        until=_get_trained_log_version(saved_model),
    )
    return customer_report(model_folder, log, output_folder, user_ids, k)


def customer_sends(
    model_folder: str, archive: SendArchive, users: UserSelection
) -> DataFrame:
    """Return the selected users' valid sends from the archive the saved model was trained on.

    Each row includes the item attributes, the user's `segment` and its `split` at training time.
    Sends ingested later get the split "new", regardless of timestamp. Clicks in "test" or "new"
    also get the item's `model_rank` for that user, unless the user had already clicked the item.
    """
    saved_model, selected_users = _load_model_for_users(
        archive.spark, model_folder, users
    )
    version = _get_trained_log_version(saved_model)
    segments = saved_model.statistics.profiles.select(
        "user_id", cohorts.segment(col("user_imps"))
    )
    dimensions = (
        materialize(segments.join(selected_users, "user_id", "left_semi"), "chosen"),
        saved_model.items,
    )

    snapshot_df = (
        saved_model.splits(archive.read(*dimensions, until=version)).labelled().rows
    )
    new_df = archive.read(*dimensions, since=version).rows.withColumn(
        "split", lit("new")
    )
    log = SendLog(
        snapshot_df.unionByName(new_df), *dimensions, validated=True
    ).of_users(saved_model.user_ids)
    sends = materialize(log.valid(*ITEM_ATTRIBUTES, "segment"), "sends")

    is_unseen_click = (col("clicked") == 1) & col("split").isin("test", "new")
    ranks = materialize(
        saved_model.model.catalog_rank(sends.where(is_unseen_click)), "ranks"
    )
    model_rank = when(is_unseen_click, col("model_rank")).alias("model_rank")
    ranked_df = lookup(sends, ranks, PAIR_KEYS, "left")
    return ranked_df.select(
        *SEND_COLUMNS, *ITEM_ATTRIBUTES, "split", "segment", model_rank
    )


def explain_users(
    spark: SparkSession, model_folder: str, users: UserSelection, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the logit terms for each selected user's top `k` items, using only a saved model."""
    saved_model, selected_users = _load_model_for_users(spark, model_folder, users)
    return logit_terms(
        saved_model.model, saved_model.model.recommend_with_profiles(selected_users, k)
    )


def cold_user_preferences(
    spark: SparkSession, model_folder: str, user_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return preferences for the given cold test users (default: all) from saved statistics."""
    saved_model = SavedModel.latest(spark, model_folder, user_ids)
    return reports.cold_preferences(saved_model.statistics, saved_model.test)


def train_and_explain(holdout: Holdout, k: int = LIST_LENGTH) -> DataFrame:
    """Train a model and return each test user's segment and signal shares.

    Returns an empty DataFrame if no model can be trained.
    """
    model = train(holdout)
    if model is None:
        shares_ddl = ", ".join(f"{name} int" for name in NEUTRAL_SHARES)
        return empty_table(
            holdout.test.spark, f"user_id string, segment string, {shares_ddl}"
        )
    rankings = model.recommend_with_profiles(holdout.test.audience(), k)
    segmented_df = rankings.withColumn("segment", cohorts.segment(col("user_imps")))
    return signal_shares(model, segmented_df, keep=["segment"])


def _get_trained_log_version(saved_model: SavedModel) -> str:
    if not saved_model.log_version:
        raise ArchiveMismatchError(
            f"The model in {saved_model.commit.root} was not trained on an archive"
        )
    return saved_model.log_version


def _load_model_for_users(
    spark: SparkSession, model_folder: str, users: UserSelection
) -> tuple[SavedModel, DataFrame]:
    """Return the saved model (filtered to `users` if given as a list) and the distinct user IDs."""
    if isinstance(users, DataFrame):
        return (
            SavedModel.latest(spark, model_folder),
            users.select("user_id").distinct(),
        )
    saved_model = SavedModel.latest(spark, model_folder, users)
    return saved_model, saved_model.model.users
