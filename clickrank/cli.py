"""Train, serve and analyse a click recommender on Spark."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.config import DEFAULTS, LIST_LENGTH, ModelConfig
from clickrank.functions.smoothing import ZERO_CLICK_RULES, Smoothing
from clickrank.operators.log import SendLog
from clickrank.plans import (
    batch,
    dashboard,
    ingestion,
    retraining,
    serving,
    training,
    upkeep,
    validation,
)
from clickrank.queries.listing import all_queries, takes
from clickrank.session import build_session
from clickrank.sources import csv_files, log_files
from clickrank.sources.archive import SendArchive
from clickrank.sources.commits import CommitLog, ConflictingWriter
from clickrank.sources.model_store import SavedModel, load_model
from clickrank.streaming.ingestion import build_line_ingestion_job

PREVIEW_ROWS = 50
PATH_HELP = {
    "delivery": "folder with users.csv, items.csv and interactions.csv",
    "dimensions": "folder with users.csv and items.csv",
    "files": "folder of delivered CSV files of sends",
    "export": "CSV file of lists, or the output folder of `recommend`",
    "archive": "folder of the log as stored by `archive`",
    "model": "model folder",
    "output": "output folder",
}


def recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, export a list for every test user, and print the hold-out metrics."""
    result = batch.train_recommend_export(
        spark, args.delivery, args.output, _build_model_config(args), args.k
    )
    print(f"Recommendations: {result.csv_path}")
    return result.metrics


def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Part valid sends from invalid ones, and print the violations of each rule."""
    log = csv_files.read_send_log(spark, args.delivery)
    return validation.validate(log, args.output, args.strict).violations


def fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save a model, and print its weights."""
    log = (
        _read_archive_log(spark, args)
        if args.archive
        else _read_delivery_log(spark, args)
    )
    if not training.train_and_save(log, args.model, _build_model_config(args)):
        raise validation.InvalidInput(
            "the classifier's period needs clicked and ignored sends"
        )
    return load_model(spark, args.model).weights.table


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a list for every registered user from a saved model."""
    return serving.publish_recommendations(spark, args.model, args.output, args.k)


def cohorts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print an export's hit rate and lift for warm and cold users."""
    return dashboard.cohort_dashboard(_read_delivery_log(spark, args), args.export)


def customers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the profile, list, signal shares and hits of test users under a saved model."""
    saved = SavedModel.latest(spark, args.model, args.user)
    view = dashboard.customer_view(saved.model, saved.test, k=args.k)
    return _write_and_read_back(view, args.output, "customers")


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the lists, ranked test clicks and histories of test users under a saved model."""
    if args.archive:
        store = SendArchive(spark, args.archive)
        return dashboard.archived_customer_report(
            args.model, store, args.output, args.user, args.k
        )
    log = _read_delivery_log(spark, args)
    return dashboard.customer_report(args.model, log, args.output, args.user, args.k)


def preferences(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the categories and prices that a saved model assumes cold test users to prefer."""
    panels = dashboard.cold_user_preferences(spark, args.model, args.user)
    return _write_and_read_back(panels, args.output, "preferences")


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store every term behind the chosen users' lists, from a saved model alone."""
    terms = dashboard.explain_users(spark, args.model, args.user, args.k)
    return _write_and_read_back(terms, args.output, "terms")


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain with new files, and publish that model or the saved one's weights, whichever wins."""
    log = _read_delivery_log(spark, args)
    lines = log_files.read_log_lines(spark, args.files)
    serving = load_model(spark, args.model).weights
    return retraining.retrain_and_promote(
        log, lines, serving, args.output, _build_model_config(args)
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the log by day once, add any files not seen before, and print the sends per day."""
    store = SendArchive(spark, args.archive)
    if not store.versions:
        store.start_from(_read_delivery_log(spark, args))
    if args.files:
        log = _read_archive_log(spark, args)
        store.add_lines(
            log_files.read_log_lines(spark, args.files), log.users, log.items
        )
    sizes = _read_archive_log(spark, args).days.sizes.orderBy("day", ascending=False)
    return sizes.selectExpr("date_from_unix_date(day) AS send_date", "count AS sends")


def lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the chosen users' sends in an archive, under the split of the model trained on it."""
    sends = dashboard.customer_sends(
        args.model, SendArchive(spark, args.archive), args.user
    )
    return _write_and_read_back(sends, args.output, "sends")


def monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Judge a saved model day by day on the archive's sends that it has not seen."""
    daily = upkeep.monitor_model(
        args.model, SendArchive(spark, args.archive), args.output, args.k
    )
    return daily.orderBy("send_date", "segment", ascending=False)


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fold new sends and items into a saved model, keeping its weights; print its global rate."""
    log = _read_archive_log(spark, args)
    upkeep.update_model(
        args.model, SendArchive(spark, args.archive), log.users, log.items
    )
    return load_model(spark, args.model).stats.rate_tables()["global"]


def promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain on an archive, and replace the saved model's weights if the new ones recall more."""
    store = SendArchive(spark, args.archive)
    log = _read_archive_log(spark, args)
    return retraining.promote_from_archive(
        store, log.users, log.items, args.model, _build_model_config(args)
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the files not seen before into a log table, and print an account of each file."""
    lines = log_files.read_log_lines(spark, args.files)
    users, items = csv_files.read_dimensions(spark, args.dimensions)
    return ingestion.ingest_lines(lines, users, items, args.output).accounts()


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load files into a log table as a stream, and print the sends per day."""
    users, items = csv_files.read_dimensions(spark, args.dimensions)
    job = build_line_ingestion_job(users, items, args.output).after(
        log_files.number_lines
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(
        log_files.stream_log_files(spark, args.files), **trigger
    ).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    run = all_queries()[args.name]
    given = {"store": args.store, "user_ids": args.user}
    options = {name: value for name, value in given.items() if value}
    if unknown := [name for name in options if not takes(run, name)]:
        raise validation.InvalidInput(f"{args.name} takes no {' or '.join(unknown)}")
    result = run(spark, args.tables, **options)
    return (
        _write_and_read_back(result, args.output, args.name) if args.output else result
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickrank", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, options: Sequence[argparse.ArgumentParser] = ()
    ):
        sub = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            parents=list(options),
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path, help=PATH_HELP[path])
        return sub

    length = argparse.ArgumentParser(add_help=False)
    length.add_argument("-k", type=int, default=LIST_LENGTH, help="items per list")
    users = argparse.ArgumentParser(add_help=False)
    users.add_argument(
        "--user", action="append", help="only this user; may be repeated"
    )
    archived = argparse.ArgumentParser(add_help=False)
    archived.add_argument(
        "--archive", help="read the sends from this archive, not the delivery"
    )
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument(
        "--beta", type=float, default=DEFAULTS.smoothing.beta, help="smoothing"
    )
    model.add_argument(
        "--zero-click",
        choices=ZERO_CLICK_RULES,
        default=DEFAULTS.smoothing.zero_click,
        help="rate of a group without clicks",
    )
    model.add_argument(
        "--svd-rank", type=int, default=DEFAULTS.svd_rank, help="latent factors"
    )
    model.add_argument(
        "--c", type=float, default=DEFAULTS.c, help="inverse regularisation"
    )

    command(recommend, "delivery", "output", options=[model, length])
    command(validate, "delivery", "output").add_argument(
        "--strict", action="store_true", help="fail on any invalid row or bad key"
    )
    command(fit, "delivery", "model", options=[model, archived])
    command(publish, "model", "output", options=[length])
    command(cohorts, "delivery", "export")
    command(customers, "model", "output", options=[length, users])
    command(report, "delivery", "model", "output", options=[length, users, archived])
    command(preferences, "model", "output", options=[users])
    command(explain, "model", "output", options=[length]).add_argument(
        "user", nargs="+"
    )
    command(retrain, "delivery", "files", "model", "output", options=[model])
    command(archive, "delivery", "archive").add_argument(
        "--files", help=PATH_HELP["files"]
    )
    command(lookup, "archive", "model", "output").add_argument("user", nargs="+")
    command(monitor, "archive", "model", "output", options=[length])
    command(update, "delivery", "archive", "model")
    command(promote, "delivery", "archive", "model", options=[model])
    command(ingest, "files", "dimensions", "output")
    command(watch, "files", "dimensions", "output").add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    _add_query_arguments(command(query))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print the start of its result. Returns the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clickrank").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (validation.InvalidInput, ConflictingWriter, FileNotFoundError) as problem:
        print(f"error: {problem}", file=sys.stderr)
        return 1
    result.show(PREVIEW_ROWS, truncate=False)
    return 0


def _add_query_arguments(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("tables", help="folder of Parquet tables")
    parser.add_argument("--output", help="folder to write the whole result to")
    parser.add_argument(
        "--store", help="for queries marked *: folder to keep their state in"
    )
    parser.add_argument(
        "--user", action="append", help="for reports on users: only this one"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}{'*' if takes(run, 'store') else ''}: {run.__doc__}"
        for name, run in queries.items()
    )


def _write_and_read_back(rows: DataFrame, folder: str, table: str) -> DataFrame:
    with CommitLog(rows.sparkSession, folder).commit(replace=True) as commit:
        commit.write({table: rows})
    print(f"Stored in {commit.path(table)}")
    return commit.read(table)


def _build_model_config(args: argparse.Namespace) -> ModelConfig:
    smoothing = Smoothing(args.beta, args.zero_click)
    return ModelConfig(smoothing=smoothing, svd_rank=args.svd_rank, c=args.c)


def _read_delivery_log(spark: SparkSession, args: argparse.Namespace) -> SendLog:
    return validation.clean_dimensions(csv_files.read_send_log(spark, args.delivery))


def _read_archive_log(spark: SparkSession, args: argparse.Namespace) -> SendLog:
    dimensions = csv_files.read_dimensions(spark, args.delivery)
    return validation.clean_dimensions(
        SendArchive(spark, args.archive).read(*dimensions)
    )
