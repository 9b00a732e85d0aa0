"""End-to-end batch pipeline that reads three CSV files and exports a recommendations CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickrank.config import DEFAULTS, LIST_LENGTH, ModelConfig
from clickrank.operators.literals import empty_table
from clickrank.operators.ranking import rankings_to_lists, pack_lists
from clickrank.plans.evaluation import METRICS_SCHEMA, holdout_metrics
from clickrank.plans.training import Holdout, train
from clickrank.plans.validation import validate, clean_dimensions
from clickrank.schemas import PACKED_LISTS_SCHEMA
from clickrank.sources.csv_files import RECOMMENDATIONS_CSV, read_send_log, write_export
from clickrank.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchResult:
    """The exported CSV's path, its rows as read back, and the five holdout metrics saved with it."""

    csv_path: str
    lists: DataFrame
    metrics: DataFrame


def train_recommend_export(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    config: ModelConfig = DEFAULTS,
    k: int = LIST_LENGTH,
) -> BatchResult:
    """Train on the input CSV files and export the top `k` unclicked items for each test user.

    Invalid sends are quarantined under `<output_folder>/validation`. The export and its metrics
    atomically replace the previous version once both are written. If no model can be trained,
    both are empty.
    """
    input_log = clean_dimensions(read_send_log(spark, input_folder))
    validation_result = validate(input_log, f"{output_folder}/validation")
    logger.info("Set aside %d invalid sends", validation_result.quarantine.count())

    holdout = Holdout.of(validation_result.training_log, config)
    model = train(holdout)
    if model is None:
        logger.warning("No model: p2 needs both clicked and ignored sends")
        packed_lists = empty_table(spark, PACKED_LISTS_SCHEMA)
        metrics = empty_table(spark, METRICS_SCHEMA)
    else:
        rankings = materialize(model.recommend(holdout.test.audience(), k), "rankings")
        packed_lists = pack_lists(rankings_to_lists(rankings), k=k)
        metrics = holdout_metrics(model, holdout.test, rankings, k)

    export = write_export(packed_lists, output_folder, metrics=metrics)
    csv_path = export.path(RECOMMENDATIONS_CSV.file_name)
    stored_metrics = export.read("metrics", METRICS_SCHEMA).orderBy(
        "strategy", "metric"
    )
    for metric in stored_metrics.collect():
        logger.info("%s %s: %s over %d test users", *metric)
    return BatchResult(
        csv_path, RECOMMENDATIONS_CSV.read(spark, csv_path), stored_metrics
    )
