"""Score document quality with an ordinal regression model trained on rated documents.

All grades share one weight per hashed text feature and differ only in their threshold, so the
probabilities P(grade >= g) are always monotonic in g.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, size, struct

from clickrank.llm.frames import bounded_sample, broadcast, with_fields
from clickrank.llm.kernels.arrays import as_lists, slices_by_text_bytes
from clickrank.llm.kernels.ordinal import (
    Features,
    OrdinalModel,
    fit_ordinal,
    text_features,
)

PREDICTION_SCHEMA = (
    "struct<expected_grade: double, tail_probability: double, keep: boolean>"
)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
    penalty: float = 0.1,
) -> OrdinalModel | None:
    """Fit a quality model on `ratings` (doc_id, grade), where higher integer grades are better.

    Training samples at most `max_examples` rated documents and `max_bytes` of text. Ratings with
    nulls or no matching document are ignored, as are texts with no words. If a document has
    multiple ratings, the highest is used. Returns None if there are no training examples.
    """
    ratings = ratings.select("doc_id", col("grade").cast("long")).dropna()
    rated_docs = docs.select("doc_id", "text").join(
        ratings.groupBy("doc_id").agg(F.max("grade").alias("grade")), "doc_id"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_text_bytes(batch["text"]):
                offsets, columns, values = text_features(batch["text"][chunk])
                feature_arrays = {
                    "columns": as_lists(offsets, columns),
                    "values": as_lists(offsets, values),
                }
                yield pa.record_batch(
                    {n: batch[n][chunk] for n in ("draw", "grade")} | feature_arrays
                )

    examples = (
        bounded_sample(rated_docs, "doc_id", "text", max_examples, max_bytes)
        .mapInArrow(
            extract_features,
            "draw long, grade long, columns array<int>, values array<float>",
        )
        .where(size("columns") > 0)
        .toArrow()
        .sort_by("draw")
    )
    if not len(examples):
        return None
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    features = Features(
        *(a.to_numpy() for a in (columns.offsets, columns.values, values.values))
    )
    return fit_ordinal(features, examples["grade"].to_numpy(), penalty)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `keep` columns.

    `keep` is true when the tail probability is at least `min_probability`. Texts are scored in
    full, and those with no words get the lowest grade. If `model` is None, both numeric columns
    are null and `keep` is true for every row.
    """
    return with_fields(docs, _predict_quality(docs, model, min_grade, min_probability))


def drop_low_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that `grade_documents` flags as `keep`, without adding columns."""
    return docs.where(_predict_quality(docs, model, min_grade, min_probability)["keep"])


def _predict_quality(
    docs: DataFrame, model: OrdinalModel | None, min_grade: int, min_probability: float
) -> Column:
    if model is None:
        return struct(lit(None), lit(None), lit(True)).cast(PREDICTION_SCHEMA)
    # Safe to broadcast: the model has a fixed number of weights, 2 MB in total.
    broadcast_model = broadcast(docs.sparkSession, model)

    @arrow_udf(PREDICTION_SCHEMA)
    def predict_grades(texts: pa.Array) -> pa.Array:
        fitted_model = broadcast_model.value
        tail_probs = np.concatenate(
            [
                fitted_model.tails(text_features(texts[chunk]))
                for chunk in slices_by_text_bytes(texts)
            ]
        )
        expected_grade = (tail_probs * np.diff(fitted_model.grades, prepend=0)).sum(
            axis=1
        )
        min_grade_prob = tail_probs[:, fitted_model.grades >= min_grade].max(
            axis=1, initial=0
        )
        predictions = {
            "expected_grade": expected_grade,
            "tail_probability": min_grade_prob,
        }
        return pa.record_batch(
            predictions | {"keep": min_grade_prob >= min_probability}
        ).to_struct_array()

    return predict_grades("text")
