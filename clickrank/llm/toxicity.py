"""Detect toxic passages and score documents by how unlikely those passages are in clean text.

Token log-odds are estimated from labelled documents, with a Dirichlet prior that shrinks rare
tokens towards zero. Each word adds its log-odds, minus a margin, to a running sum. The sum
decreases in ordinary text, and faster on words typical of clean text. Toxic passages are its
maximal-scoring segments, so a short toxic span is not diluted by a long document. An extreme-value
distribution for clean texts converts segment scores to p-values and a document-level probability.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    first,
    lit,
    log1p,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
    zip_with,
)

from clickrank.llm.frames import bounded_sample, broadcast, digest, store, with_fields
from clickrank.llm.kernels.arrays import KeySet, slices_by_text_bytes
from clickrank.llm.kernels.segments import (
    MARGIN,
    Calibration,
    Lexicon,
    calibrate,
    distinct_tokens,
)

# Calibration requires out-of-fold scores. View `v` is the training subset that excludes fold
# `v`; the last view includes every fold and produces the final lexicon.
FOLDS = 4
VIEWS = range(FOLDS + 1)
# Prior strength, as a pseudo-count of documents.
PRIOR_DOCUMENTS = 2.0
PASSAGES_SCHEMA = (
    "array<struct<start_word: int, end_word: int, log_odds: double, p_value: double>>"
)


class ToxicityModel(NamedTuple):
    """Fitted lexicon and calibration used by `score_toxicity`."""

    lexicon: Lexicon
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 64 << 20,
    max_tokens: int = 1 << 22,
) -> ToxicityModel:
    """Fit a toxicity model on `labels` (doc_id, toxic as 0 or 1), using text as the only input.

    Training samples at most `max_examples` labelled documents and `max_bytes` of text. Labels with
    other values or no matching document are ignored. Identical texts are deduplicated and treated
    as toxic if any of their labels is toxic. With no training examples, every text scores 0.

    The sample's full vocabulary is broadcast, at 28 bytes per token. If it exceeds `max_tokens`,
    this raises ValueError rather than truncating it.
    """
    labels = labels.where(col("toxic").cast("int").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("boolean").alias("toxic"))
    labelled_docs = docs.select("doc_id", "text").join(labels, "doc_id")
    sample = bounded_sample(labelled_docs, "doc_id", "text", max_examples, max_bytes)
    examples = store(
        sample.select(_valid_text().alias("text"), "toxic")
        .groupBy(digest(col("text")).alias("id"))
        .agg(first("text").alias("text"), F.max("toxic").alias("toxic"))
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "id")
        .select("text", "toxic", pmod(xxhash64("id"), lit(FOLDS)).alias("fold")),
        "examples",
    )
    text_size = octet_length("text") + 1
    toxic_fraction = examples.agg(
        F.sum(text_size * col("toxic").cast("int")) / F.sum(text_size)
    ).first()[0]
    if toxic_fraction is None:
        return ToxicityModel(
            Lexicon(KeySet(np.zeros(0, np.uint64)), np.zeros(0)), Calibration()
        )
    toxic_fraction = min(max(toxic_fraction, 1e-6), 1 - 1e-6)

    counts = store(_document_counts(examples), "tokens")
    if (n_tokens := counts.count()) > max_tokens:
        raise ValueError(
            f"The sample has {n_tokens} tokens: raise max_tokens or lower max_bytes"
        )
    candidate_lexicons = _build_lexicons(
        counts.where(array_max(_token_log_odds(toxic_fraction)) > 0), toxic_fraction
    )
    reweighted = counts.join(
        _reweight_toxic_counts(examples, candidate_lexicons), "token", "left"
    )
    lexicons = _build_lexicons(
        reweighted.withColumn("toxic", coalesce("credit", "toxic")), toxic_fraction
    )
    held_out = _held_out_segments(examples, lexicons).toArrow()
    n_words, is_toxic = (held_out[name].to_numpy() for name in ("n_words", "toxic"))
    final_lexicon = lexicons._replace(scores=lexicons.scores[:, FOLDS].copy())
    return ToxicityModel(
        final_lexicon, calibrate(n_words, held_out["scores"].to_pylist(), is_toxic)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Add `toxicity` (a probability) and `passages` columns, computed from each row's full text.

    `passages` lists the maximal segments with a p-value of at most `max_p_value`, each spanning
    `start_word` up to `end_word`. Words are alphanumeric sequences, indexed from 0. Null or empty
    text has no passages and gets the same baseline score as any text with no evidence of toxicity.
    """
    broadcast_model = broadcast(docs.sparkSession, tuple(model))

    @arrow_udf(f"toxicity double, passages {PASSAGES_SCHEMA}")
    def score_texts(texts: pa.Array) -> pa.Array:
        lexicon, calibration = broadcast_model.value
        surprisals, passages = [], []
        for chunk in slices_by_text_bytes(texts):
            for n_words, segments in lexicon.segments(texts[chunk]):
                surprisals.append(
                    calibration.surprise(
                        n_words, [segment.score for segment in segments]
                    )
                )
                candidates = [
                    (*segment, calibration.p_value(n_words, segment.score))
                    for segment in segments
                ]
                passages.append(
                    [passage for passage in candidates if passage[-1] <= max_p_value]
                )
        int_type, float_type = pa.int32(), pa.float64()
        passage_fields = {
            "start_word": int_type,
            "end_word": int_type,
            "log_odds": float_type,
            "p_value": float_type,
        }
        columns = {
            "toxicity": calibration.probability(np.array(surprisals)),
            "passages": pa.array(passages, pa.list_(pa.struct(passage_fields))),
        }
        return pa.record_batch(columns).to_struct_array()

    return with_fields(docs, score_texts(_valid_text()))


def _valid_text() -> Column:
    return make_valid_utf8(coalesce("text", lit("")))


def _token_log_odds(toxic_fraction: float) -> Column:
    """Compute a token's posterior toxic log-odds per view, minus the prior log-odds and margin."""
    # When toxic texts are common, a weak prior would treat any unseen token as strong evidence.
    prior_weight = PRIOR_DOCUMENTS * min(toxic_fraction, 0.125)
    toxic_prior = prior_weight
    clean_prior = prior_weight * (1 - toxic_fraction) / toxic_fraction
    return zip_with(
        "toxic",
        "clean",
        lambda t, c: log1p(t / toxic_prior) - log1p(c / clean_prior) - MARGIN,
    )


def _document_counts(examples: DataFrame) -> DataFrame:
    """Compute each token's `toxic` and `clean` document frequencies, as arrays indexed by view."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["fold"].to_numpy() * 2 + batch["toxic"].to_numpy(
                zero_copy_only=False
            )
            for group in np.unique(groups):
                texts = batch["text"].filter(groups == group)
                for chunk in slices_by_text_bytes(texts, 2 << 20):
                    tokens, _, token_indices = distinct_tokens(texts[chunk])
                    columns = [
                        tokens.view(np.int64),
                        np.full(len(tokens), group),
                        np.bincount(token_indices),
                    ]
                    yield pa.record_batch(columns, ["token", "group", "n"])

    def sum_by_view(label: int) -> Column:
        group = col("group")
        view_filters = [
            (group % 2 == label) & (group != 2 * view + label) for view in VIEWS
        ]
        return array(
            *[F.sum(col("n") * in_view.cast("int")) for in_view in view_filters]
        )

    counts = examples.mapInArrow(count_tokens, "token long, group long, n long")
    return counts.groupBy("token").agg(
        sum_by_view(1).alias("toxic"), sum_by_view(0).alias("clean")
    )


def _build_lexicons(counts: DataFrame, toxic_fraction: float) -> Lexicon:
    """Build a combined lexicon with one score column per view."""
    token_scores = counts.select(
        "token", _token_log_odds(toxic_fraction).cast("array<float>").alias("scores")
    ).toArrow()
    tokens = token_scores["token"].to_numpy().view(np.uint64)
    scores = (
        token_scores["scores"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(VIEWS))
    )
    order = np.argsort(tokens)
    return Lexicon(KeySet(tokens[order]), scores[order])


def _reweight_toxic_counts(examples: DataFrame, lexicons: Lexicon) -> DataFrame:
    """Recompute `toxic` counts as `credit`, weighting tokens relative to a document's top token.

    Labels apply to whole documents, so rare benign words in toxic texts would otherwise get
    inflated scores.
    """
    broadcast_lexicons = broadcast(examples.sparkSession, lexicons)
    view_cols = [f"view_{view}" for view in VIEWS]

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, scores = broadcast_lexicons.value
        for batch in batches:
            for chunk in slices_by_text_bytes(batch["text"]):
                tokens, rows, token_indices = distinct_tokens(batch["text"][chunk])
                matched, vocab_indices = vocabulary.matches(tokens[token_indices])
                rows = rows[matched]
                folds = batch["fold"][chunk].to_numpy()
                max_scores = np.full((len(folds), len(VIEWS)), -np.inf)
                np.maximum.at(max_scores, rows, scores[vocab_indices])
                weights = np.exp(scores[vocab_indices] - max_scores[rows]) * (
                    folds[rows, None] != VIEWS
                )
                yield pa.record_batch(
                    [vocabulary.keys[vocab_indices].view(np.int64), *weights.T],
                    ["token", *view_cols],
                )

    schema = ", ".join(["token long", *(f"{name} double" for name in view_cols)])
    token_weights = examples.where("toxic").mapInArrow(compute_weights, schema)
    return token_weights.groupBy("token").agg(
        array(*map(F.sum, view_cols)).alias("credit")
    )


def _held_out_segments(examples: DataFrame, lexicons: Lexicon) -> DataFrame:
    """Return (toxic, n_words, scores) for each example, scored with its out-of-fold lexicon."""
    broadcast_lexicons = broadcast(examples.sparkSession, lexicons)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in range(FOLDS):
                lexicon = broadcast_lexicons.value._replace(
                    scores=broadcast_lexicons.value.scores[:, fold]
                )
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                results = [
                    result
                    for chunk in slices_by_text_bytes(fold_batch["text"])
                    for result in lexicon.segments(fold_batch["text"][chunk])
                ]
                scores = [
                    [segment.score for segment in segments] for _, segments in results
                ]
                yield pa.record_batch(
                    {
                        "toxic": fold_batch["toxic"],
                        "n_words": pa.array(
                            [n_words for n_words, _ in results], pa.int64()
                        ),
                        "scores": pa.array(scores, pa.list_(pa.float64())),
                    }
                )

    return examples.mapInArrow(
        score_out_of_fold, "toxic boolean, n_words long, scores array<double>"
    )
