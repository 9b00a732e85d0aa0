import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import queries
from clickrank.llm.kernels.ordinal import Features, fit_ordinal
from clickrank.llm.quality import drop_low_quality, fit_quality, grade_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    index_by_id,
    documents,
    make_edge_case_documents,
    stored,
    table,
)

GRADES = (1, 2, 4, 7)


def make_ratings_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), grade=pa.int32())


@pytest.fixture(scope="module")
def rated(spark):
    """Return synthetic documents, their grades and a model trained on the first 400.

    Lower grades have more uppercase words ending in "!!".
    """
    rng = random.Random(0)
    levels = [n % 4 for n in range(600)]
    texts = [
        " ".join(
            f"{w.upper()}!!" if rng.random() < (3 - level) / 4 else w
            for w in rng.sample(WORDS, 150)
        )
        for level in levels
    ]
    docs = documents(spark, texts)
    grades = [GRADES[level] for level in levels]
    edge_case_ratings = [(None, 1), (3, None), (3, 1), (10**6, 1)]
    return (
        docs,
        grades,
        fit_quality(
            docs, make_ratings_df(spark, [*enumerate(grades[:400]), *edge_case_ratings])
        ),
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20_000, 2))
    weights = [1.5, -0.7]
    thresholds = [-1, 0.2, 2]
    levels = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    features = Features(
        np.arange(len(inputs) + 1) * 2, np.tile([0, 1], len(inputs)), inputs.ravel()
    )
    model = fit_ordinal(features, levels, penalty=0)
    assert model.weights[:2] == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def compute_reference_features(text):
    words, feature_counts = text.split(), Counter()
    length_buckets = [0, *(min((len(word) + 1) // 2, 12) for word in words)]
    for n, word in enumerate(words):
        affixes = word[0] + word[:2][-1] + word[-2:][0] + word[-1]
        shape = re.sub(
            "[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", affixes))
        )
        repeat_lags = [lag for lag in (1, 2, 3) if n >= lag and words[n - lag] == word]
        feature_counts.update(
            [
                word,
                ("shape", *shape),
                ("rhythm", *length_buckets[n : n + 2]),
                ("echo", *repeat_lags),
            ]
        )
    return {name: (count / len(words)) ** 0.5 for name, count in feature_counts.items()}


def test_grades_match_reference_gradient_ascent_on_unhashed_features(spark):
    rng = random.Random(0)
    words = "a the river Bridge 1999 BUY!! $$$ unbelievably".split()
    grades = np.arange(60) % 3
    texts = [
        " ".join(rng.choices(words[2 - grade : 8 - grade], k=9)) for grade in grades
    ]
    doc_features = [compute_reference_features(text) for text in texts]
    feature_names = list({name for features in doc_features for name in features})
    inputs = np.array(
        [[features.get(name, 0) for name in feature_names] for features in doc_features]
    )
    weights = np.zeros(len(feature_names))
    thresholds = np.array([-1.0, 1.0])
    rows = np.arange(len(texts))
    for _ in range(5000):
        tail_probs = 1 / (
            1 + np.exp(np.r_[-np.inf, thresholds, np.inf] - (inputs @ weights)[:, None])
        )
        p_at_least, p_above = tail_probs[rows, grades], tail_probs[rows, grades + 1]
        lower_grad, upper_grad = (
            p * (1 - p) / (p_at_least - p_above) for p in (p_at_least, p_above)
        )
        weights += 0.01 * ((lower_grad - upper_grad) @ inputs - weights)
        thresholds += 0.01 * (
            np.bincount(grades, upper_grad)[:-1] - np.bincount(grades, lower_grad)[1:]
        )

    docs = documents(spark, texts)
    model = fit_quality(
        docs, make_ratings_df(spark, list(enumerate(grades.tolist()))), penalty=1
    )
    graded = grade_documents(docs, model).orderBy("doc_id")
    actual = graded.select("expected_grade", "tail_probability")
    expected = np.column_stack([tail_probs[:, 1:].sum(axis=1), tail_probs[:, 1]])
    assert np.array(actual.collect()) == pytest.approx(expected, abs=0.02)


def test_predicts_held_out_grades_with_monotonic_tail_probabilities(rated):
    docs, grades, model = rated
    results = [
        index_by_id(grade_documents(docs, model, min_grade=grade))
        for grade in (*GRADES, 8)
    ]
    tail_probs = np.array(
        [[result[n].tail_probability for result in results] for n in range(400, 600)]
    )
    expected_grades = np.array([results[0][n].expected_grade for n in range(400, 600)])
    assert (np.diff(tail_probs) <= 0).all() and (tail_probs[:, [0, -1]] == [1, 0]).all()
    assert expected_grades == pytest.approx(-np.diff(tail_probs) @ GRADES)
    assert (
        np.mean(np.take(GRADES, np.diff(tail_probs).argmin(axis=1)) == grades[400:])
        > 0.9
    )


def test_grades_all_edge_case_rows_and_rejects_blank_documents(spark, rated):
    docs = make_edge_case_documents(spark)
    model = rated[2]
    graded = grade_documents(docs, model, min_grade=2).collect()
    assert len(graded) == len(EDGE_CASE_ROWS)
    assert {(r.doc_id, r.expected_grade) for r in graded if not r.keep} == {
        (1, 1),
        (2, 1),
        (3, 1),
    }
    filtered = drop_low_quality(docs, model, min_grade=2)
    assert filtered.columns == docs.columns
    assert [row.keep for row in filtered.collect()] == ["mine"] * (
        len(EDGE_CASE_ROWS) - 3
    )
    assert grade_documents(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("rows, grade", [([], None), ([(0, 3), (1, 3)], 3)])
def test_rejects_nothing_with_fewer_than_two_distinct_grades(spark, rows, grade):
    docs = documents(spark, ["some words", "more words", "unrated words"])
    graded = grade_documents(
        docs, fit_quality(docs, make_ratings_df(spark, rows))
    ).collect()
    assert [(row.expected_grade, row.keep) for row in graded] == [(grade, True)] * 3


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    graded = index_by_id(queries.quality_grades(spark, sample_dir))
    held_out = [
        r
        for r in stored(sample_dir, "labels")
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    ]
    assert (
        np.mean([graded[row["doc_id"]].keep == row["quality"] for row in held_out])
        > 0.97
    )
