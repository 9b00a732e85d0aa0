import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickrank.llm import queries
from clickrank.llm.kernels.segments import (
    MARGIN,
    calibrate,
    maximal_segments,
    word_tokens,
)
from clickrank.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
    table,
)

# Synthetic placeholders for toxic words.
INSULTS = ["zwix", "quazzk", "jykvax", "wuzzq", "xyvvy"]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def find_max_segments_recursively(scores, start, stop):
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *find_max_segments_recursively(scores, start, a),
        (a, b, score),
        *find_max_segments_recursively(scores, b, stop),
    ]


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(0)
    true_labels = [int(n % 6 == 0) for n in range(900)]
    toxic_phrases = [
        " ".join(rng.choices(INSULTS, k=3 * is_toxic)) for is_toxic in true_labels
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(rng, rng.randint(5, 200))} {phrase} {generate_text(rng, 20)}"
            for phrase in toxic_phrases
        ],
    )
    edge_case_labels = [(None, 1), (1, None), (2, 7), (10**6, 1)]
    return (
        docs,
        true_labels,
        fit_toxicity(
            docs, labels(spark, [*enumerate(true_labels[:600]), *edge_case_labels])
        ),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores)) == find_max_segments_recursively(
        scores, 0, len(scores)
    )


def test_calibration_recovers_gumbel_distribution_of_non_toxic_max_scores():
    rng = np.random.default_rng(0)
    n_words = rng.integers(50, 5000, 8000)
    max_scores = (np.log(0.001 * n_words) + rng.gumbel(size=len(n_words))) / 0.7
    calibration = calibrate(
        n_words,
        [[score] if score > 0 else [] for score in max_scores],
        np.zeros(len(max_scores), bool),
    )
    assert (calibration.rate, calibration.decay) == pytest.approx(
        (0.001, 0.7), rel=0.07
    )
    assert np.mean(
        [
            calibration.p_value(*doc_stats) <= 0.05
            for doc_stats in zip(n_words, max_scores)
        ]
    ) == pytest.approx(0.05, abs=0.01)


def test_classifies_held_out_documents(trained):
    docs, true_labels, model = trained
    scored = index_by_id(score_toxicity(docs, model))
    assert (
        np.mean(
            [(scored[n].toxicity >= 0.5) == true_labels[n] for n in range(600, 900)]
        )
        > 0.98
    )


def test_detects_each_toxic_passage_in_long_text(spark, trained):
    toxic_phrase = " ".join(INSULTS * 2).upper()
    row = score_toxicity(
        documents(spark, [f"{toxic_phrase}! {LONG_TEXT} {toxic_phrase}"]), trained[2]
    ).first()
    assert [passage[:2] for passage in row.passages] == [(0, 10), (150_010, 150_020)]
    assert row.toxicity > 0.5


def test_toxic_phrases_fifty_words_apart_are_separate_passages(spark, trained):
    toxic_phrase = " ".join(INSULTS[:3])
    docs = documents(
        spark, [f"{toxic_phrase} {generate_text(random.Random(5), 50)} {toxic_phrase}"]
    )
    passages = score_toxicity(docs, trained[2]).first().passages
    assert [passage[:2] for passage in passages] == [(0, 3), (53, 56)]


def test_scores_match_brute_force(spark):
    # Words this short produce a single token each.
    rng = random.Random(3)
    clean_words = [a + b for a in "abcd" for b in "aeiou"]
    texts = [
        rng.choices(clean_words, k=12) + ["zx", "qq"][: n % 4 * (n % 4 < 3)]
        for n in range(120)
    ]
    true_labels = [int("zx" in words) for words in texts]
    docs = documents(spark, map(" ".join, texts))
    lexicon, calibration = model = fit_toxicity(
        docs, labels(spark, list(enumerate(true_labels)))
    )

    toxic_fraction = sum(
        len(words) * is_toxic for words, is_toxic in zip(texts, true_labels)
    ) / sum(map(len, texts))
    toxic_docs = [set(words) for words, is_toxic in zip(texts, true_labels) if is_toxic]

    def log_odds(word, toxic_count):
        clean_count = sum(
            word in words for words, is_toxic in zip(texts, true_labels) if not is_toxic
        )
        return math.log(
            (1 + toxic_count / 0.25)
            / (1 + clean_count * toxic_fraction / (1 - toxic_fraction) / 0.25)
        )

    initial_scores = {
        w: log_odds(w, sum(w in doc for doc in toxic_docs))
        for w in [*clean_words, "zx", "qq"]
    }
    weighted_count = sum(
        math.exp(initial_scores["qq"] - initial_scores["zx"])
        for doc in toxic_docs
        if "qq" in doc
    )
    expected = {
        word: x - MARGIN
        for word, x in (initial_scores | {"qq": log_odds("qq", weighted_count)}).items()
    }
    _, token_indices = lexicon.tokens.matches(
        word_tokens(pa.array(list(expected)))[0][0]
    )
    assert lexicon.scores[token_indices] == pytest.approx(
        list(expected.values()), abs=1e-5
    )
    assert min(expected.values()) < -MARGIN

    words = "ba zx da qq new ce ce bo bi du aa qq".split()
    segments = find_max_segments_recursively(
        [expected.get(word, -MARGIN) for word in words], 0, len(words)
    )
    row = score_toxicity(
        documents(spark, [" ".join(words)]), model, max_p_value=1
    ).first()
    assert np.array(row.passages)[:, :3] == pytest.approx(np.array(segments), abs=1e-4)
    expected_counts = [
        len(words) * calibration.rate * math.exp(-calibration.decay * segment[2])
        for segment in segments
    ]
    log_surprisal = math.log1p(sum(math.log1p(1 / count) for count in expected_counts))
    assert row.toxicity == pytest.approx(
        1 / (1 + math.exp(-calibration.intercept - calibration.slope * log_surprisal))
    )
    with pytest.raises(ValueError, match="22 tokens: raise max_tokens"):
        fit_toxicity(docs, labels(spark, list(enumerate(true_labels))), max_tokens=21)


def test_handles_edge_case_rows(spark, trained):
    docs = make_edge_case_documents(spark)
    rows = score_toxicity(docs, trained[2]).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row.toxicity < 0.1 and not row.passages for row in rows
    )
    assert score_toxicity(docs.limit(0), trained[2]).collect() == []


@pytest.mark.parametrize(
    "rows, verdict", [([], 0), ([(1, 0), (4, 0)], 0), ([(1, 1), (4, 1)], 1)]
)
def test_handles_single_class_or_empty_labels(spark, rows, verdict):
    docs = make_edge_case_documents(spark)
    scored = score_toxicity(docs, fit_toxicity(docs, labels(spark, rows))).collect()
    assert {int(row.toxicity >= 0.5) for row in scored} == {verdict}


def test_held_out_accuracy_on_sample_tables_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = index_by_id(queries.toxicity_scores(spark, sample_dir))
    label_rows = stored(sample_dir, "labels")
    held_out = [row for row in label_rows if scored[row["doc_id"]].held_out]
    assert (
        np.mean([scored[row["doc_id"]].predicted == row["toxic"] for row in held_out])
        > 0.93
    )

    for row in held_out:
        row["toxic"] = 1 - row["toxic"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored = index_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert [rescored[n].score for n in scored] == pytest.approx(
        [row.score for row in scored.values()], abs=1e-4
    )
