import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickrank.llm.kernels.repetitions import RunFinder, SuffixAutomaton, all_runs
from clickrank.llm.kernels.words import split_on_whitespace
from clickrank.llm.periodic_runs import summarise_runs, with_periodic_runs
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    stored,
)


def brute_force(words, min_words=24, min_repeats=3):
    """Return (start, length, period) per periodic run by testing every candidate period."""
    vocabulary = {}
    word_ids = np.array(
        [vocabulary.setdefault(word, len(vocabulary)) for word in words]
    )
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, min_period) for span, min_period in periods.items()),
        key=lambda run: run[::2],
    )


def collapsed(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def summary(words, runs=None):
    runs = brute_force(words) if runs is None else runs
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    texts = b"".join(b"%d,%d,%d\n" % run for run in runs), collapsed(words, runs)
    return (
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text).hexdigest() for text in texts),
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


PERIODIC_TEXTS = st.recursive(
    st.text("abc", max_size=5),
    lambda children: st.builds(
        lambda parts, n: "".join(parts) * n, st.lists(children), st.integers(1, 4)
    ),
    max_leaves=8,
)


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text("ab", max_size=60), PERIODIC_TEXTS))
def test_automaton_finds_each_run_once_with_minimal_period(letters):
    assert sorted(all_runs(letters)) == sorted(brute_force(letters, 2, 2))


@settings(max_examples=300, deadline=None)
@given(st.lists(PERIODIC_TEXTS, max_size=4), st.integers(2, 30), st.integers(2, 4))
def test_run_finder_misses_no_runs_and_respects_text_boundaries(
    texts, min_words, min_repeats
):
    words = split_on_whitespace(pa.array(map(" ".join, texts), pa.string()))
    actual = RunFinder(min_words, min_repeats).runs(words)
    assert actual == [brute_force(text, min_words, min_repeats) for text in texts]


@pytest.mark.parametrize(
    "letters", ["a" * 20_000, fibonacci_word(20_000)], ids=["same", "nested"]
)
def test_append_updates_few_segments_regardless_of_suffix_link_depth(letters):
    automaton = SuffixAutomaton(len(letters))
    assert sum(len(automaton.append(letter)) for letter in letters) < 15 * len(letters)


def test_detects_runs_at_thresholds_and_nested_overlapping_and_tied_runs(spark):
    rng = random.Random(0)
    phrase = generate_text(rng, 10).split()
    texts = [
        "ha " * 23,
        "well\tha\n" + "ha  " * 23 + "Ha",
        " ".join((phrase * 3)[:-1]),
        " ".join(phrase * 3 + phrase[:4]),
        ("é é " * 30 + "stop ") * 3,
        "a b " * 12 + "c b " * 12,
        " ".join(fibonacci_word(700)),
    ]
    annotated = with_periodic_runs(documents(spark, texts))
    actual = index_by_id(annotated)
    assert [list(map(tuple, actual[n].runs)) for n in range(4)] == [
        [],
        [(1, 24, 1)],
        [],
        [(0, 34, 10)],
    ]
    assert [actual[n].collapsed for n in (1, 4)] == ["well ha Ha", "é é stop"]
    expected = [(n, *summary(text.encode().split())) for n, text in enumerate(texts)]
    assert sorted(map(tuple, summarise_runs(annotated).collect())) == expected


def test_detects_run_with_very_long_period(spark):
    row = with_periodic_runs(
        documents(spark, [f"Preface {' '.join([LONG_TEXT] * 3)}"])
    ).first()
    assert list(map(tuple, row.runs)) == [(1, 450_000, 150_000)]
    assert row.collapsed == f"Preface {LONG_TEXT}"


def test_handles_edge_case_rows(spark):
    conflicting_columns = dict.fromkeys(
        ("runs", "collapsed", "densest", "length"), lit("mine")
    )
    docs = make_edge_case_documents(spark).withColumns(conflicting_columns)
    annotated = with_periodic_runs(docs)
    assert annotated.columns == docs.columns
    expected = [
        (n, *summary((text or "").encode().split(), []))
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, summarise_runs(annotated).collect())) == Counter(expected)
    assert summarise_runs(with_periodic_runs(docs.limit(0))).collect() == []


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    actual = index_by_id(summarise_runs(with_periodic_runs(docs)))
    for doc in stored(sample_dir, "documents"):
        assert actual[doc["doc_id"]][1:] == summary(doc["text"].encode().split())
