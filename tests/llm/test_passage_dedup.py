import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickrank.llm import queries
from clickrank.llm.kernels.suffixes import multikey_quicksort
from clickrank.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    index_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    stored,
)


def brute_force(texts, window):
    """Yield (removed spans, remaining bytes) per text by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(text[n : n + window])
        for text in texts
        for n in range(len(text) - window + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - window + 1):
            if window_counts[hash(text[n : n + window])] > 1:
                duplicate_mask[n : n + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_equals_brute_force(spark, texts, window, bucket_bytes):
    actual = index_by_id(
        remove_repeated_passages(documents(spark, texts), window, bucket_bytes)
    )
    for doc_id, expected in enumerate(brute_force(texts, window)):
        assert (
            list(map(tuple, actual[doc_id].removed_spans)),
            actual[doc_id].kept,
        ) == expected


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3), max_size=60)
)
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert [rows[n] for n in order] == sorted(rows)


def test_removes_only_repeats_of_at_least_window_length(spark):
    rng, texts = random.Random(0), []
    for size in (199, 200, 201, 250, 700) * 12:
        passage = "".join(rng.choices("abcdefgh ", k=size))
        texts += [
            f"{generate_text(rng, rng.randint(0, 40))}{delimiter}{passage}{delimiter}"
            for delimiter in "<>"
        ]
    shared = generate_text(rng, 60)
    texts += [
        f"{generate_text(rng, n % 9)} {shared} {generate_text(rng, n % 7)}"
        for n in range(150)
    ]
    texts += ["".join(apply_random_edits(rng, shared * 2, 3, "xé")) for _ in range(20)]
    texts += [
        "a" * 200,
        "b" * 201,
        "c" * 70_000,
        "ab" * 150,
        "\0" * 300,
        "\0" * 150,
        "é" * 101,
    ]
    assert_equals_brute_force(spark, texts, 200, bucket_bytes=1 << 19)


@pytest.mark.parametrize("window", [1, 9, 16, 30])
def test_short_windows_over_binary_alphabet_with_many_bucket_boundaries(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("\0a", [4, 1], k=rng.randint(0, 90))) for _ in range(60)
    ]
    assert_equals_brute_force(spark, [*texts, "unique"], window, bucket_bytes=1500)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = index_by_id(remove_repeated_passages(docs))
    assert sorted(actual) == EDGE_CASE_IDS
    assert {doc_id for doc_id, row in actual.items() if row.removed_spans} == {4, 2**62}
    assert (actual[1].kept, actual[4].kept, actual[-6].kept) == (
        b"",
        b"",
        LONG_TEXT.encode(),
    )
    assert actual[4]["a.b"] == "mine"
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_matches_brute_force_on_sample_tables(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    actual = index_by_id(queries.repeated_passages(spark, sample_dir))
    for doc, (spans, remaining) in zip(
        docs, brute_force([doc["text"] for doc in docs], 200)
    ):
        n_removed = sum(stop - start for start, stop in spans)
        expected = (
            len(remaining) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        assert actual[doc["doc_id"]][1:] == expected
