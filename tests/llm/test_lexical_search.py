import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clickrank.llm import queries
from clickrank.llm.kernels.impact_tiles import (
    FILTER_WORDS,
    ItemBlock,
    BM25Params,
    index_packs,
)
from clickrank.llm.lexical_search import search_documents
from tests.llm.corpus import (
    DUPLICATE_TEXT,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    make_edge_case_documents,
    generate_text,
    run_named_sql,
    table,
)

TERM_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")


def brute_force(docs, items, k=10, k1_tenths=8, b_percent=90):
    """Return each item's top-k BM25 matches by scoring every document with Python integers."""

    def count_terms(text):
        return Counter(TERM_PATTERN.findall((text or "").encode().lower()))

    term_freqs = {
        doc_id: tf for doc_id, text in docs.items() if (tf := count_terms(text))
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for tf in term_freqs.values())

    def compute_bm25(query_terms, tf):
        length_norm = 100 - b_percent + b_percent * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
            for term in query_terms & tf.keys()
        )

    rows = []
    for item_id, text in sorted(items.items()):
        query_terms = set(count_terms(text))
        top_k = sorted(
            (-compute_bm25(query_terms, tf), doc_id)
            for doc_id, tf in term_freqs.items()
        )[:k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def make_items_df(spark, rows):
    return table(spark, list(rows), item_id=pa.int64(), text=pa.string())


def listed(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(
    "settings, block_terms",
    [((10, 8, 90), 1 << 20), ((3, 12, 100), 700), ((4, 0, 0), 1 << 20)],
)
def test_tiled_search_matches_brute_force_with_duplicates(spark, settings, block_terms):
    rng = random.Random(0)
    texts = [f"the {generate_text(rng, rng.randint(0, 60))}" for _ in range(3600)]
    texts[::3] = [DUPLICATE_TEXT] * 1200
    items = [DUPLICATE_TEXT, "THE", "unheard", " ".join(WORDS[:900])]
    items += [generate_text(rng, rng.randint(1, 30)) for _ in range(40)]
    docs = documents(spark, texts)
    items_df = make_items_df(spark, enumerate(items))
    actual = search_documents(docs, items_df, *settings, block_terms)
    assert listed(actual) == brute_force(
        dict(enumerate(texts)), dict(enumerate(items)), *settings
    )


def test_tokeniser_lowercases_and_splits_on_ascii_only(spark):
    texts = ["Élan_VITAL x2", "élan", "élan—vital", "X2 x2", "İ \N{KELVIN SIGN}"]
    items = ["ÉLAN", "vital", "x2,X2", "i k"]
    actual = listed(
        search_documents(
            documents(spark, texts), make_items_df(spark, enumerate(items))
        )
    )
    assert [row[:3] for row in actual] == [(0, 1, 0), (1, 1, 0), (2, 1, 3), (2, 2, 0)]


def test_scores_are_exact_beyond_double_precision():
    docs = pa.record_batch({"doc_id": [1], "text": [" ".join(map(str, range(999)))]})
    (pack,) = index_packs([docs], np.full(FILTER_WORDS, -1))
    weight = 2**31 - 1
    params = BM25Params(8, 90, 10**17, 999 * 10**17)
    terms = [{"term": term, "weight": weight} for term in pack["terms"][0].as_py()]
    (actual,) = ItemBlock(pa.table({"item_id": [7], "terms": [terms]})).best(
        [pack], params, 1
    )
    expected = 999 * weight * (10**9 // 1800)
    assert actual["score"].to_pylist() == [expected] and float(expected) != expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " ?"),
        (None, "row"),
        (3, "early"),
        (3, "version"),
        (-4, LONG_TEXT),
    ]
    conflicting_cols = dict.fromkeys(
        ("term", "terms", "score", "size", "offset"), lit("mine")
    )
    docs = make_edge_case_documents(spark).withColumns(
        conflicting_cols | {"item_id": lit(1)}
    )
    items = make_items_df(spark, rows * 2).withColumns(
        conflicting_cols | {"doc_id": lit(1)}
    )
    texts = {doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS[1:]}
    expected = brute_force(texts, {3: "version", -4: LONG_TEXT})
    assert listed(search_documents(docs, items)) == expected
    assert listed(search_documents(docs.where("doc_id IN (1, 2, 3)"), items)) == []
    assert listed(search_documents(docs.limit(0), items)) == []
    assert listed(search_documents(docs, items.limit(0))) == []


def test_sample_data_rankings_match_sql(spark, sample_dir):
    actual = listed(queries.benchmark_matches(spark, sample_dir))
    assert actual and actual == run_named_sql(sample_dir, "benchmark_matches")
