import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from clickrank.llm import queries
from clickrank.llm.decontamination import drop_contaminated, with_leaks, with_long_lines
from clickrank.llm.kernels import edit_search
from clickrank.llm.kernels.edit_search import PieceIndex, closest_match
from tests.llm.corpus import (
    DUPLICATE_TEXT,
    LONG_TEXT,
    index_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    stored,
    table,
)


def benchmark(spark, rows):
    return table(spark, list(rows), item_id=pa.int64(), text=pa.string())


def find_closest_match_dp(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, start=1):
        prev, column = column, [0]
        for n, pattern_word in enumerate(pattern):
            column.append(
                min(prev[n] + (pattern_word != word), prev[n + 1] + 1, column[n] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert closest_match(pattern, text) == find_closest_match_dp(pattern, text)


@pytest.mark.parametrize(
    "percent, block_bytes", [(20, 1 << 20), (0, 1 << 20), (45, 600)]
)
def test_leaks_match_brute_force(spark, percent, block_bytes):
    rng = random.Random(percent)
    alphabet = list("abcdef")
    items = [
        rng.choices(alphabet, k=size) for size in (1, 4, 5, 9, 10, 14, 23, 30, 41, 70)
    ]
    texts = []
    for item in items * 8:
        edited_item = apply_random_edits(
            rng, item, rng.randint(0, len(item) // 3), alphabet
        )
        prefix, suffix = (rng.choices(alphabet, k=rng.choice([0, 20])) for _ in "ab")
        texts.append(prefix + edited_item + suffix)
    docs = documents(spark, map(" ".join, texts))
    actual = index_by_id(
        with_leaks(
            docs,
            benchmark(spark, enumerate(map(" ".join, items))),
            percent,
            block_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        matches = [
            (n, *find_closest_match_dp(item, text)) for n, item in enumerate(items)
        ]
        expected = [
            match
            for match in matches
            if match[1] <= len(items[match[0]]) * percent // 100
        ]
        assert [tuple(leak) for leak in actual[doc_id].leaks] == expected


@pytest.mark.parametrize("at_once", [1, 7, edit_search.AT_ONCE])
def test_hit_batch_size_does_not_change_results(monkeypatch, at_once):
    monkeypatch.setattr(edit_search, "AT_ONCE", at_once)
    rng = random.Random(0)
    items, texts = (
        [rng.choices("abc", k=rng.randint(1, max_words)) for _ in range(25)]
        for max_words in (16, 60)
    )
    index = PieceIndex(pa.array(range(25)), pa.array(map(" ".join, items)), 30)
    for text, leaks in zip(
        texts, index.search(pa.array(map(" ".join, texts))).to_pylist()
    ):
        matches = [
            (n, *find_closest_match_dp(item, text)) for n, item in enumerate(items)
        ]
        expected = [
            match for match in matches if match[1] <= len(items[match[0]]) * 30 // 100
        ]
        assert [tuple(leak.values()) for leak in leaks] == expected


def test_shared_prefix_does_not_trigger_verification_of_every_item(monkeypatch):
    rng = random.Random(0)
    prefix = "which of the following statements is true of"
    items = [f"{prefix} {generate_text(rng, 25)}" for _ in range(3000)]
    texts = [
        f"{generate_text(rng, 40)} {prefix} {generate_text(rng, 40)}"
        for _ in range(100)
    ]
    closest_match_spy = Mock(wraps=closest_match)
    monkeypatch.setattr(edit_search, "closest_match", closest_match_spy)
    index = PieceIndex(pa.array(range(3000)), pa.array(items), 20)
    actual = index.search(pa.array([*texts, items[7]])).to_pylist()
    assert actual == [[]] * 100 + [[{"item_id": 7, "distance": 0, "end_word": 33}]]
    assert closest_match_spy.call_count < 100


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    items = benchmark(
        spark, [(1, "What's the capital of Éire?"), (2, "中国的首都是哪里")]
    )
    texts = [
        "«WHAT’S\nthe  capital—of éire»",
        "what's the",
        "capital of Éire",
        "请问中国的首都在哪里。",
    ]
    actual = index_by_id(
        with_leaks(documents(spark, texts).orderBy("doc_id").coalesce(1), items)
    )
    assert [[tuple(leak) for leak in actual[n].leaks] for n in range(4)] == [
        [(1, 0, 6)],
        [],
        [],
        [(2, 1, 10)],
    ]


def test_long_item_lines_can_match_independently(spark):
    items = benchmark(
        spark, [(1, f"{LONG_TEXT[:600]}\n{DUPLICATE_TEXT}\nChoose one answer")]
    )
    docs = documents(spark, [f"It said: {DUPLICATE_TEXT}", "Choose one answer"])
    assert sorted(index_by_id(drop_contaminated(docs, items))) == [0, 1]
    assert sorted(index_by_id(drop_contaminated(docs, with_long_lines(items)))) == [1]


def test_handles_edge_case_documents_and_items(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, DUPLICATE_TEXT),
            (5, suffix),
            (5, suffix),
        ],
    )
    contaminated_rows = with_leaks(docs, items).where("size(leaks) > 0").collect()
    assert sorted((row.doc_id, *row.leaks) for row in contaminated_rows) == [
        (-6, (5, 0, 150_000)),
        *[(doc_id, (None, 0, 60)) for doc_id in (4, 4, 2**62)],
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert [row.leaks for row in clean_docs.collect()] == ["mine"] * 6
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert drop_contaminated(docs.limit(0), items).collect() == []


def test_multi_block_benchmark_matches_single_block_without_writing_documents(
    spark, monkeypatch
):
    docs = make_edge_case_documents(spark)
    texts = [DUPLICATE_TEXT, "row without an id", DUPLICATE_TEXT.upper()]
    items = benchmark(spark, list(enumerate(texts)))
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_columns.append(set(writer._df.columns))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    multi_block = with_leaks(docs, items, block_bytes=50)
    single_block = with_leaks(docs, items)
    assert sorted(map(str, multi_block.collect())) == sorted(
        map(str, single_block.collect())
    )
    assert written_columns.count({"key", "leak"}) == 3
    assert all(
        "item_id" in columns for columns in written_columns if {"text", "row"} & columns
    )


def test_flags_all_verbatim_leaks_and_few_other_documents_in_sample_data(
    spark, sample_dir
):
    items = [row["text"] for row in stored(sample_dir, "benchmark")]
    verbatim = {
        r["doc_id"]
        for r in stored(sample_dir, "documents")
        if any(i in r["text"] for i in items)
    }
    flagged = set(
        index_by_id(queries.benchmark_leaks(spark, sample_dir).where("contaminated"))
    )
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)
