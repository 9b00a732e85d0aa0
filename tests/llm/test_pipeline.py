import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from clickrank.llm.frames import store
from clickrank.llm.queries import benchmark_leaks, near_duplicates, read_table
from tests.llm.corpus import index_by_id, make_edge_case_documents, stored


def test_each_stage_removes_expected_documents_and_preserves_schema(spark, sample_dir):
    clean_ids = {
        row["doc_id"]
        for row in stored(sample_dir, "labels")
        if (row["quality"], row["toxic"]) == (1, 0)
    }
    words = [
        w
        for doc in stored(sample_dir, "documents")
        if doc["doc_id"] in clean_ids
        for w in doc["text"].split()
    ]
    texts = [" ".join(random.Random(n).sample(words, 200)) for n in range(7)]
    # Synthetic cases: low quality, exact duplicate, repeated line, near-duplicate, benchmark leak.
    injected_texts = {
        10: "BUY!! NOW!! " * 50,
        11: texts[0],
        12: f"{texts[1]}\n{texts[5]}",
        13: f"{texts[2]} and two more",
        14: f"{texts[6]} {stored(sample_dir, 'benchmark')[0]['text']}",
    }
    rows = [
        (n, text, "en", "web", len(text))
        for n, text in [*enumerate(texts[:5]), *injected_texts.items()]
    ]
    docs = spark.createDataFrame(
        rows, read_table(spark, sample_dir, "documents").schema
    )
    expected_dtypes = docs.dtypes
    expected_ids = {row[0] for row in rows}
    for (name, stage), removed_id in zip(corpus_pipeline.STAGES, (10, 11, 13, 14)):
        docs = store(stage(spark, docs, sample_dir), name)
        expected_ids.remove(removed_id)
        assert (docs.dtypes, {row.doc_id for row in docs.collect()}) == (
            expected_dtypes,
            expected_ids,
        )
    mixed = {
        row.doc_id: row
        for row in corpus_pipeline.mix_sources(spark, docs, sample_dir).collect()
    }
    assert set(mixed) == expected_ids
    assert (mixed[12].text, mixed[12].n_chars) == (texts[5], len(texts[5]))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    docs = make_edge_case_documents(spark).withColumn("n_chars", lit(None).cast("long"))
    assert {row["a.b"] for row in stage(spark, docs, sample_dir).collect()} == {"mine"}
    assert stage(spark, store(docs.limit(0), name), sample_dir).collect() == []


def test_pipeline_removes_benchmark_leaks_near_duplicates_and_most_low_quality_docs(
    spark, sample_dir
):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    low_quality_ids = {
        row["doc_id"] for row in stored(sample_dir, "labels") if row["quality"] == 0
    }
    assert len(rows) > len(stored(sample_dir, "documents")) / 2
    assert (
        len(low_quality_ids & {row.doc_id for row in rows}) <= len(low_quality_ids) / 20
    )
    assert not any(
        item["text"] in row.text
        for item in stored(sample_dir, "benchmark")
        for row in rows
    )
    output_ids = {row.doc_id for row in rows}
    groups = index_by_id(near_duplicates(spark, sample_dir))
    assert len({groups[doc_id].component_id for doc_id in output_ids}) == len(
        output_ids
    )
    assert not output_ids & set(
        index_by_id(benchmark_leaks(spark, sample_dir).where("contaminated"))
    )
