import random
from functools import partial

import pyarrow as pa
import pytest

from clickrank.llm.components import connected_components
from clickrank.llm.frames import (
    RELEASE_SHUFFLES,
    bounded_sample,
    prefilter_by_ids,
    store,
    store_and_release_intermediates,
    deduplicate_documents,
)
from clickrank.session import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    index_by_id,
    documents,
    make_edge_case_documents,
    table,
)


def test_deduplication_keeps_max_text_per_id(spark):
    docs = make_edge_case_documents(spark)
    deduplicated = deduplicate_documents(docs)
    actual = index_by_id(deduplicated)
    assert deduplicated.columns == docs.columns
    assert sorted(actual) == EDGE_CASE_IDS
    assert actual[5].text.startswith("the version")


def test_bounded_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, ["x" * 10] * 100 + ["x" * 1000])

    def sample_ids(df, max_rows, max_bytes):
        return set(
            index_by_id(bounded_sample(df, "doc_id", "text", max_rows, max_bytes))
        )

    assert len(sample_ids(docs, 7, 10**6)) == 7
    assert len(sample_ids(docs, 1000, 255)) == 25
    assert sample_ids(docs, 1000, 255) == sample_ids(
        docs.union(docs).repartition(5), 1000, 255
    )


def test_id_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    docs = spark.range(-50_000, 50_000).toDF("doc_id")
    target_ids = docs.where("doc_id % 10 = 0")
    candidate_ids = set(
        index_by_id(prefilter_by_ids(docs, target_ids.union(target_ids)))
    )
    assert candidate_ids >= set(range(-50_000, 50_000, 10))
    assert len(candidate_ids) < 10_100
    assert prefilter_by_ids(docs, target_ids.limit(0)).isEmpty()


def test_concurrent_writes_restore_session_config(spark):
    original_value = spark.conf.get(RELEASE_SHUFFLES)
    writes = [
        partial(store, spark.range(10**n).repartition(2), "test") for n in (1, 3, 6)
    ]
    assert [df.count() for df in run_concurrently(spark, *writes)] == [10, 10**3, 10**6]
    assert spark.conf.get(RELEASE_SHUFFLES) == original_value


def test_deletes_intermediates_and_keeps_input_and_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "clickrank.sources.scratch._shared_root", lambda _: str(tmp_path)
    )
    input_df = store(spark.range(10), "given")
    result_df = store_and_release_intermediates(
        lambda: store(input_df.where("id < 5"), "step").where("id > 1"), "result"
    )
    assert sorted(folder.name.split("-")[1] for folder in tmp_path.iterdir()) == [
        "given",
        "result",
    ]
    assert (input_df.count(), result_df.count()) == (10, 3)


@pytest.mark.parametrize("n_nodes", [0, 60])
def test_connected_components_of_shuffled_path_and_star_graphs(spark, n_nodes):
    path = random.Random(0).sample(range(n_nodes), n_nodes)
    star = [(1000, 100 + n) for n in range(n_nodes)]
    edges = table(
        spark, [*zip(path, path[1:]), *star, *star, (7, 7)], a=pa.int64(), b=pa.int64()
    )
    expected = dict.fromkeys(range(1, n_nodes), 0) | {
        n: 100 for edge in star for n in edge if n != 100
    }
    assert dict(connected_components(edges).collect()) == expected
