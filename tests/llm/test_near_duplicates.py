import random
from collections import Counter, defaultdict

import pytest

from clickrank.config import Limit
from clickrank.llm import near_duplicates, queries
from clickrank.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    WORDS,
    index_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    stored,
)


def brute_force(texts, width=5, threshold_percent=80):
    """Return (index, shingle count, component ID) per text using all-pairs Jaccard similarity."""
    sizes = []
    inverted_index = defaultdict(list)
    parent = list(range(len(texts)))

    def find(n):
        return n if parent[n] == n else find(parent[n])

    for n, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        shingles = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        sizes.append(len(shingles))
        for other, overlap in Counter(
            m for shingle in shingles for m in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (sizes[n] + sizes[other] - overlap):
                low, high = sorted((find(n), find(other)))
                parent[high] = low
        for shingle in shingles:
            inverted_index[shingle].append(n)
    return [(n, sizes[n], find(n)) for n in range(len(texts))]


def groups(spark, texts, *args, **kwargs):
    return sorted(
        map(
            tuple,
            near_duplicate_groups(documents(spark, texts), *args, **kwargs).collect(),
        )
    )


def test_groups_match_brute_force_for_templates_chains_boilerplate_and_exact_threshold(
    spark,
):
    rng = random.Random(0)
    template, boilerplate, revision = (rng.choices(WORDS, k=k) for k in (150, 40, 120))
    texts = [
        apply_random_edits(rng, template, rng.randint(1, 7), WORDS) for _ in range(200)
    ]
    texts += [boilerplate + rng.choices(WORDS, k=rng.randint(0, 30)) for _ in range(80)]
    for _ in range(12):
        texts.append(revision := apply_random_edits(rng, revision, 2, WORDS))
    for prefix_length in (44, 43):
        words = rng.sample(WORDS, 54)
        texts += [words, words[:prefix_length]]
    texts = [
        *map(" ".join, texts),
        "Two\twords",
        "two  WORDS ",
        "two words more",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(texts)
    assert groups(spark, texts) == brute_force(texts)


@pytest.mark.parametrize("width, percent, n_words", [(1, 80, 18), (2, 45, 9)])
def test_dense_overlaps_with_small_tiles_and_salted_joins(
    spark, override, monkeypatch, width, percent, n_words
):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    override(Limit.UNSALTED_BYTES, 0)
    override(Limit.TASK_ROWS, 50)
    monkeypatch.setattr(near_duplicates, "MAX_COMMON_SHINGLES", n_words**width)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(WORDS[:n_words], k=rng.randint(3, 16))) for _ in range(400)
    ]
    expected = brute_force(texts, width, percent)
    assert 100 < len({component for _, _, component in expected}) < 395
    assert (
        groups(spark, texts, width, percent, tile_rows=4, bucket_shingles=300)
        == expected
    )


def test_prunes_candidate_pairs_of_long_texts_with_shared_paragraphs(
    spark, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    original_similar = near_duplicates._similar
    paragraphs = [rng.choices(WORDS, k=100) for _ in range(200)]
    texts = [sum(rng.sample(paragraphs, 30), []) for _ in range(250)]
    texts += [
        apply_random_edits(rng, text, 5 * n, WORDS) for n, text in enumerate(texts[:20])
    ]
    # These two lengths fall on either side of a threshold where the bitmap size doubles.
    texts += [texts[30][:2000], texts[30][:2200]]
    texts = list(map(" ".join, texts))

    def similar_spy(pairs, *args):
        pair_counts.append(pairs.select("a_id", "b_id").distinct().count())
        return original_similar(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_similar", similar_spy)
    expected = brute_force(texts)
    assert (
        groups(spark, texts, bucket_shingles=50_000) == expected
        and expected[-1][2] == 270
    )
    assert 10 < sum(pair_counts) < 50


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = index_by_id(near_duplicate_groups(docs))
    assert [actual[n].component_id for n in EDGE_CASE_IDS] == [*EDGE_CASE_IDS[:-1], 4]
    assert [actual[n].n_shingles for n in EDGE_CASE_IDS] == [
        149_996,
        0,
        0,
        0,
        56,
        2,
        56,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, sorted(index_by_id(deduplicated))) == (
        docs.columns,
        EDGE_CASE_IDS[:-1],
    )
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_matches_brute_force_on_sample_tables(spark, sample_dir):
    ids, texts = zip(
        *sorted((doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents"))
    )
    expected = [(ids[n], size, ids[root]) for n, size, root in brute_force(texts)]
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, sample_dir).collect()))
        == expected
    )
