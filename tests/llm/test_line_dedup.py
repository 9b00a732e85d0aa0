import random
from os.path import commonprefix

import pytest

from clickrank.config import Limit
from clickrank.llm import queries
from clickrank.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    index_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    stored,
)


def is_within_edit_distance(a, b, max_edits):
    prefix_len = len(commonprefix([a, b]))
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits) or abs(len(a) - len(b)) > max_edits:
        return max(len(a), len(b)) <= max_edits
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force(texts, max_edits, min_chars):
    seen_lines = set()
    for text in texts:
        retained_lines, removed_indices = [], []
        for index, line in enumerate(text.split("\n")):
            is_eligible = line.strip() and len(line) >= min_chars
            if is_eligible and any(
                is_within_edit_distance(line, other, max_edits) for other in seen_lines
            ):
                removed_indices.append(index)
            else:
                retained_lines.append(line)
            if is_eligible:
                seen_lines.add(line)
        yield "\n".join(retained_lines), removed_indices


@pytest.mark.parametrize(
    "max_edits, longest, min_chars", [(0, 9, 1), (1, 12, 1), (1, 400, 1), (2, 14, 4)]
)
def test_line_deduplication_matches_brute_force(spark, max_edits, longest, min_chars):
    rng = random.Random(longest)
    alphabet = "ab é😀"
    base_lines = [rng.choices(alphabet, k=rng.randint(0, longest)) for _ in range(90)]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3), alphabet)
        )
        for _ in range(500)
    ]
    texts = ["\n".join(lines[n : n + 5]) for n in range(0, len(lines), 5)]
    actual = index_by_id(
        remove_repeated_lines(documents(spark, texts), max_edits, min_chars)
    )
    for doc_id, expected in enumerate(brute_force(texts, max_edits, min_chars)):
        assert (actual[doc_id].text, actual[doc_id].removed_lines) == expected


def test_counts_transposition_as_two_edits_and_handles_long_lines_and_skew(
    spark, override
):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    override(Limit.UNSALTED_BYTES, 0)
    override(Limit.TASK_ROWS, 100)
    near_duplicates = [f"page {chr(0x4E00 + n)} of the report" for n in range(600)]
    texts = [
        "one ab two",
        "one ba two",
        LONG_TEXT,
        f"{LONG_TEXT[:777_777]}#{LONG_TEXT[777_777:]}",
        *near_duplicates,
    ]
    deduplicated = drop_repeated_lines(documents(spark, texts + near_duplicates))
    assert sorted(index_by_id(deduplicated)) == [0, 1, 2, 4]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    rows_by_id = index_by_id(remove_repeated_lines(docs))
    assert sorted(rows_by_id) == EDGE_CASE_IDS
    actual = [
        (rows_by_id[n].text, rows_by_id[n].n_lines, rows_by_id[n].removed_lines)
        for n in (1, 2, 3, 2**62)
    ]
    assert actual == [(None, 0, []), ("", 1, []), (" \t\n\n", 3, []), ("", 1, [0])]
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert {
        n: row.removed_lines for n, row in index_by_id(deduplicated).items()
    } == dict.fromkeys(EDGE_CASE_IDS[:-1], "mine")


def test_removes_all_duplicate_lines_from_sample_data(spark, sample_dir):
    rows = queries.repeated_lines(spark, sample_dir).collect()
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_lines = {
        line
        for doc in stored(sample_dir, "documents")
        for line in doc["text"].split("\n")
    }
    assert (
        0.95 * len(distinct_lines)
        < len(retained_lines)
        == len(set(retained_lines))
        < len(distinct_lines)
    )
