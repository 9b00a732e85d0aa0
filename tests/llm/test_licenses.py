import random

import pyarrow as pa
import pytest

from clickrank.llm import queries
from clickrank.llm.license_texts import GNU_NOTICE, PERMISSIVE_NOTICES
from clickrank.llm.licenses import scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    index_by_id,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    run_named_sql,
    table,
)


def templates(spark, rows):
    return table(spark, rows, label=pa.string(), text=pa.string())


def brute_force(words, notices, percent):
    bigrams, matches = list(zip(words, words[1:])), []
    for label, notice in notices.items():
        notice_bigrams, window_size = (
            set(zip(notice, notice[1:])),
            (len(notice) - 1) * (200 - percent) // 100,
        )
        for start, first_bigram in enumerate(bigrams):
            common = notice_bigrams & set(bigrams[start : start + window_size])
            if first_bigram in notice_bigrams and 100 * len(common) >= percent * len(
                notice_bigrams
            ):
                end = max(bigrams.index(bigram, start) for bigram in common) + 2
                n_unmatched = sum(
                    bigram not in notice_bigrams for bigram in bigrams[start : end - 1]
                )
                priority = (
                    len(common) / (len(notice_bigrams) + n_unmatched),
                    end - start,
                )
                matches.append(
                    (start, end, label, len(common) / len(notice_bigrams), priority)
                )

    def suppresses(a, b):
        return a[0] < b[1] and b[0] < a[1] and a[4] > b[4]

    return sorted(
        match[:4]
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_license_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    alphabet = list("abcdefghijkl")
    notices = {
        f"t{n}": rng.choices(alphabet, k=size)
        for n, size in enumerate((4, 5, 9, 9, 16, 20))
    }
    texts = []
    for notice in list(notices.values()) * 15:
        prefix, suffix = (rng.choices(alphabet, k=rng.randint(0, 50)) for _ in "ab")
        texts.append(
            prefix
            + apply_random_edits(rng, notice, rng.randint(0, 3), alphabet)
            + suffix
        )
    rows = [(label, " ".join(words)) for label, words in notices.items()]
    invalid_rows = [(None, "a b"), ("null", None), ("short", "a")]
    docs = documents(spark, map(" ".join, texts))
    actual = index_by_id(
        scan_licenses(docs, templates(spark, rows * 2 + invalid_rows), percent)
    )
    for doc_id, words in enumerate(texts):
        assert list(map(tuple, actual[doc_id].matches)) == brute_force(
            words, notices, percent
        )


def test_distinguishes_similarly_worded_licenses(spark):
    lgpl_notice = GNU_NOTICE.format("GNU Lesser General Public License").replace(
        "program", "library"
    )
    agpl_notice = GNU_NOTICE.format("GNU Affero General Public License")
    cases = {
        "We waive all rights to this work. There are no rights reserved.": [],
        "Data under CC BY 4.0, from a survey run by NC State": ["cc-by"],
        lgpl_notice: ["lgpl"],
        f"{lgpl_notice} Tools: {agpl_notice}": ["agpl", "lgpl"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
        "a Creative Commons Attribution-NonCommercial-ShareAlike license": [
            "cc-by-nc-sa"
        ],
        f"All rights reserved. {' '.join(PERMISSIVE_NOTICES['bsd'])}": [
            "bsd",
            "rights-reserved",
        ],
        "All rights reserved. " * 20_000: ["rights-reserved"],
    }
    actual = index_by_id(scan_licenses(documents(spark, cases)))
    assert [actual[n].labels for n in range(len(cases))] == list(cases.values())
    assert len(actual[len(cases) - 1].matches) == 20_000


def test_detects_license_names_and_standard_notices(spark):
    texts = [
        "MIT-License; cc_by CC BY-NC, the GNU\nGeneral Public LICENSE",
        "submit license, mit licensed, émit license, MİT license, apache",
        "# Redistribution and use in source and binary\n# forms, with or without changes, are\n"
        "# permitted provided that the following conditions are met:",
        f"{LONG_TEXT} Apache License",
    ]
    actual = index_by_id(scan_licenses(documents(spark, texts)))
    assert actual[0][1:6] == (12, 4, 0, 8, ["cc-by", "gpl", "mit"])
    assert (actual[0].labels, actual[0].score) == (
        ["cc-by", "cc-by-nc", "gpl", "mit"],
        1,
    )
    assert actual[1][1:] == (9, 0, None, None, [], [], [], 0)
    assert (actual[2].n_named, actual[2].labels) == (0, ["bsd"]) and 0.8 < actual[
        2
    ].score < 1
    assert (actual[3].first_word, actual[3].labels) == (150_000, ["apache"])


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = index_by_id(scan_licenses(docs, templates(spark, []), names={}))
    assert [actual[n].n_words for n in EDGE_CASE_IDS] == [150_000, 0, 0, 0, 60, 5, 60]
    assert {(row.score, *row.labels) for row in actual.values()} == {(0,)}
    assert scan_licenses(docs.limit(0)).collect() == []


def test_sample_data_license_mentions_match_sql(spark, sample_dir):
    rows = sorted(queries.license_mentions(spark, sample_dir).collect())
    assert [row[:6] for row in rows] == run_named_sql(sample_dir, "license_names")
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
