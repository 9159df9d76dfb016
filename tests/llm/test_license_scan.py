"""Tests for patience diff alignment and license detection."""

from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from methweave.llm import queries
from methweave.llm.license_scan import find_licenses
from methweave.llm.license_templates import TEMPLATES, LicenseTemplate
from methweave.llm.patience import align_words, longest_increasing_subsequence
from tests.llm.made_up import random_text, collect_row_counts

WORDS = st.lists(st.sampled_from("abcdefgh"), max_size=25)


def collect_license_matches(table, texts, *args):
    return [
        row.matches
        for row in sorted(find_licenses(table(enumerate(texts)), *args).collect())
    ]


@settings(max_examples=100)
@given(st.permutations(range(12)))
def test_longest_increasing_subsequence_matches_dynamic_programming(values):
    lis_lengths = {}
    for value in values:
        lis_lengths[value] = 1 + max(
            (length for prev, length in lis_lengths.items() if prev < value), default=0
        )
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert len(subsequence) == max(lis_lengths.values())
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(subsequence))


@settings(max_examples=200)
@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align_words(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert align_words(left, left) == [(i, i) for i in range(len(left))]


def test_aligns_repeated_words_between_anchors():
    left = "x the A y the z B u the".split()
    right = "the q A the B the r".split()
    assert align_words(left, right) == [(1, 0), (2, 2), (4, 3), (6, 4), (8, 5)]


def test_each_template_matches_only_its_own_license(table):
    matches_by_doc = collect_license_matches(
        table,
        [
            f"{random_text(1, 30)} the of {t.text} and the {random_text(2, 30)}"
            for t in TEMPLATES
        ],
    )
    assert [
        [(m.license, m.coverage) for m in matches] for matches in matches_by_doc
    ] == [[(t.license, 1)] for t in TEMPLATES]


def test_edited_scattered_and_repeated_license_text(table):
    words = TEMPLATES[0].text.split()
    edited = "\n# ".join(
        "EDIT" if i % 10 == 5 else word.upper() for i, word in enumerate(words)
    )
    notice = "Released under the MIT licence"
    texts = [
        edited,
        " ".join(words[: len(words) // 2]),
        " ".join(reversed(words)),
        " ".join(f"{word} {random_text(0, 5)}" for word in words),
        "Released under the Acme License. Licensed under the Apache License, Version 1.1.",
        f"🙂 {notice}. {random_text(3, 200_000)} {notice}; all rights reserved",
    ]
    matches_by_doc = collect_license_matches(table, texts)
    assert [(m.license, m.coverage) for m in matches_by_doc[0]] == [
        ("MIT", pytest.approx(0.9, abs=0.02))
    ]
    assert matches_by_doc[1:5] == [[]] * 4
    assert [texts[5][m.start : m.end] for m in matches_by_doc[5]] == [
        notice,
        notice,
        "all rights reserved",
    ]


def test_edge_case_rows_with_custom_templates(table):
    custom_templates = [
        LicenseTemplate("Own", "x", "Nur für den Hausgebrauch"),
        LicenseTemplate("Tie", "x", "nur für den Hausgebrauch"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, "NUR FÜR DEN HAUSGEBRAUCH"),
        *[(3, "nur für den hausgebrauch!")] * 2,
    ]
    result = find_licenses(table(rows), custom_templates).selectExpr(
        "doc_id", "array_join(matches.license, ',') AS names"
    )
    assert collect_row_counts(result) == Counter(
        [(1, ""), (2, ""), (None, "Own"), (3, "Own"), (3, "Own")]
    )
    assert collect_license_matches(table, []) == []


def test_query_finds_license_notices_in_corpus(spark, corpus_dir):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    texts = dict(
        queries.read_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.document_licenses(spark, corpus_dir).collect()
    assert len(rows) == len(texts) and {row.license for row in rows} == {
        *license_by_phrase.values(),
        None,
    }
    for row in rows:
        assert {
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in texts[row.doc_id]
        } <= {m.license for m in row.matches}
        assert not row.matches or any(
            word in texts[row.doc_id].lower() for word in ("licens", "reserved")
        )
