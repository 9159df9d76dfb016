"""Tests for suffix sorting and substring deduplication, checked against brute-force implementations."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from methweave.llm import queries
from methweave.llm.induced_sort import iter_sorted_suffixes
from methweave.llm.spill import BucketQueue
from methweave.llm.substring_dedup import remove_repeated_substrings
from tests.llm.made_up import random_text, collect_row_counts

REPETITIVE_TEXTS = st.lists(
    st.tuples(st.text("ab\x00", max_size=6), st.integers(1, 25)), max_size=8
).map(lambda parts: "".join(part * repeats for part, repeats in parts).encode())


@settings(max_examples=60)
@given(
    st.binary(max_size=200) | REPETITIVE_TEXTS,
    st.sampled_from([1, 7, 300]),
    st.sampled_from([2, 9, 1000]),
)
def test_suffix_order_and_lcp_match_naive_sort(text, max_lcp, block_size):
    suffix_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_order])
    ]
    blocks = list(
        iter_sorted_suffixes(np.frombuffer(text, np.uint8), max_lcp, block_size)
    )
    assert [position for block, _ in blocks for position in block] == suffix_order
    assert [length for _, block in blocks for length in block] == [
        min(length, max_lcp) for length in lcp_lengths
    ]


def test_bucket_queue_preserves_order_when_spilled_to_disk():
    records = np.stack([np.arange(1000) % 3, np.arange(1000)])
    with BucketQueue(block_size=2) as queue:
        for block in np.split(records, 100, axis=1):
            queue.push(block[0], block)
        assert np.hstack(list(queue.drain(1)))[1].tolist() == list(range(1, 1000, 3))
        assert np.hstack(list(queue.drain(0, newest_first=True)))[1].tolist() == list(
            range(999, -1, -3)
        )


def test_suffix_sort_uses_less_memory_than_full_suffix_array():
    text = np.random.default_rng(0).integers(0, 4, 2_000_000, np.uint8)
    tracemalloc.start()
    n_suffixes = sum(
        len(positions)
        for positions, _ in iter_sorted_suffixes(text, 20, block_size=4096)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == len(text)
    assert peak_bytes < 16 * len(text) / 2


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                is_removed[start : start + window] = True
            seen.add(data[start : start + window])
        span_bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            tuple(zip(span_bounds[::2], span_bounds[1::2])),
            retained_bytes,
        )
    return Counter(results[row] for row in rows)


def collect_results(df):
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in df.collect()
    )


def test_edge_case_rows_match_brute_force(table):
    passage = random_text(1, 60)
    long_text = random_text(2, 30_000)
    ascii_text = random_text(3, 80, "abcdefgh")
    rows = [
        (7, f"{random_text(4, 40)} {passage} {random_text(5, 9)}"),
        (-3, passage),
        (8, f"{passage}|{passage}"),
        (9, ascii_text),
        (10, f"<{ascii_text[5:104]}>"),
        (11, f"[{ascii_text[150:250]}]"),
        (12, "a" * 9000),
        (13, "xyz" * 40),
        (14, long_text),
        (15, long_text[90_000:] + long_text[:70_000]),
        # Concatenated, these two would repeat part of document 9; matches must not cross document boundaries.
        (16, ascii_text[:70]),
        (17, ascii_text[70:140]),
        (18, None),
        (19, ""),
        *[(20, random_text(6, 50))] * 3,
        (None, random_text(6, 70)),
        (21, "é" + ascii_text[::-1]),
        (22, "©" + ascii_text[::-1]),
    ]
    assert collect_results(remove_repeated_substrings(table(rows))) == brute_force(
        rows, 100
    )


@pytest.mark.parametrize("window", [3, 30])
def test_finds_all_repeats_with_skewed_anchors(table, window):
    rng = random.Random(window)
    common_phrase = random_text(7, 4)
    rows = [
        (
            i,
            f"{random_text(rng.randrange(9), 3)} {common_phrase} {random_text(rng.randrange(40), 6)}",
        )
        for i in range(60)
    ]
    assert collect_results(
        remove_repeated_substrings(table(rows), window, crowd=16, block_size=64)
    ) == brute_force(rows, window)


def test_deduplicates_passage_across_texts_with_same_doc_id(table):
    passage = random_text(8, 50, "abcdefgh")
    result = remove_repeated_substrings(
        table([(1, f"A{passage}B"), (1, f"C{passage}D")])
    ).collect()
    assert sorted(len(row.kept) for row in result) == [2, len(passage) + 2]


def test_empty_input(table):
    assert remove_repeated_substrings(table([])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    rows = list(
        collect_row_counts(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force(rows, 100)
    )
    assert (
        collect_row_counts(queries.repeated_substrings(spark, corpus_dir)) == expected
    )
