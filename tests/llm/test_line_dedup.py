"""Tests for line deduplication, checked against brute-force counts, and for the line index lifecycle."""

import hashlib
import random
import re
from collections import Counter

import pytest

from methweave.llm import queries
from methweave.llm.line_dedup import (
    LineIndex,
    drop_frequent_lines,
    explode_hashed_lines,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import collect_row_counts

COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def brute_force(rows, min_docs, indexed_rows=None):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    documents = {(doc_id, text or "") for doc_id, text in indexed_rows or rows}
    doc_frequencies = Counter(
        key
        for _, text in documents
        for key in set(map(normalize, text.split("\n"))) - {""}
    )
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_frequencies[normalize(line)] < min_docs
        ]
        results[
            doc_id,
            len(lines),
            len(lines) - len(retained_lines),
            "\n".join(retained_lines),
        ] += 1
    return results


def test_edge_case_rows_match_brute_force(table):
    rows = [
        (1, "Menu\nfirst\n\nÉté\n"),
        (2, " \tMENU\r\n\nété\n\xa0menu\nmenu"),
        (None, "menu"),
        (None, "\x0bmenu\x0c\nété\n \n"),
        (3, None),
        (4, ""),
        *[(5, "in one document\nin one document\nMenu")] * 4,
        (5, "in one document"),
        (6, "\n".join(f"line {i}\nmenu" for i in range(40_000))),
    ]
    docs = table(rows)
    result = drop_frequent_lines(docs, min_docs=3)
    assert collect_row_counts(result, *COLUMNS) == brute_force(rows, 3)
    assert result.select("doc.*").columns == docs.columns


def test_batches_are_counted_once_across_compactions_and_restarts(
    spark, table, tmp_path
):
    rng = random.Random(0)
    indexed_rows = []
    index_dir = str(tmp_path / "line index")
    index = LineIndex(spark, index_dir, min_docs=4, runs_per_level=2, buckets=2)
    for batch_id, expected_levels in enumerate([[0], [1], [1, 0], [2]]):
        rows = [
            (10 * batch_id + i, "\n".join(rng.choices("abcdefghijklmno", k=4)))
            for i in range(5)
        ]
        indexed_rows += rows
        assert collect_row_counts(
            index.dedup_batch(table(rows), batch_id), *COLUMNS
        ) == brute_force(rows, 4, indexed_rows)
        assert [run.level for run in index.runs()] == expected_levels
        if batch_id == 2:
            index = LineIndex(spark, index_dir, min_docs=4, runs_per_level=2)
            assert collect_row_counts(
                index.dedup_batch(table(rows), batch_id), *COLUMNS
            ) == brute_force(rows, 4, indexed_rows)
    # Compaction supersedes the two runs from before the restart, but only the instance that wrote them may delete them.
    assert len(list((tmp_path / "line index").glob("run-*"))) == 3
    with pytest.raises(ValueError, match="min_docs=4"):
        LineIndex(spark, index_dir, min_docs=5)


def test_batch_lookup_uses_bucketed_sort_merge_joins(spark, table, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_docs=2, buckets=2)
    for batch_id in range(2):
        index.add(
            explode_hashed_lines(table([(batch_id, f"shared\nown {batch_id}")])),
            batch_id,
        )
    assert [row.n_docs for row in index.frequent_lines().collect()] == [2]
    totals = index.new_totals(explode_hashed_lines(table([(2, "shared\nown 0\nnew")])))
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 4
    assert sorted(row.n_docs for row in totals.collect()) == [1, 2]


def test_empty_input(table):
    assert drop_frequent_lines(table([])).collect() == []


def test_query_matches_brute_force_and_reference_sql(spark, corpus_dir, stated):
    rows = list(
        collect_row_counts(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    expected = Counter(
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in brute_force(rows, 10)
    )
    result = queries.frequent_lines(spark, corpus_dir)
    assert collect_row_counts(result) == expected
    assert_same_rows(result, stated(queries.FREQUENT_LINES_SQL))
