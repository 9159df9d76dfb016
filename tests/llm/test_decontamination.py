"""Test benchmark decontamination against a brute-force comparison of all document-item pairs."""

import random
import re
from collections import Counter

import pytest

from methweave.llm import decontamination, frames, queries
from methweave.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_contamination,
    word_shingles,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import random_text, collect_row_counts


@pytest.fixture(scope="module")
def items(table):
    return (
        lambda rows: table(rows).drop("item_id").withColumnRenamed("doc_id", "item_id")
    )


def brute_force(doc_rows, item_rows):
    def iter_shingle_sets(rows):
        for row_id, text in set(rows):
            if words := re.findall(r"[^\W_]+", (text or "").lower()):
                yield row_id, {
                    tuple(words[start : start + 5])
                    for start in range(max(len(words) - 4, 1))
                }

    item_sets = list(iter_shingle_sets(item_rows))
    scores = (
        (doc_id, item_id, len(doc_set & item_set) / len(item_set))
        for doc_id, doc_set in iter_shingle_sets(doc_rows)
        for item_id, item_set in item_sets
    )
    return Counter(score for score in scores if score[2] >= 0.8)


def make_contaminated_corpus():
    """Generate variable-length items, some sharing an instruction prefix, and documents with partial or full copies."""
    rng = random.Random(0)
    instruction = "Which of the following statements is true?"
    item_rows = [
        (
            n,
            f"{instruction * (n % 2)} {random_text(n, rng.choice([5, 9, 14, 60, 300]))}",
        )
        for n in range(40)
    ]
    doc_rows = [(0, f"{instruction} {random_text(99, 50)}")]
    for doc_id in range(1, 160):
        words = rng.choice(item_rows)[1].split()
        passage = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.05))])
        doc_rows.append(
            (
                doc_id,
                f"{random_text(100 + doc_id, rng.choice([0, 30, 3000]))} {passage} {random_text(doc_id, 2)}",
            )
        )
    return doc_rows, item_rows


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 0])
def test_partial_copies_match_brute_force_with_and_without_broadcast(
    table, items, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    doc_rows, item_rows = make_contaminated_corpus()
    expected = brute_force(doc_rows, item_rows)
    assert 50 < len(expected) < 140 and any(score == 0.8 for _, _, score in expected)
    matches_df = find_contamination(table(doc_rows), items(item_rows))
    assert (
        collect_row_counts(matches_df, "doc_id", "item_id", "containment") == expected
    )


def test_handles_edge_case_rows_without_python_udfs(table, items, monkeypatch):
    plans, original_store = [], frames.store

    def store_spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, *args)

    monkeypatch.setattr(frames, "store", store_spy)
    question = random_text(1, 12, "abcdefgh")
    item_rows = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, "?!"),
        (4, "two words"),
    ]
    doc_rows = [
        (1, None),
        (2, ""),
        *[(3, question.upper().replace(" ", "!!\n"))] * 2,
        (3, "clean, although it shares an id and has two words"),
        (None, "Two words."),
        (4, f"{random_text(2, 100_000)} {question}"),
    ]
    docs_df = table(doc_rows)
    matches_df = find_contamination(docs_df, items(item_rows))
    assert collect_row_counts(
        matches_df, "doc_id", "item_id", "containment"
    ) == brute_force(doc_rows, item_rows)
    expected_report = [(1, 0), (2, 0), (3, 2), (3, 2), (3, 0), (None, 1), (4, 2)]
    assert collect_row_counts(
        build_contamination_report(docs_df, matches_df), "doc_id", "n_items"
    ) == Counter(expected_report)
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        [*doc_rows[:2], doc_rows[4]]
    )
    assert plans and not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_word_shingles_handles_short_and_very_long_texts(table):
    docs_df = table(
        enumerate([None, "?", "A b", "a, B c", "a b c d", "w " * 2_000_000])
    )
    shingles_df = docs_df.select("doc_id", word_shingles(docs_df.text, 3).alias("runs"))
    summary_df = shingles_df.selectExpr(
        "doc_id", "size(runs) AS n", "array_join(slice(runs, 1, 2), '|') AS first"
    )
    expected = [
        (0, ""),
        (0, ""),
        (1, "a b"),
        (1, "a b c"),
        (2, "a b c|b c d"),
        (1_999_998, "w w w|w w w"),
    ]
    assert collect_row_counts(summary_df) == Counter(
        (doc_id, *values) for doc_id, values in enumerate(expected)
    )


def test_empty_inputs_produce_no_matches(table, items):
    rows = [(1, random_text(0, 9))]
    assert find_contamination(table([]), items(rows)).collect() == []
    assert find_contamination(table(rows), items([])).collect() == []


def test_query_matches_brute_force_and_reference_sql(spark, corpus_dir, stated):
    doc_rows = list(
        collect_row_counts(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    expected = brute_force(
        doc_rows,
        collect_row_counts(
            queries.read_table(spark, corpus_dir, "benchmark"), "item_id", "text"
        ),
    )
    n_items = Counter(doc_id for doc_id, _, _ in expected)
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_same_rows(result_df, stated(queries.BENCHMARK_CONTAMINATION_SQL))
    report = collect_row_counts(result_df, "doc_id", "contaminated", "n_items")
    assert n_items and report == Counter(
        (doc_id, doc_id in n_items, n_items[doc_id]) for doc_id, _ in doc_rows
    )
