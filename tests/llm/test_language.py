"""Tests for the language classifier, including agreement with exact kernel ridge regression and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from methweave.llm import queries
from methweave.llm.language import filter_by_language, train_language_model
from tests.llm.made_up import random_text, collect_row_counts

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"xa": "abcdefg", "xb": "defghij", "xc": "ghijklö"}
EXAMPLES = [
    (lang, random_text(seed, 6, alphabet))
    for lang, alphabet in ALPHABETS.items()
    for seed in range(6)
]


def collect_predictions(model, table, texts):
    docs = table(enumerate(texts))
    rows = docs.select(
        "doc_id", model.predict(docs.sparkSession, col("text"))
    ).collect()
    return [tuple(prediction) for _, prediction in sorted(rows)]


@pytest.fixture(scope="module")
def model(table):
    ignored_rows = [(None, "abc"), ("xd", None), ("xd", ""), ("xd", "12 + 3")]
    return train_language_model(
        table([*EXAMPLES, *EXAMPLES[:4], *ignored_rows], LABELLED_SCHEMA), ridge=0.5
    )


def ngram_cosine_kernel(left, right):
    def extract_ngrams(text):
        data = text.lower().encode()
        return {
            data[start : start + size]
            for size in range(1, 5)
            for start in range(len(data) - size + 1)
        }

    return np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in map(extract_ngrams, right)]
            for a in map(extract_ngrams, left)
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    model, table
):
    train_texts = [text for _, text in EXAMPLES]
    test_texts = [random_text(seed, 3, "abcdefghijklÖ") for seed in range(50, 70)]
    targets = np.array(
        [[1 if lang == label else -1 for label in ALPHABETS] for lang, _ in EXAMPLES]
    )
    exp_logits = np.exp(
        8
        * ngram_cosine_kernel(test_texts, train_texts)
        @ np.linalg.solve(
            ngram_cosine_kernel(train_texts, train_texts) + 0.5 * np.eye(18), targets
        )
    )
    predicted_langs, scores = zip(*collect_predictions(model, table, test_texts))
    assert list(predicted_langs) == [
        list(ALPHABETS)[label_idx] for label_idx in exp_logits.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        exp_logits.max(axis=1) / exp_logits.sum(axis=1), abs=0.01
    )


def test_edge_case_texts(model, table):
    long_text = "0 " * 200_000 + random_text(99, 50, ALPHABETS["xb"])
    predictions = collect_predictions(
        model, table, [None, "", " 42 _!?", long_text, long_text, "猫"]
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3] == predictions[4] and predictions[3][0] == "xb"
    assert predictions[5] == ("xa", pytest.approx(1 / 3, abs=0.001))


def test_filter_drops_rejected_documents_and_preserves_columns(model, table):
    unambiguous_text = random_text(98, 40, ALPHABETS["xa"])
    docs = table(
        [
            (1, None),
            (2, "123"),
            (3, "猫と犬"),
            (4, unambiguous_text),
            (4, unambiguous_text),
            (None, unambiguous_text),
        ]
    )
    filtered = filter_by_language(docs, model)
    assert filtered.columns == docs.columns
    assert collect_row_counts(filtered, "doc_id", "score") == Counter(
        [(4, "extra"), (4, "extra"), (None, "extra")]
    )


def test_training_sample_is_bounded_and_independent_of_row_order(table):
    rows = [
        (lang, random_text(seed, 6, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(60)
    ]
    first, second = (
        train_language_model(table(train_rows, LABELLED_SCHEMA), texts_per_language=1)
        for train_rows in (rows, rows[::-1])
    )
    assert len(first.grams) < 3 * 4 * 60
    assert np.allclose(first.weights, second.weights)


def test_predicts_undetermined_without_training_data(table):
    untrained = train_language_model(table([], LABELLED_SCHEMA))
    assert collect_predictions(untrained, table, ["words"]) == [("und", 0.0)]
    assert collect_predictions(untrained, table, []) == []


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, tmp_path):
    docs = queries.read_table(spark, corpus_dir, "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "zz").otherwise(col("lang"))
    )
    masked.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(true_labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([0.5 <= row.score <= 1 for row in rows]) > 0.99
