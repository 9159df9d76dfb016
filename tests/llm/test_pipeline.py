"""End-to-end pipeline tests: each stage filters its input, and clean documents end up in the packed sequences."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from methweave.llm.frames import store
from methweave.llm.tokens import get_tokenizer_path
from methweave.workspace import create_literal_table
from tests.llm.made_up import random_text, collect_row_counts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text(100, 20)
CLEAN_TEXTS = {
    doc_id: random_text(doc_id, 200, "abcdefgh" if doc_id % 2 else "nopqrstu")
    for doc_id in range(12)
}


@pytest.fixture
def corpus(spark, table, tmp_path):
    def write_corpus(rows):
        table(rows, DOCUMENTS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = create_literal_table(
            spark, [(0, QUESTION)], "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_content(spark, corpus):
    rows = [
        (doc_id, f"{text}\nShare this page", f"x{doc_id % 2}", "web", None)
        for doc_id, text in CLEAN_TEXTS.items()
    ]
    rows += [
        rows[0],
        (20, None, "x0", None, None),
        (21, "12 + 34", "x1", None, 7),
        (22, CLEAN_TEXTS[3].upper(), None, None, 0),
        (None, CLEAN_TEXTS[4], "x0", None, 0),
        (23, f"{random_text(23, 900, 'abcdefgh')} {QUESTION}", "x1", None, 0),
    ]
    input_dir = corpus(rows)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, input_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            sorted(
                (row.doc_id for row in docs.collect()),
                key=lambda value: (value is None, value),
            )
        )
    assert doc_ids_by_stage == [[0, *CLEAN_TEXTS, 22, 23, None]] * 2 + [
        [*CLEAN_TEXTS, 23],
        [*CLEAN_TEXTS],
    ]
    assert set(collect_row_counts(docs, "doc_id", "text", "n_chars")) == {
        (doc_id, text, len(text)) for doc_id, text in CLEAN_TEXTS.items()
    }

    pieces = sorted(corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect())
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in CLEAN_TEXTS.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == text


def test_empty_corpus_produces_no_output(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
