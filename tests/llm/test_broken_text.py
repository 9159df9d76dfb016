"""Test that a document containing invalid UTF-8 does not fail a job over the whole corpus."""

import pytest
from pyspark.sql.functions import col, make_valid_utf8

import corpus_pipeline
from methweave.llm import queries
from tests.llm.made_up import random_text, collect_row_counts

# Deliberately malformed test data: an invalid byte, a truncated character, a surrogate and an overlong encoding.
INVALID_UTF8_SEQUENCES = (b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf")
TEXTS = [
    INVALID_UTF8_SEQUENCES[doc_id % 4]
    + random_text(doc_id, 80, "abcdefgh" if doc_id % 2 else "nopqrstu").encode()
    + INVALID_UTF8_SEQUENCES[doc_id % 4]
    for doc_id in range(8)
]


@pytest.fixture(scope="module")
def corpora(table, tmp_path_factory):
    """Return the paths of the corrupted corpus and of a copy with each invalid sequence replaced by U+FFFD."""
    rows = [(doc_id, text, f"x{doc_id % 2}") for doc_id, text in enumerate(TEXTS)]
    docs_df = table(rows, "doc_id long, text binary, lang string").withColumn(
        "text", col("text").cast("string")
    )
    corpus_paths = []
    for text_col in (col("text"), make_valid_utf8("text")):
        path = tmp_path_factory.mktemp("corpus")
        corpus_df = docs_df.withColumn("text", text_col)
        corpus_df.write.parquet(f"{path}/documents.parquet")
        corpus_df.filter("doc_id = 0").selectExpr(
            "doc_id AS item_id", "text"
        ).write.parquet(f"{path}/benchmark.parquet")
        corpus_paths.append(str(path))
    return corpus_paths


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.packed_pieces,
        queries.benchmark_contamination,
        queries.document_licenses,
    ],
)
def test_character_operators_treat_invalid_utf8_as_replacement_character(
    spark, corpora, query
):
    corrupted_rows, sanitized_rows = (
        sorted(query(spark, path).collect()) for path in corpora
    )
    assert corrupted_rows == sanitized_rows
    assert {row.doc_id for row in corrupted_rows} == set(range(len(TEXTS)))


def test_substring_dedup_uses_raw_bytes(spark, corpora):
    sizes = collect_row_counts(
        queries.repeated_substrings(spark, corpora[0]), "doc_id", "n_bytes"
    )
    assert set(sizes) == set(enumerate(map(len, TEXTS)))


def test_pipeline_packs_all_uncontaminated_documents(spark, corpora):
    packed_ids = collect_row_counts(corpus_pipeline.run(spark, corpora[0]), "doc_id")
    assert set(packed_ids) == {(doc_id,) for doc_id in range(1, len(TEXTS))}
