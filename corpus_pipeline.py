"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages but the
last return the columns of ``docs``. Edge cases and empty input are handled as documented by the stage's operator,
and columns that a stage does not use pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from methweave.llm.decontamination import drop_contaminated, find_contamination
from methweave.llm.frames import scratch_tables, store
from methweave.llm.language import filter_by_language, train_language_model
from methweave.llm.line_dedup import drop_frequent_lines
from methweave.llm.packing import pack_documents
from methweave.llm.queries import read_table
from methweave.llm.simhash import drop_near_duplicates
from methweave.llm.tokens import get_tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels in ``docs`` and drop documents that clearly match no known language.

    Documents whose text is null or has no letters are dropped. A null ``lang`` does not cause a row to be dropped,
    unless no row has a language.
    """
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and update ``n_chars``.

    All rows are kept, and null text becomes an empty string.
    """
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    deduped_df = drop_frequent_lines(docs, min_docs=10)
    return deduped_df.select(
        *(
            updated_columns.get(name, col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance of at most 4), keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, find_contamination(docs, benchmark_df, shingle_words=5, threshold=0.8)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all of ``docs`` into 1,024-token sequences and return the document chunks with their token ids."""
    return pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), max_tokens=1024
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
