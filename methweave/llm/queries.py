"""Predefined queries that each apply one operator to a full table in a corpus directory and report the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from methweave.llm.decontamination import build_contamination_report, find_contamination
from methweave.llm.embedding_dedup import cluster_embeddings
from methweave.llm.language import train_language_model
from methweave.llm.license_scan import find_licenses
from methweave.llm.line_dedup import drop_frequent_lines
from methweave.llm.packing import pack_documents
from methweave.llm.simhash import cluster_by_simhash
from methweave.llm.substring_dedup import remove_repeated_substrings
from methweave.llm.tokens import get_tokenizer_path
from methweave.session import apply_defaults, make_room
from methweave.sources.filesystem import FileSystem


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` and ensure the session has enough initial shuffle partitions for its size."""
    path = f"{corpus_dir}/{table_name}.parquet"
    make_room(apply_defaults(spark), FileSystem(spark, path).size(path))
    return spark.read.parquet(path)


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity 0.9 or higher, and its connected component."""
    return cluster_embeddings(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, corpus_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 3
    prediction = train_language_model(docs.filter(fold != 1)).predict(
        spark, col("text")
    )
    return docs.select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), inline(array(prediction))
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(
        read_table(spark, corpus_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
        1024,
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each document contains at least 80% of the five-word shingles of any benchmark item."""
    docs = read_table(spark, corpus_dir, "documents")
    return build_contamination_report(
        docs,
        find_contamination(docs, read_table(spark, corpus_dir, "benchmark"), 5, 0.8),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
    WITH worded AS (SELECT * EXCLUDE (text), regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
                    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
         shingled AS (SELECT DISTINCT doc_id, item_id, unnest([array_to_string(words[i : i + 4], ' ')
                                                               FOR i IN range(1, greatest(len(words) - 3, 2))]) AS run
                      FROM worded WHERE len(words) > 0),
         items AS (SELECT item_id, run, count(*) OVER (PARTITION BY item_id) AS size
                   FROM shingled WHERE item_id IS NOT NULL),
         matches AS (SELECT doc_id, count(*) / size AS share FROM shingled JOIN items USING (run)
                     GROUP BY doc_id, items.item_id, size HAVING share >= 0.8)
    SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
    FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""


def repeated_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document counts and a digest of the remaining text."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's best license match, if any, along with all of its matches."""
    return find_licenses(read_table(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"get(matches, 0).{field} AS {field}"
            for field in ("license", "category", "coverage")
        ),
        "bigint(size(matches)) AS n_matches",
        "matches",
    )


def frequent_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents and return per-document line counts and a digest of the remaining text."""
    deduplicated_df = drop_frequent_lines(
        read_table(spark, corpus_dir, "documents"), min_docs=10
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


FREQUENT_LINES_SQL = r"""
    WITH lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
                   FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
         keyed AS (SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
         marked AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM marked GROUP BY doc_id"""


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its cluster at a maximum Hamming distance of 4."""
    clusters_df = cluster_by_simhash(
        read_table(spark, corpus_dir, "documents"), shingle_words=4, max_distance=4
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )
