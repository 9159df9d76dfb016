"""Detect benchmark items in documents with size-partitioned MinHash containment search (after Zhu et al., 2016).

A short item contained in a long document has low Jaccard similarity to it, so a fixed-length signature cannot find
it. Documents and items are therefore partitioned by shingle count, and each pair of partitions gets its own signature
depth. Signatures are bottom-k MinHash: the smallest hashes of a shingle set.

* An item's signature has one more hash than the number of shingles allowed to be missing, so any document that
  contains the item has at least one of them.
* A document's signature is deep enough, given both sizes, to include such a hash with high probability.

Candidate pairs that share a signature hash are verified on the exact shingles. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from methweave.llm.frames import (
    join_documents,
    count_by_key,
    let,
    row_key,
    scratch_tables,
    salted_join,
    store,
)
from methweave.workspace import BROADCAST_ROWS, broadcast_if_small

# Sizes within a partition differ by at most this factor, so all possible sizes fit in 100 partitions.
_PARTITION_RATIO, _MOST_PARTITIONS = 1.25, 100
# Shingles in more items than this are boilerplate, such as instructions, and are left out of signatures if possible.
_BOILERPLATE_ITEM_THRESHOLD = 8


def word_shingles(text: Column, width: int) -> Column:
    """Return all ``width``-word shingles, or one shingle for shorter texts. Words are lowercased letters and digits."""

    def build_shingles(words: Column) -> Column:
        # Fetch words by index, since a slice per shingle would copy the whole text every time.
        def shingle_at(word: Column, index: Column) -> Column:
            return concat_ws(
                " ", word, *(get(words, index + offset) for offset in range(1, width))
            )

        return transform(
            F.slice(words, 1, greatest(F.size(words) - width + 1, lit(1))), shingle_at
        )

    return let(
        array_remove(split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""),
        build_shingles,
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's shingles.

    ``items`` has ``item_id`` and ``text`` columns. Returns ``doc_id``, ``row_key``, ``item_id`` and the exact
    ``containment``. The false negative probability for a pair exactly at the threshold is at most ``miss_rate``.

    Documents and items whose text is null or has no words match nothing. An item shorter than one shingle matches only
    documents with exactly the same words. Long texts are not truncated. IDs may be null or non-unique, and rows with
    the same ID and text are deduplicated. If either input is empty, the result is empty.
    """
    if shingle_words < 1 or not (0 < threshold <= 1 and 0 <= miss_rate < 1):
        raise ValueError(
            "shingle_words must be positive, threshold in (0, 1] and miss_rate in [0, 1)"
        )
    doc_texts = docs.select("doc_id", "text")
    keyed_items = items.select("item_id", "text", xxhash64("text").alias("item"))

    with scratch_tables(docs.sparkSession) as store_scratch:
        shingle_sets = (
            keyed_items.select("item", "text")
            .distinct()
            .withColumn("set", _shingle_set("text", shingle_words))
        )
        sized_sets = shingle_sets.withColumn("size", F.size("set"))
        item_shingles = store_scratch(
            sized_sets.select("item", "size", explode("set").alias("shingle"))
        )
        item_index = store_scratch(
            _item_signatures(item_shingles, threshold, miss_rate)
        )
        n_hashes, max_depth = item_index.agg(
            count("*"), coalesce(F.max("depth"), lit(0.0))
        ).first()

        doc_signatures = _document_signatures(doc_texts, shingle_words, max_depth)
        if n_hashes <= BROADCAST_ROWS:
            hash_matches = doc_signatures.join(broadcast(item_index), "hash")
        else:
            hash_counts = store_scratch(
                count_by_key(doc_signatures, "hash").join(
                    item_index.select("hash").distinct(), "hash"
                )
            )
            hash_matches = salted_join(
                doc_signatures, item_index, "hash", ["row_key"], weights=hash_counts
            )
        candidates = store_scratch(
            hash_matches.filter("rank < depth * partition_size")
            .select("doc_id", "row_key", "item")
            .distinct()
        )

        candidate_docs = join_documents(
            doc_texts, candidates.select("doc_id", "row_key").distinct(), "left_semi"
        )
        doc_shingles = candidate_docs.withColumn(
            "shingle", explode(_shingle_set("doc.text", shingle_words))
        ).drop("doc")
        if item_shingles.count() <= BROADCAST_ROWS:
            item_hashes = broadcast(
                item_shingles.select(xxhash64("shingle").alias("hash"))
            )
            doc_shingles = doc_shingles.join(
                item_hashes, xxhash64("shingle") == col("hash"), "left_semi"
            )
        candidate_shingles = salted_join(
            candidates,
            item_shingles,
            "item",
            ["row_key"],
            weights=count_by_key(candidates, "item"),
        )
        shared_shingles = doc_shingles.distinct().join(
            candidate_shingles.drop("doc_id"), ["row_key", "shingle"]
        )
        scored_pairs = shared_shingles.groupBy("doc_id", "row_key", "item").agg(
            (count("*") / F.max("size")).alias("containment")
        )
        verified_pairs = store_scratch(
            scored_pairs.filter(col("containment") >= threshold)
        )

        item_ids = keyed_items.select("item", "item_id").distinct()
        matches = salted_join(
            verified_pairs,
            item_ids,
            "item",
            ["row_key"],
            weights=count_by_key(verified_pairs, "item"),
        )
        return store(matches.select("doc_id", "row_key", "item_id", "containment"))


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``containment`` for each row of ``docs``."""
    match_stats = matches.groupBy("doc_id", "row_key").agg(
        count("*").alias("n"), F.max("containment").alias("best")
    )
    return join_documents(
        docs.select("doc_id", "text"), match_stats, "left"
    ).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(best, 0) AS containment",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in ``matches`` from :func:`find_contamination`. Other rows are unchanged."""
    return join_documents(
        docs, matches.select("doc_id", "row_key"), "left_anti"
    ).select("doc.*")


def _shingle_set(text: str, width: int) -> Column:
    return array_distinct(word_shingles(col(text), width))


def _size_partition_bound(size: Column) -> Column:
    """Return the upper bound of the size partition that contains ``size``."""
    exponent = ceil(log(_PARTITION_RATIO, greatest(size, lit(1))))
    return greatest(ceil(F.pow(_PARTITION_RATIO, exponent)), size)


def _item_signatures(parts: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    """Return each ``item``'s signature ``hash`` values and the document search ``depth`` for its size partition.

    If a document shares ``s`` shingles with an item, the probability that none of them falls in the lowest ``depth``
    fraction of its hashes is at most ``(1 - depth) ** s``.
    """
    boilerplate = count_by_key(parts, "shingle").filter(
        col("n_rows") > _BOILERPLATE_ITEM_THRESHOLD
    )
    min_overlap = greatest(ceil(col("size") * threshold - 1e-9), lit(1))
    hashed_shingles = salted_join(
        parts, boilerplate, "shingle", ["item"], "left"
    ).select(
        "item",
        "size",
        "n_rows",
        min_overlap.alias("needed"),
        xxhash64("shingle").alias("hash"),
    )
    item_window = Window.partitionBy("item")
    frequency_rank = row_number().over(
        item_window.orderBy(desc_nulls_last("n_rows"), "hash")
    )
    # Drop boilerplate only as long as a matching document must still share at least one remaining shingle.
    eligible_shingles = hashed_shingles.withColumn("turn", frequency_rank).filter(
        "n_rows IS NULL OR turn >= needed"
    )
    ranked_shingles = eligible_shingles.select(
        "item",
        "hash",
        _size_partition_bound(col("size")).alias("partition"),
        (count("*").over(item_window) - col("size") + col("needed")).alias(
            "surely_shared"
        ),
        (
            row_number().over(item_window.orderBy("hash"))
            <= col("size") - col("needed") + 1
        ).alias("in_signature"),
    )
    depths = ranked_shingles.groupBy("partition").agg(
        (1 - F.pow(miss_rate, 1 / F.min("surely_shared"))).alias("depth")
    )
    signatures = ranked_shingles.filter("in_signature").join(
        broadcast_if_small(depths, _MOST_PARTITIONS), "partition"
    )
    return signatures.select("hash", "item", "depth")


def _document_signatures(doc_texts: DataFrame, width: int, depth: float) -> DataFrame:
    """Return each document's ``ceil(depth * partition_size)`` smallest shingle hashes with their ``rank``."""

    def build_signature(hashes: Column) -> Column:
        partition_size = _size_partition_bound(F.size(hashes))
        bottom_k = F.slice(
            sort_array(hashes), 1, ceil(partition_size * depth).cast("int")
        )
        return struct(
            partition_size.alias("partition_size"), bottom_k.alias("smallest")
        )

    hashes = array_distinct(
        transform(word_shingles(col("text"), width), lambda shingle: xxhash64(shingle))
    )
    keyed_docs = doc_texts.withColumn("row_key", row_key())
    signatures = keyed_docs.select(
        "doc_id", "row_key", inline(array(let(hashes, build_signature)))
    )
    return signatures.select(
        "doc_id",
        "row_key",
        "partition_size",
        posexplode("smallest").alias("rank", "hash"),
    )
