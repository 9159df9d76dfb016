"""Detect near-duplicate documents with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007)."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    struct,
)

from methweave.llm.batches import group_start_mask, rebatch_by_group
from methweave.llm.components import (
    EDGE_SCHEMA,
    to_edge_batch,
    reduce_to_stars,
    with_component_leaders,
)
from methweave.llm.frames import row_key, scratch_tables, salted_join, store
from methweave.llm.tiles import assign_tiles

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_SHINGLES_IN_MEMORY = 1 << 18
_MAX_EDGES_IN_MEMORY = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16
# Tiles up to this size are processed together, larger ones individually. The threshold does not affect the clusters.
_SMALL_TILE_THRESHOLD = 1024
# Approximate number of fingerprint comparisons that cost as much as shuffling one row.
_PAIRS_PER_ROW = 200
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_rows: int = 16384,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within Hamming distance ``max_distance``.

    The search is exact, so no matching pair is missed. For each input row, returns ``doc_id``, ``row_key``,
    ``fingerprint`` (64 bits in a long), ``component_id`` (the smallest id in the cluster) and ``kept`` (true for one
    document per cluster). Buckets with more than ``max_bucket_rows`` distinct fingerprints are split across tasks,
    which does not change the result.

    A null or empty text has fingerprint zero and is clustered like any other. Long texts are not truncated. Null ids
    sort last, so ``component_id`` is null only if every id in the cluster is null. Different texts with the same id
    are ordered by ``row_key``; rows with the same id and text get identical results. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words must be positive, and max_distance between 0 and 63"
        )
    fingerprint_udf = arrow_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    fingerprints_df = store(
        docs.select(
            "doc_id", row_key().alias("row_key"), fingerprint_udf("text").alias("node")
        )
    )
    member_key = struct(isnull("doc_id").alias("anonymous"), "doc_id", "row_key")

    with scratch_tables(docs.sparkSession) as materialize:
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(
                F.min(member_key).alias("member"), count("*").alias("n_rows")
            )
        )
        masks = lit(block_masks(max_distance, nodes_df.count())).cast("array<long>")
        node_masks_df = nodes_df.select("node", explode(masks).alias("mask"))
        tiles_df = assign_tiles(
            node_masks_df.selectExpr("xxhash64(mask, node & mask) AS bucket", "node"),
            max_bucket_rows,
            materialize,
        )
        edges_df = tiles_df.select("tile", "node").mapInArrow(
            partial(_link_near_duplicates, max_distance=max_distance), EDGE_SCHEMA
        )
        clusters_df = with_component_leaders(nodes_df, edges_df).drop("member")

    return salted_join(fingerprints_df, clusters_df, "node", ["row_key"]).select(
        "doc_id",
        "row_key",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        col("leader").eqNullSafe(member_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return exactly one row of ``docs``, with all of its columns, per :func:`cluster_by_simhash` cluster."""
    leaders_df = cluster_by_simhash(docs, shingle_words, max_distance).filter("kept")
    leader_keys_df = leaders_df.select(
        concat_ws(":", "row_key", "doc_id").alias("identity")
    ).distinct()
    keyed_df = docs.select(
        struct("*").alias("doc"), concat_ws(":", row_key(), "doc_id").alias("identity")
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(
            col("doc").dropFields("text").cast("string")
        )
    )
    # Each task drops duplicates before the shuffle. A semi-join would be pushed below that step and shuffle them all.
    return (
        keyed_df.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(leader_keys_df, "identity")
        .select("doc.*")
    )


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` bits match under at least one.

    With ``b`` blocks, at least ``b - max_distance`` blocks are identical by the pigeonhole principle. More blocks mean
    more masks but smaller buckets, so the block count is chosen to minimize the estimated cost for ``n_fingerprints``.
    The choice does not affect which pairs match.
    """

    def estimate_cost(n_blocks: int) -> float:
        bucket_size = n_fingerprints / 2 ** (
            _FINGERPRINT_BITS * (n_blocks - max_distance) / n_blocks
        )
        return math.comb(n_blocks, max_distance) * (_PAIRS_PER_ROW + bucket_size / 2)

    n_blocks = min(range(max_distance + 1, _FINGERPRINT_BITS + 1), key=estimate_cost)
    blocks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(
            _FINGERPRINT_BITS * i // n_blocks for i in range(n_blocks + 1)
        )
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
    return pa.array(
        [
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in lowercased
        ],
        pa.int64(),
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # Normalize whitespace to single spaces so that every shingle is a slice of the text.
    normalized = b" ".join(text.split())
    if not normalized:
        return 0
    word_bounds = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(word_bounds) - 1)
    starts = word_bounds[:-width]
    ends = word_bounds[width:] - 1
    hash_fn = xxhash.xxh64_intdigest
    byte_counts = np.zeros(8 * 256)
    for chunk_start in range(0, len(starts), _MAX_SHINGLES_IN_MEMORY):
        chunk = slice(chunk_start, chunk_start + _MAX_SHINGLES_IN_MEMORY)
        hashes = [
            hash_fn(normalized[start:end], _SEED)
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        bin_indices = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + np.arange(
            0, 8 * 256, 256
        )
        byte_counts += np.bincount(bin_indices.ravel(), minlength=8 * 256)
    bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts), bitorder="little"),
        "little",
        signed=True,
    )


def _link_near_duplicates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield only the edges needed to connect the near-duplicate fingerprints within each tile."""
    for batch in rebatch_by_group(batches, "tile"):
        tile_ids, fingerprints = batch["tile"].to_numpy(), batch[
            "node"
        ].to_numpy().view(np.uint64)
        starts = np.flatnonzero(group_start_mask(tile_ids))
        sizes = np.diff(starts, append=len(tile_ids))
        is_large = sizes > _SMALL_TILE_THRESHOLD
        in_small_tile = np.repeat(~is_large, sizes)
        edges = [
            _link_small_tiles(
                tile_ids[in_small_tile], fingerprints[in_small_tile], max_distance
            )
        ]
        edges += [
            _link_large_tile(fingerprints[start:][:size], max_distance)
            for start, size in zip(starts[is_large], sizes[is_large])
        ]
        yield to_edge_batch(reduce_to_stars(np.hstack(edges).view(np.int64)))


def _link_small_tiles(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return edges for many small tiles at once, comparing all pairs within each tile at increasing row offsets."""
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    rows = np.arange(len(tile_ids))
    offset = 1
    edges, n_edges = [np.empty((2, 0), np.uint64)], 0
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matched_rows = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
            <= max_distance
        ]
        edges.append(
            np.stack([fingerprints[matched_rows], fingerprints[matched_rows + offset]])
        )
        n_edges = n_edges + len(matched_rows)
        offset = offset + 1
        if n_edges > _MAX_EDGES_IN_MEMORY:
            edges = [reduce_to_stars(np.hstack(edges))]
            n_edges = 0
    return np.hstack(edges)


def _link_large_tile(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return edges for one large tile, finding each component by breadth-first search from a seed.

    Visited fingerprints are removed from the candidates, which avoids all-pairs comparison within dense clusters.
    """
    unvisited = fingerprints
    edges = [np.empty((2, 0), np.uint64)]
    while len(unvisited) > 1:
        seed = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            batch_size = max(_PAIR_BATCH_SIZE // len(unvisited), 1)
            is_neighbour = (
                np.bitwise_count(frontier[:batch_size, None] ^ unvisited).min(axis=0)
                <= max_distance
            )
            frontier = frontier[batch_size:]
            if is_neighbour.any():
                neighbours = unvisited[is_neighbour]
                unvisited = unvisited[~is_neighbour]
                frontier = np.concatenate([frontier, neighbours])
                edges.append(np.stack([neighbours, np.full_like(neighbours, seed)]))
    return np.hstack(edges)
