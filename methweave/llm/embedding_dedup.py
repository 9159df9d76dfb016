"""Near-duplicate detection for embeddings: lattice LSH generates candidate pairs, verified by exact cosine similarity.

Larger inputs need more hash tables. Tables are searched sequentially, so shuffle files on disk never hold more than
one table's copies of the vectors.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    monotonically_increasing_id,
    posexplode_outer,
    when,
)

from methweave.llm.batches import group_start_mask, rebatch_by_group
from methweave.llm.components import reduce_to_stars, with_component_leaders
from methweave.llm.frames import scratch_tables, salted_join
from methweave.llm.lattice import LatticeHash, probes_index_cell
from methweave.llm.tiles import BOTH_SIDES, assign_tiles

_IS_VALID_EMBEDDING = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""
_LINKS_SCHEMA = "node long, parent long, n_links long"
_HASH_BATCH_SIZE = 2048
_MAX_PAIRS_IN_MEMORY = 1 << 18


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    hashing: LatticeHash | None = None,
    part_rows: int = 256,
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least ``threshold`` into connected components.

    Pairs exactly at the threshold are found with probability ``recall``, more similar pairs with higher probability,
    and identical vectors always. ``hashing`` overrides the automatically planned hash tables. Returns one row per
    input row with ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest
    id in the component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    An ``embedding`` that is null, empty, all zeros or has null or non-finite elements is never linked, nor are vectors
    of different dimensions. Every row counts as a separate vector, even if the row or its id is duplicated. Null ids
    sort last, so ``component_id`` is null only if all ids in the component are null. Empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
    digest = when(
        expr(_IS_VALID_EMBEDDING),
        expr("struct(xxhash64(embedding), xxhash64(1, embedding))"),
    )
    hashed_df = vectors.select("vec_id", "embedding", digest.alias("digest"))

    with scratch_tables(vectors.sparkSession) as materialize:
        grouped = hashed_df.dropna(subset="digest").groupBy("digest", "embedding")
        counts_df = grouped.agg(
            F.min("vec_id").alias("member"), count("*").alias("n_rows")
        )
        # Materialize before assigning node ids, so that a retried task assigns the same ids to the same rows.
        with scratch_tables(vectors.sparkSession) as materialize_temp:
            distinct_df = materialize(
                materialize_temp(counts_df).withColumn(
                    "node", monotonically_increasing_id()
                )
            )
        hashing = hashing or LatticeHash.plan(distinct_df.count(), threshold, recall)
        link_dfs = [
            _search_hash_table(
                distinct_df, hashing, table, threshold, part_rows, materialize
            )
            for table in range(hashing.tables)
        ]
        links_df = reduce(DataFrame.union, link_dfs)

        degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes_df = distinct_df.drop("embedding").join(degrees_df, "node", "left")
        components_df = with_component_leaders(
            nodes_df,
            links_df.filter("node != parent").selectExpr("node AS child", "parent"),
        )

    valid_df = salted_join(
        hashed_df.drop("embedding").dropna(subset="digest"),
        components_df,
        "digest",
        ["vec_id"],
    ).selectExpr(
        "vec_id",
        "n_rows - 1 + coalesce(n_links, 0) AS n_links",
        "leader AS component_id",
    )
    invalid_df = hashed_df.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_df.union(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _search_hash_table(
    distinct_df: DataFrame,
    hashing: LatticeHash,
    table: int,
    threshold: float,
    part_rows: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find and materialize the links between vectors that collide in this hash table but in no earlier one."""
    cells = arrow_udf(
        lambda embeddings: _compute_probe_cells(embeddings, hashing, table),
        "array<long>",
    )("embedding")
    entries_df = distinct_df.select(
        "node", "n_rows", "embedding", posexplode_outer(cells).alias("probe", "bucket")
    )
    compare = partial(
        _compare_in_tiles, hashing=hashing, table=table, threshold=threshold
    )
    return materialize(
        assign_tiles(entries_df, part_rows, materialize).mapInArrow(
            compare, _LINKS_SCHEMA
        )
    )


def _normalize_embeddings(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct embedding length."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            embeddings.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_probe_cells(
    embeddings: pa.Array, hashing: LatticeHash, table: int
) -> pa.Array:
    """Return each vector's index cell followed by the neighbouring cells it probes."""
    cells = np.empty((len(embeddings), 1 + hashing.probes), np.int64)
    for start in range(0, len(embeddings), _HASH_BATCH_SIZE):
        for rows, unit_vectors in _normalize_embeddings(
            embeddings[start : start + _HASH_BATCH_SIZE]
        ):
            cells[start + rows] = hashing.cells(unit_vectors, table)
    return pa.ListArray.from_arrays(
        np.arange(len(embeddings) + 1) * cells.shape[1], cells.ravel()
    )


def _compare_in_tiles(
    batches: Iterable[pa.RecordBatch],
    hashing: LatticeHash,
    table: int,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Yield a link count and a parent node for each linked vector. Pairs are aggregated in the task, never shuffled."""
    for batch in rebatch_by_group(batches, "tile"):
        for rows, unit_vectors in _normalize_embeddings(batch["embedding"]):
            tiles, sides, nodes, row_counts, probes = (
                batch[name].to_numpy()[rows]
                for name in ("tile", "side", "node", "n_rows", "probe")
            )
            for pairs in _find_similar_pairs(
                unit_vectors, tiles, probes == 0, threshold
            ):
                query_rows, index_rows = pairs
                belongs_to_tile = (sides[query_rows] != sides[index_rows]) | (
                    sides[query_rows] == BOTH_SIDES
                )
                pairs = pairs[
                    :, belongs_to_tile & (nodes[query_rows] != nodes[index_rows])
                ]
                pairs = _deduplicate_pairs(pairs, unit_vectors, nodes, hashing, table)

                linked_nodes, edges = np.unique(nodes[pairs], return_inverse=True)
                children, roots = reduce_to_stars(edges)
                parents = linked_nodes.copy()
                parents[children] = linked_nodes[roots]
                n_links = np.bincount(
                    edges.ravel(), row_counts[pairs[::-1]].ravel()
                ).astype(np.int64)
                yield pa.record_batch(
                    {"node": linked_nodes, "parent": parents, "n_links": n_links}
                )


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    tiles: np.ndarray,
    is_indexed: np.ndarray,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield bounded blocks of similar row pairs: a query (any vector in a tile) and a vector indexed in that cell."""
    buffer, n_buffered = [], 0
    for start, end in pairwise(
        [*np.flatnonzero(group_start_mask(tiles)).tolist(), len(tiles)]
    ):
        if end - start > 1 and len(
            index_rows := start + np.flatnonzero(is_indexed[start:end])
        ):
            query_offsets, columns = np.nonzero(
                unit_vectors[start:end] @ unit_vectors[index_rows].T >= threshold
            )
            buffer.append(np.stack([start + query_offsets, index_rows[columns]]))
            n_buffered += len(query_offsets)
        if n_buffered >= _MAX_PAIRS_IN_MEMORY or (buffer and end == len(tiles)):
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0


def _deduplicate_pairs(
    pairs: np.ndarray,
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    hashing: LatticeHash,
    table: int,
) -> np.ndarray:
    """Keep a pair only at its first collision, so that each link is counted once without coordination between tasks.

    Collisions are ordered by hash table. Within a table, the one with the smaller node id as the query comes first.
    """
    cells = np.empty((len(unit_vectors), 1 + hashing.probes), np.int64)
    for other_table in range(table + 1):
        if not pairs.size:
            break
        paired_rows = np.flatnonzero(np.bincount(pairs.ravel()))
        cells[paired_rows] = hashing.cells(unit_vectors[paired_rows], other_table)
        query_rows, index_rows = pairs
        collides_in_reverse = probes_index_cell(cells[index_rows], cells[query_rows])
        if other_table < table:
            is_duplicate = collides_in_reverse | probes_index_cell(
                cells[query_rows], cells[index_rows]
            )
        else:
            is_duplicate = collides_in_reverse & (nodes[index_rows] < nodes[query_rows])
        pairs = pairs[:, ~is_duplicate]
    return pairs
