"""Connected components of a distributed graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, struct

from methweave.llm.frames import scratch_tables, salted_join, store

EDGE_SCHEMA = "child long, parent long"
_MAX_EDGES_IN_MEMORY = 1_000_000


def reduce_to_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the smallest ``member`` value in each node's connected component.

    ``nodes`` must be materialized, with one row per ``node``. ``edges`` must match :data:`EDGE_SCHEMA` with
    ``child > parent``, and come from tasks that have each reduced their edges with :func:`reduce_to_stars`.
    """
    with scratch_tables(nodes.sparkSession) as store_scratch:
        edges = store_scratch(_merge_parents(edges))
        while not (
            non_star_nodes := store_scratch(_find_non_star_nodes(edges))
        ).isEmpty():
            with_grandparents = salted_join(
                edges, non_star_nodes, "parent", ["child"], "left"
            )
            edges = store_scratch(
                _merge_parents(
                    with_grandparents.selectExpr(
                        "child", "coalesce(grandparent, parent) AS parent"
                    )
                )
            )

        roots = edges.selectExpr("child AS node", "parent AS root")
        members = store_scratch(
            nodes.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
        leaders = members.groupBy("root").agg(
            F.min("member").alias("leader"), count("*").alias("n_rows")
        )
        packed_df = members.select("root", "node", struct(*nodes.columns).alias("row"))
        joined_df = salted_join(
            packed_df,
            store_scratch(leaders.filter("n_rows > 1")),
            "root",
            ["node"],
            "left",
        )
        return store(
            joined_df.select("row.*", coalesce("leader", "row.member").alias("leader"))
        )


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that violate the star structure: those with multiple parents, or both a parent and a child.

    Reattaching their children to their smallest parent (pointer jumping) halves the depth of the graph.
    """
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, above)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("above").alias("grandparent"),
        count("above").alias("n_parents"),
        count_if(isnull("above")).alias("n_rows"),
    )
    return degrees.filter("n_parents > 1 OR (n_parents = 1 AND n_rows > 0)").selectExpr(
        "node AS parent", "grandparent", "n_rows"
    )


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Repartition edges by ``child`` and reduce the edges within each partition to stars."""
    return (
        edges.repartition("child")
        .sortWithinPartitions("child")
        .mapInArrow(_reduce_sorted_edges, EDGE_SCHEMA)
    )


def _reduce_sorted_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for batch in batches:
        buffer.append(np.stack([batch["child"].to_numpy(), batch["parent"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            reduced = reduce_to_stars(np.hstack(buffer))
            yield to_edge_batch(reduced[:, :-1])
            # Carry over the last edge, since its child may have more parents in the next batch.
            buffer, n_buffered = [reduced[:, -1:]], 0
    yield to_edge_batch(reduce_to_stars(np.hstack(buffer)))


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"child": edges[0], "parent": edges[1]})
