"""Tests for lattice hashing and embedding clustering, checked against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from methweave.llm import queries
from methweave.llm.embedding_dedup import cluster_embeddings
from methweave.llm.lattice import (
    NEIGHBOUR_OFFSETS,
    LatticeHash,
    nearest_lattice_points,
    probes_index_cell,
)
from tests.llm.made_up import connected_components, collect_row_counts

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_pairs_with_cosine(cosine, count, seed=0):
    base, other = l2_normalize(np.random.default_rng(seed).normal(size=(2, count, 64)))
    orthogonal = l2_normalize(other - (other * base).sum(axis=1, keepdims=True) * base)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_lattice_points(points)
    assert len(NEIGHBOUR_OFFSETS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    neighbour_sq_distances = (
        (points[:, None] - nearest[:, None] - NEIGHBOUR_OFFSETS) ** 2
    ).sum(axis=2)
    assert (
        ((points - nearest) ** 2).sum(axis=1) <= neighbour_sq_distances.min(axis=1)
    ).all()


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**6, 10**9])
def test_planned_hash_tables_meet_recall_target_with_few_collisions(n_vectors):
    lsh, (first, second) = LatticeHash.plan(
        n_vectors, 0.9, 0.99
    ), make_pairs_with_cosine(0.9, 2000)
    is_candidate = np.zeros(len(first), bool)
    random_collisions = []
    for table_idx in range(lsh.tables):
        left = lsh.cells(first, table_idx)
        right = lsh.cells(second, table_idx)
        is_candidate |= probes_index_cell(left, right) | probes_index_cell(right, left)
        cell_sizes = np.unique(left[:, 0], return_counts=True)[1]
        random_collisions.append(
            (cell_sizes * (cell_sizes - 1)).sum() / len(first) ** 2 * n_vectors
        )
    assert is_candidate.mean() > 0.97
    assert np.mean(random_collisions) < 200


def test_high_recall_at_threshold_and_no_links_below_it(table):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.9001, 400),
            *make_pairs_with_cosine(0.8999, 400, seed=1),
        ]
    )
    link_counts = dict(
        collect_row_counts(
            cluster_embeddings(table(enumerate(vectors.tolist()), VECTORS_SCHEMA)),
            "vec_id",
            "n_links",
        ).keys()
    )
    assert {link_counts[vec_id] for vec_id in range(800)} <= {0, 1}
    assert sum(link_counts[vec_id] for vec_id in range(800)) / 800 > 0.96
    assert not any(link_counts[vec_id] for vec_id in range(800, 1600))


def test_counts_each_link_once_in_dense_clusters_and_chains(table):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + rng.normal(0, 0.25, (90, 16))
    angles = np.arange(12) * 0.4
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:5], cluster[:2], chain, rng.normal(size=(60, 16))])
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = Counter(
        (i, adjacency[i].sum() - 1, min(components[i]), i == min(components[i]))
        for i in range(len(vectors))
    )
    lsh = LatticeHash(tables=12, lattices=1, spread=0.4)
    result = cluster_embeddings(
        table(enumerate(vectors.tolist()), VECTORS_SCHEMA), hashing=lsh, part_rows=16
    )
    assert collect_row_counts(result) == expected


def test_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 1.0])] * 2,
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (None, [-1.0, 0.5]),
        (23, [1.0] * 5000),
    ]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in (*range(14), 22, 23)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (None, 3, 20, False),
        (None, 0, None, True),
    ]
    assert collect_row_counts(
        cluster_embeddings(table(rows, VECTORS_SCHEMA))
    ) == Counter(expected)


def test_empty_input(table):
    assert cluster_embeddings(table([], VECTORS_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    ids, vectors = zip(
        *queries.read_table(spark, corpus_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    link_counts = (
        l2_normalize(np.array(vectors)) @ l2_normalize(np.array(vectors)).T >= 0.9
    ).sum(axis=1) - 1
    assert collect_row_counts(
        queries.embedding_duplicates(spark, corpus_dir), "vec_id", "n_links"
    ) == Counter(zip(ids, link_counts))
