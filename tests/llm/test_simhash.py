"""Tests for SimHash clustering, checked against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit, sha2, when

from methweave.llm import queries, simhash
from methweave.llm.simhash import block_masks, drop_near_duplicates, cluster_by_simhash
from tests.llm.made_up import connected_components, random_text, collect_row_counts


def fingerprint(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force(rows, width=4, max_distance=4):
    fingerprints = [fingerprint(text, width) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = connected_components(
        range(len(rows)),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ],
    )
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components.values()
    ]
    return Counter(zip([doc_id for doc_id, _ in rows], fingerprints, component_ids))


def collect_groups(df):
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in df.collect()
    )


def make_chained_texts(n_texts):
    """Yield texts that each differ from the previous one by one word, forming long chains of near-duplicates."""
    rng = random.Random(0)
    words = random_text(0, 400).split()
    for i in range(n_texts):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (9, " \t\x0b\n"),
    (10, "One"),
    (11, "one two three"),
    (12, "ONE\x0cTWO THREE\r\n"),
    (13, "É a b c d"),
    (14, "é a b c d"),
    *[(15, random_text(1, 30))] * 2,
    (15, random_text(1, 30).upper().replace("É", "é")),
    (None, random_text(1, 30)),
    (None, random_text(2, 30)),
    (16, random_text(3, 300_000)),
]


def test_edge_case_rows_match_brute_force(table):
    assert collect_groups(cluster_by_simhash(table(EDGE_CASE_ROWS))) == brute_force(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(("width", "distance", "part_rows"), [(4, 4, 3), (2, 2, 512)])
def test_chains_match_brute_force_regardless_of_bucket_splitting(
    table, width, distance, part_rows
):
    rows = list(zip(random.Random(1).sample(range(1000), 300), make_chained_texts(300)))
    expected = brute_force(rows, width, distance)
    assert 1 < len({component_id for _, _, component_id in expected}) < 150
    assert (
        collect_groups(cluster_by_simhash(table(rows), width, distance, part_rows))
        == expected
    )


def make_similar_fingerprints(count, flip_rates):
    """Return distinct fingerprints generated by flipping each bit of a base value with its given probability."""
    rng = np.random.default_rng(0)
    flip_masks = (
        np.packbits(rng.random((count, 64)) < flip_rates, axis=1).view(np.int64).ravel()
    )
    return rng.permutation(np.unique(flip_masks ^ 0x0123456789ABCDEF))


def collect_tile_edges(tiles, fingerprints):
    batches = pa.table({"tile": tiles, "node": fingerprints}).to_batches(
        max_chunksize=700
    )
    return [
        (edge["child"], edge["parent"])
        for batch in simhash._link_near_duplicates(batches, 4)
        for edge in batch.to_pylist()
    ]


def test_large_and_small_tiles_match_brute_force_components():
    fingerprints = make_similar_fingerprints(5000, 0.08)[:4000]
    tiles = np.repeat(np.arange(5), [1, 1500, 600, 1897, 2])
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64)) <= 4
    ) & (tiles[:, None] == tiles)
    components = connected_components(
        fingerprints.tolist(), fingerprints[np.argwhere(adjacency)].tolist()
    )
    assert max(map(len, components.values())) > 500 and {1, 2} <= set(
        map(len, components.values())
    )
    expected_edges = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(collect_tile_edges(tiles, fingerprints)) == sorted(expected_edges)


def test_dense_cluster_avoids_all_pairs_comparison(monkeypatch):
    fingerprints = make_similar_fingerprints(
        20_000, np.where(np.arange(64) < 20, 0.3, 0)
    )
    comparison_counts = []
    original_bitwise_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda pairs: comparison_counts.append(pairs.size)
        or original_bitwise_count(pairs),
    )
    assert (
        len(collect_tile_edges(np.zeros_like(fingerprints), fingerprints))
        == len(fingerprints) - 1
    )
    assert sum(comparison_counts) < len(fingerprints) ** 2 / 20


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10, 10**12])
def test_block_masks_tolerate_any_four_bit_flips(n_fingerprints):
    masks = block_masks(4, n_fingerprints)
    rng = random.Random(0)
    assert (
        n_fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1000
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(table):
    docs = table(EDGE_CASE_ROWS[:-1])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "kept") == Counter(
        (doc_id, "extra") for doc_id in (3, 10, 11, 13, 14, 15, None)
    )


def test_empty_input(table):
    assert cluster_by_simhash(table([])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    rows = list(
        collect_row_counts(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    expected = Counter(
        (doc_id, f"{bits:016x}", component_id, doc_id == component_id)
        for doc_id, bits, component_id in brute_force(rows)
    )
    assert collect_row_counts(queries.simhash_duplicates(spark, corpus_dir)) == expected


def test_duplicate_rows_are_dropped_before_text_is_shuffled(spark):
    text = when(col("id") < 1000, lit(random_text(0, 30))).otherwise(
        sha2(col("id").cast("string"), 256)
    )
    docs = spark.range(3000).select(
        expr("IF(id < 1000, NULL, id)").alias("doc_id"), text.alias("text")
    )
    deduplicated = drop_near_duplicates(docs)
    plan = deduplicated._jdf.queryExecution().executedPlan().toString().splitlines()
    [partial_limit_idx] = [
        i
        for i, line in enumerate(plan)
        if "WindowGroupLimit" in line and "Partial" in line
    ]
    source_idx = next(i for i, line in enumerate(plan) if "Range (0, 3000" in line)
    assert partial_limit_idx < source_idx and not any(
        "Exchange" in line or "Join" in line
        for line in plan[partial_limit_idx:source_idx]
    )
    assert collect_row_counts(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in (None, *range(1000, 3000))
    )
