"""Tests for shared utilities: salted joins, running totals, connected components, rebatching and scratch tables."""

import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from methweave.llm import components as graph
from methweave.llm.batches import rebatch_by_group
from methweave.llm.frames import (
    count_by_key,
    with_running_total,
    scratch_tables,
    salted_join,
)
from tests.llm.made_up import connected_components, collect_row_counts


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    joined = salted_join(df, count_by_key(df, "key"), "key", ["id"], strategy="merge")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 24


def test_salted_join_salts_same_keys_on_both_sides_when_tied_hot_keys_exceed_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("methweave.llm.frames._HOT_KEYS", 3)
    df = spark.range(4000).selectExpr("id", "id % 20 AS key")
    joined = salted_join(df, count_by_key(df, "key"), "key", ["id"])
    assert collect_row_counts(joined, "id", "n_rows") == Counter(
        (row_id, 200) for row_id in range(4000)
    )
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "GlobalLimit" not in plan


def test_running_total_follows_global_order(table):
    weights = [i * 7 % 11 for i in range(500)]
    totals = with_running_total(
        table(enumerate(weights), "place long, weight long"), ["place"], "weight"
    )
    assert collect_row_counts(totals, "place", "before") == Counter(
        zip(range(500), accumulate(weights, initial=0))
    )


def test_connected_components_of_long_paths_and_stars(table):
    node_ids = random.Random(0).sample(range(-5000, 5000), 900)
    star = [(node_ids[150], leaf) for leaf in node_ids[151:600]]
    edges = [*pairwise(node_ids[:150]), *star, *pairwise(sorted(node_ids[600:800]))]
    nodes_df = table(
        [(node_id, -node_id) for node_id in node_ids], "id long, member long"
    ).selectExpr("id AS node", "member")
    edges_df = table(
        [(max(edge), min(edge)) for edge in edges], graph.EDGE_SCHEMA
    ).select("child", "parent")
    # Disable AQE partition coalescing so that no single task sees a whole component.
    nodes_df.sparkSession.conf.set(
        conf_key := "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    try:
        leaders = collect_row_counts(
            graph.with_component_leaders(nodes_df, edges_df), "node", "leader"
        )
    finally:
        nodes_df.sparkSession.conf.unset(conf_key)
    assert leaders == Counter(
        (node_id, -max(component))
        for node_id, component in connected_components(node_ids, edges).items()
    )


def test_rebatching_never_splits_a_group():
    keys = np.repeat(np.arange(6), [1, 9, 2, 2, 14, 1])
    batches = pa.table({"key": keys}).to_batches(max_chunksize=4)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert [key for batch_keys in rebatched for key in batch_keys] == keys.tolist()
    assert all(prev[-1] != curr[0] for prev, curr in pairwise(rebatched))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        path = Path(
            materialize(spark.range(3).coalesce(1))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
